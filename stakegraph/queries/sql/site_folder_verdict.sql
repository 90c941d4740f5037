WITH RECURSIVE members(company) USING KEY (company) AS (
    SELECT 1::BIGINT
    UNION ALL
    SELECT s.dst
    FROM recurring.members m
    JOIN parsed_lines s ON s.src = m.company AND s.reason IS NULL AND s.kind <> 'I'
    ANTI JOIN recurring.members k ON k.company = s.dst
    GROUP BY s.dst
    HAVING sum(s.share) > 0.5
)
SELECT 1::BIGINT AS source, 11::BIGINT AS target, 11 IN (SELECT company FROM members) AS controls,
       count(*) - count(reason) AS valid_lines, count(reason) AS rejected_lines
FROM parsed_lines
