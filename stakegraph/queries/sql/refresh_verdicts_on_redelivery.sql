WITH RECURSIVE
delivered AS (SELECT site, src, dst, share, kind FROM parsed_lines WHERE reason IS NULL),
both_stakes AS (
    SELECT afterwards, src, dst, sum(share) AS share
    FROM (SELECT false AS afterwards, site, src, dst, share, kind FROM site_rows
          UNION ALL SELECT true, site, src, dst, share, kind FROM site_rows ANTI JOIN delivered USING (site)
          UNION ALL SELECT true, * FROM delivered)
    WHERE src <> dst AND share BETWEEN 0 AND 1 AND kind IN ('N', 'V')
    GROUP BY ALL),
members(afterwards, controller, company) USING KEY (afterwards, controller, company) AS (
    SELECT DISTINCT unnest([true, false]), source, source FROM pairs
    UNION ALL
    SELECT m.afterwards, m.controller, s.dst
    FROM recurring.members m
    JOIN both_stakes s ON s.afterwards = m.afterwards AND s.src = m.company
    ANTI JOIN recurring.members k ON k.afterwards = m.afterwards AND k.controller = m.controller AND k.company = s.dst
    GROUP BY m.afterwards, m.controller, s.dst
    HAVING sum(s.share) > 0.5
)
SELECT question_id, source, target,
       source = target OR count(*) FILTER (afterwards) > 0 AS controls,
       if(source IS NULL OR target IS NULL, NULL, count(afterwards) = 1) AS changed
FROM control_questions LEFT JOIN members ON controller = source AND company = target
GROUP BY question_id, source, target
