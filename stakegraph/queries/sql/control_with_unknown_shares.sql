WITH RECURSIVE
claims AS (
    SELECT src, dst, share, 0::DECIMAL(18, 9) AS rest FROM stakes
    UNION ALL
    SELECT src, dst, 0::DECIMAL(18, 9), (1 - least(coalesce(in_share, 0), 1::DECIMAL(18, 9)))::DECIMAL(18, 9)
    FROM holdings LEFT JOIN profiles ON id = dst
    WHERE share IS NULL AND src <> dst
),
widest(controller, company) USING KEY (controller, company) AS (
    SELECT id, id FROM watched
    UNION ALL
    SELECT m.controller, s.dst
    FROM recurring.widest m
    JOIN claims s ON s.src = m.company
    ANTI JOIN recurring.widest k ON k.controller = m.controller AND k.company = s.dst
    GROUP BY m.controller, s.dst
    HAVING sum(s.share) + max(s.rest) > 0.5
)
SELECT controller, company, round IS NOT NULL AS certain
FROM widest LEFT JOIN control USING (controller, company)
WHERE controller <> company
