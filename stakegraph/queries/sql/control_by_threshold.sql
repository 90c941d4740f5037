WITH RECURSIVE qualified(controller, threshold, company) USING KEY (controller, threshold, company) AS (
    SELECT id, unnest([0.5, 0.75, 0.9])::DECIMAL(18, 9), id FROM watched
    UNION ALL
    SELECT m.controller, m.threshold, s.dst
    FROM recurring.qualified m
    JOIN stakes s ON s.src = m.company
    ANTI JOIN recurring.qualified k ON k.controller = m.controller AND k.threshold = m.threshold AND k.company = s.dst
    GROUP BY m.controller, m.threshold, s.dst
    HAVING sum(s.share) > m.threshold
)
SELECT controller, company, max(threshold) AS max_threshold FROM qualified WHERE controller <> company GROUP BY ALL
