WITH RECURSIVE members(controller, company) USING KEY (controller, company) AS (
    SELECT DISTINCT source, source FROM pairs
    UNION ALL
    SELECT m.controller, s.dst
    FROM recurring.members m
    JOIN site_stakes s ON s.src = m.company
    ANTI JOIN recurring.members k ON k.controller = m.controller AND k.company = s.dst
    GROUP BY m.controller, s.dst
    HAVING sum(s.share) > 0.5
)
SELECT question_id, source, target, source = target OR company IS NOT NULL AS controls
FROM control_questions LEFT JOIN members ON controller = source AND company = target
