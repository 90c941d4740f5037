WITH RECURSIVE members(controller, moment, company) USING KEY (controller, moment, company) AS (
    SELECT DISTINCT source, asked_at, source FROM control_questions WHERE source IS NOT NULL
    UNION ALL
    SELECT m.controller, m.moment, s.dst
    FROM recurring.members m
    JOIN spans s ON s.src = m.company
    ANTI JOIN recurring.members k ON k.controller = m.controller AND k.moment = m.moment AND k.company = s.dst
    WHERE coalesce(s.effective_at <= m.moment, true) AND coalesce(s.replaced_at > m.moment, true)
    GROUP BY m.controller, m.moment, s.dst
    HAVING sum(s.share) > 0.5
)
SELECT question_id, source, target, source = target OR company IS NOT NULL AS controls
FROM control_questions LEFT JOIN members ON controller = source AND moment = asked_at AND company = target
