WITH RECURSIVE distances(origin, id, hops) USING KEY (origin, id) AS (
    SELECT DISTINCT source, source, 0 FROM control_questions WHERE source IS NOT NULL
    UNION ALL
    SELECT DISTINCT d.origin, dst, d.hops + 1
    FROM distances d
    JOIN stakes ON src = d.id
    ANTI JOIN recurring.distances k ON k.origin = d.origin AND k.id = dst
)
SELECT question_id, source, target, hops AS links
FROM control_questions LEFT JOIN distances ON origin = source AND id = target
