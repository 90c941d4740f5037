WITH sizes AS (
    SELECT graph.site, step, companies, next_phase, count(*) AS stakes
    FROM reductions JOIN reduction_steps USING (graph, step)
    WHERE graph.input = 'sites' AND graph.pruning
    GROUP BY ALL
)
SELECT site, step, companies, stakes FROM sizes
UNION ALL
SELECT site, max(step) + 1, 0, 0 FROM sizes GROUP BY site HAVING count(next_phase) = count(*)
