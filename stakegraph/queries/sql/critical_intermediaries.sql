WITH RECURSIVE
cuts AS (
    SELECT controller, company AS cut FROM control WHERE round > 0 AND controller IN (SELECT source FROM pairs)
),
remaining(controller, cut, company) USING KEY (controller, cut, company) AS (
    SELECT controller, cut, controller FROM cuts
    UNION ALL
    SELECT m.controller, m.cut, s.dst
    FROM recurring.remaining m
    JOIN stakes s ON s.src = m.company AND s.src <> m.cut
    ANTI JOIN recurring.remaining k ON k.controller = m.controller AND k.cut = m.cut AND k.company = s.dst
    GROUP BY m.controller, m.cut, s.dst
    HAVING sum(s.share) > 0.5
)
SELECT source, target, cuts.cut AS intermediary
FROM pairs
SEMI JOIN control ON control.controller = source AND control.company = target
JOIN cuts ON cuts.controller = source
ANTI JOIN remaining w ON w.controller = source AND w.cut = cuts.cut AND w.company = target
