WITH RECURSIVE chains(controller, company) AS (
    SELECT src, dst FROM stakes WHERE share > 0.5
    UNION
    SELECT controller, dst FROM chains JOIN stakes ON src = company WHERE share > 0.5
)
SELECT controller, company,
       CASE WHEN share > 0.5 THEN 'direct' WHEN chains.company IS NOT NULL THEN 'chain' ELSE 'pooled' END AS basis
FROM control
LEFT JOIN chains USING (controller, company)
LEFT JOIN stakes ON src = controller AND dst = company
WHERE round > 0
