WITH RECURSIVE
parents AS (
    SELECT id, src AS parent FROM profiles JOIN stakes ON dst = id WHERE share > 0.5 AND in_share - share <= 0.5
),
ancestors(id, ancestor) AS (
    SELECT * FROM parents UNION SELECT a.id, p.parent FROM ancestors a JOIN parents p ON p.id = a.ancestor
)
SELECT id, min(ancestor) AS controller
FROM ancestors
WHERE ancestor NOT IN (SELECT id FROM parents) OR ancestor IN (SELECT id FROM ancestors WHERE id = ancestor)
GROUP BY id
HAVING controller <> id
