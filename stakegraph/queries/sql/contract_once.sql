WITH RECURSIVE
parents AS (
    SELECT id, src AS parent
    FROM profiles JOIN stakes ON dst = id
    WHERE share > 0.5 AND in_share - share <= 0.5 AND id NOT IN (SELECT id FROM watched)
),
ancestors(id, ancestor) AS (
    SELECT * FROM parents UNION SELECT a.id, p.parent FROM ancestors a JOIN parents p ON p.id = a.ancestor
),
folded AS (
    SELECT id, min(ancestor) AS top
    FROM ancestors
    WHERE ancestor NOT IN (SELECT id FROM parents) OR ancestor IN (SELECT id FROM ancestors WHERE id = ancestor)
    GROUP BY id
    HAVING top <> id
)
SELECT coalesce(top, stakes.src) AS src, dst, sum(share)::DECIMAL(18, 9) AS share
FROM stakes LEFT JOIN folded ON id = stakes.src
WHERE dst NOT IN (SELECT id FROM folded) AND coalesce(top, stakes.src) <> dst
GROUP BY ALL
