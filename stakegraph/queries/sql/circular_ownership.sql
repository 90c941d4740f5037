WITH RECURSIVE
paths(origin, id) AS (
    SELECT src, dst FROM stakes UNION SELECT origin, dst FROM paths JOIN stakes ON src = id
),
mutual AS (
    SELECT a.origin AS id, a.id AS other FROM paths a JOIN paths b ON b.origin = a.id AND b.id = a.origin
)
SELECT id, min(other) AS circle, count(*) AS circle_size, sum(share)::DECIMAL(18, 9) AS inside_share
FROM mutual LEFT JOIN stakes ON src = other AND dst = id
GROUP BY id
