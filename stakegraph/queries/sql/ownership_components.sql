WITH RECURSIVE
links AS (
    SELECT src, dst FROM stakes UNION SELECT dst, src FROM stakes
),
smallest(id, component) USING KEY (id) AS (
    SELECT id, id FROM ids
    UNION ALL
    SELECT dst, min(news.component)
    FROM smallest news JOIN links ON src = news.id JOIN recurring.smallest known ON known.id = dst
    WHERE news.component < known.component
    GROUP BY dst
)
SELECT id, component, count(*) OVER (PARTITION BY component) AS component_size FROM smallest
