WITH RECURSIVE
quarters AS (
    SELECT DISTINCT date_trunc('quarter', effective_at AT TIME ZONE 'UTC')::DATE AS quarter_start
    FROM changes
    WHERE effective_at IS NOT NULL
),
quarter_stakes AS (
    SELECT quarter_start, src, dst, share
    FROM quarters
    JOIN spans ON coalesce(effective_at AT TIME ZONE 'UTC' < quarter_start + INTERVAL 3 MONTH, true)
              AND coalesce(replaced_at AT TIME ZONE 'UTC' >= quarter_start + INTERVAL 3 MONTH, true)
),
members(quarter_start, controller, company) USING KEY (quarter_start, controller, company) AS (
    SELECT unnest((SELECT list(quarter_start) FROM quarters)), id, id FROM watched
    UNION ALL
    SELECT m.quarter_start, m.controller, s.dst
    FROM recurring.members m
    JOIN quarter_stakes s ON s.quarter_start = m.quarter_start AND s.src = m.company
    ANTI JOIN recurring.members k
        ON k.quarter_start = m.quarter_start AND k.controller = m.controller AND k.company = s.dst
    GROUP BY m.quarter_start, m.controller, s.dst
    HAVING sum(s.share) > 0.5
)
SELECT quarter_start, controller, count(*) - 1 AS companies FROM members GROUP BY ALL
