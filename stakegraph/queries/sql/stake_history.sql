WITH
lasting AS (
    SELECT src, dst, share, effective_at AS valid_from
    FROM spans
    WHERE replaced_at IS NULL OR effective_at IS DISTINCT FROM replaced_at
    QUALIFY share <> coalesce(lag(share) OVER (PARTITION BY src, dst ORDER BY effective_at NULLS FIRST), 0)
),
periods AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY src, dst ORDER BY valid_from NULLS FIRST) AS valid_to FROM lasting
)
SELECT src, dst, (row_number() OVER (PARTITION BY src, dst ORDER BY valid_from NULLS FIRST))::INTEGER AS version,
       share, valid_from, valid_to
FROM periods
WHERE share > 0
