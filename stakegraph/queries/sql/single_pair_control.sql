SELECT 1::BIGINT AS source, 11::BIGINT AS target, coalesce(max(positions.pooled_share), 0) > 0.5 AS controls,
       coalesce(max(positions.pooled_share), 0)::DECIMAL(18, 9) AS pooled_share
FROM positions
WHERE controller = 1 AND company = 11
