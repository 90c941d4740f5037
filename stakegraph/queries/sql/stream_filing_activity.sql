SELECT (effective_at AT TIME ZONE 'UTC')::DATE AS effective_day, coalesce(site, 'unassigned') AS site,
       count(*) AS filings,
       count(*) FILTER (epoch_us(received_at) - epoch_us(effective_at) > 168 * 3600000000) AS late_filings
FROM (SELECT DISTINCT filing_id, dst, effective_at, received_at FROM stake_filings WHERE effective_at IS NOT NULL)
LEFT JOIN companies ON id = dst
GROUP BY ALL
