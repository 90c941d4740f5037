SELECT filing_id, src, dst, effective_at, old_share, share AS new_share, if(share > 0.5, 'gained', 'lost') AS effect
FROM spans
WHERE filing_id IS NOT NULL AND (old_share > 0.5) <> (share > 0.5)
