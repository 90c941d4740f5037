SELECT controller, company, pooled_share, holders, (0.5 - pooled_share)::DECIMAL(18, 9) AS shortfall
FROM positions ANTI JOIN control USING (controller, company)
WHERE pooled_share > 0 AND controller IN (SELECT id FROM watched)
