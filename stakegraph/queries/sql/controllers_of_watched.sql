SELECT company, controller, coalesce(share, 0)::DECIMAL(18, 9) AS direct_share, pooled_share
FROM positions LEFT JOIN stakes ON src = controller AND dst = company
WHERE pooled_share > 0.5 AND controller <> company AND company IN (SELECT id FROM watched)
