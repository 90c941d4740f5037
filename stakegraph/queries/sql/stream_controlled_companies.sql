SELECT controller, dst AS company, sum(share)::DECIMAL(18, 9) AS pooled_share
FROM closing_control m JOIN closing_stakes ON src = m.company
WHERE controller IN (SELECT id FROM watched) AND controller <> dst
GROUP BY controller, dst
HAVING pooled_share > 0.5
