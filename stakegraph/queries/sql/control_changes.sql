SELECT controller, company, min(effect) AS effect
FROM (
    SELECT controller, company, 'lost' AS effect FROM control
    UNION ALL
    SELECT controller, company, 'gained' FROM closing_control)
WHERE controller <> company
GROUP BY controller, company
HAVING count(*) = 1
