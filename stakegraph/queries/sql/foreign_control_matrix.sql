SELECT coalesce(above.site, 'unassigned') AS head_site, coalesce(below.site, 'unassigned') AS company_site,
       count(*) AS companies, coalesce(sum(below.assets), 0)::DECIMAL(38, 2) AS assets
FROM heads
LEFT JOIN companies above ON above.id = heads.head
LEFT JOIN companies below ON below.id = heads.id
WHERE heads.id <> heads.head
GROUP BY ALL
