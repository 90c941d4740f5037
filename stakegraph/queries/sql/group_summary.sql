SELECT head, count(*) AS companies, count(DISTINCT site) AS site_count,
       coalesce(sum(assets), 0)::DECIMAL(38, 2) AS assets
FROM head_members LEFT JOIN companies USING (id)
GROUP BY head
HAVING count(*) > 1
