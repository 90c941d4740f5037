SELECT site, office, count(line) - count(reason) AS valid_lines, count(reason) AS rejected_lines,
       CASE WHEN office IS NULL THEN 'unlisted' WHEN count(line) = 0 THEN 'missing' ELSE 'delivered' END AS status
FROM sites FULL JOIN parsed_lines USING (site)
GROUP BY site, office
