SELECT site, src, dst, share, kind, true AS replaced FROM parsed_lines WHERE reason IS NULL
UNION ALL
SELECT site, src, dst, share, kind, false
FROM site_rows
WHERE site NOT IN (SELECT site FROM parsed_lines WHERE reason IS NULL)
