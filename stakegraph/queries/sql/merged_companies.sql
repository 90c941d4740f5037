SELECT id, max(label) AS label, count(DISTINCT site) AS site_count
FROM (
    SELECT site, src AS id, 'N' AS label FROM usable_rows
    UNION ALL
    SELECT site, dst, if(kind = 'N', 'N', 'X') FROM usable_rows)
GROUP BY id
