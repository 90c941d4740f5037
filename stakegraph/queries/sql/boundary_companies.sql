SELECT site, id, max(label) AS label
FROM (
    SELECT site, src AS id, 'N' AS label FROM usable_rows WHERE kind <> 'I'
    UNION ALL
    SELECT site, dst, if(kind = 'N', 'N', 'X') FROM usable_rows)
GROUP BY site, id
