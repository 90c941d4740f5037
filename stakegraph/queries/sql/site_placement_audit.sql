SELECT r.site, src, dst, kind,
       CASE WHEN a.site IS NULL OR b.site IS NULL THEN 'unknown_home'
            WHEN kind = 'N' AND r.site = a.site AND r.site = b.site THEN NULL
            WHEN kind = 'V' AND r.site = a.site AND r.site <> b.site THEN NULL
            WHEN kind = 'I' AND r.site <> a.site AND r.site = b.site THEN NULL
            ELSE 'misplaced' END AS problem,
       count(*) AS row_count
FROM usable_rows r LEFT JOIN companies a ON a.id = src LEFT JOIN companies b ON b.id = dst
WHERE problem IS NOT NULL
GROUP BY ALL
