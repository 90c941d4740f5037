WITH placed AS (
    SELECT src, dst, share, coalesce(a.site, 'unassigned') AS src_site, coalesce(b.site, 'unassigned') AS dst_site
    FROM lots LEFT JOIN companies a ON a.id = src LEFT JOIN companies b ON b.id = dst
)
SELECT src_site AS site, src, dst, share, if(src_site = dst_site, 'N', 'V') AS kind FROM placed
UNION ALL
SELECT dst_site, src, dst, share, 'I' FROM placed WHERE src_site <> dst_site
