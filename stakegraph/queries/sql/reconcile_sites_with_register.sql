SELECT src, dst, share AS register_share, site_share,
       coalesce(share > 0.5, false) <> coalesce(site_share > 0.5, false) AS majority_differs
FROM stakes
FULL JOIN (SELECT src, dst, sum(share)::DECIMAL(18, 9) AS site_share FROM site_stakes GROUP BY ALL) USING (src, dst)
WHERE share IS DISTINCT FROM site_share
