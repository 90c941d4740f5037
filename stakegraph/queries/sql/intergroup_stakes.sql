SELECT src_head, dst_head, sum(holders)::BIGINT AS stakes, count(*) AS companies, max(pooled) AS max_pooled_share
FROM (
    SELECT a.head AS src_head, b.head AS dst_head, dst, count(*) AS holders, sum(share)::DECIMAL(18, 9) AS pooled
    FROM stakes JOIN heads a ON a.id = src JOIN heads b ON b.id = dst
    WHERE a.head <> b.head
    GROUP BY ALL)
GROUP BY ALL
