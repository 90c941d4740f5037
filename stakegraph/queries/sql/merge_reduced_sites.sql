SELECT src, dst, sum(share)::DECIMAL(18, 9) AS share FROM reduced WHERE input = 'sites' AND pruning GROUP BY src, dst
