SELECT src, dst, sum(share)::DECIMAL(18, 9) AS share, count(*) AS lots FROM lots GROUP BY src, dst
