SELECT dst AS id, sum(share)::DECIMAL(18, 9) AS in_share, count(*) AS holders,
       count(*) FILTER (share > 0.5) AS majority_holders
FROM stakes
GROUP BY dst
HAVING in_share > 1
