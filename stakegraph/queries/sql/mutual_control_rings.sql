SELECT a.controller AS id, min(a.company) AS ring, count(*) AS ring_size
FROM control a JOIN control b ON b.controller = a.company AND b.company = a.controller
GROUP BY a.controller
HAVING ring_size > 1
