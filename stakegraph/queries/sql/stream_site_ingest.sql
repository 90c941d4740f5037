SELECT site, if(reason IS NULL, kind, 'rejected') AS kind, count(*) AS line_count,
       (sum(share) FILTER (reason IS NULL))::DECIMAL(28, 9) AS total_share
FROM parsed_lines
GROUP BY ALL
