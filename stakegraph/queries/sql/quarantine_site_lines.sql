SELECT site, line, reason, count(*) AS copies FROM parsed_lines WHERE reason IS NOT NULL GROUP BY ALL
