SELECT src, dst, share,
       CASE WHEN src IS NULL OR dst IS NULL OR share IS NULL THEN 'incomplete'
            WHEN share NOT BETWEEN 0 AND 1 THEN 'out_of_range'
            WHEN src = dst THEN 'self'
            ELSE 'accepted' END AS status
FROM holdings
