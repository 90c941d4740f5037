SELECT question_id, source, target, reason NOT IN ('invalid', 'open') AS decided,
       if(reason = 'invalid', NULL, reason IN ('self', 'direct')) AS controls, reason
FROM (
    SELECT question_id, source, target,
           CASE WHEN source IS NULL OR target IS NULL THEN 'invalid'
                WHEN source = target THEN 'self'
                WHEN share > 0.5 THEN 'direct'
                WHEN source NOT IN (SELECT src FROM stakes WHERE share > 0.5) THEN 'no_majority'
                WHEN target NOT IN (SELECT id FROM profiles WHERE in_share > 0.5) THEN 'uncontrollable'
                ELSE 'open' END AS reason
    FROM control_questions LEFT JOIN stakes ON src = source AND dst = target)
