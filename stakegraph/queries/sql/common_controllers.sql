SELECT source, target, a.controller
FROM pairs
JOIN control a ON a.company = source
JOIN control b ON b.company = target AND b.controller = a.controller
