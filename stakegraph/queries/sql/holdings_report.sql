SELECT 'Edges' AS section, src, dst, chr(9) || format('{} owns {} of {}', src, share, dst) AS line FROM spelled_stakes
UNION ALL
SELECT 'Vertices', id, NULL, chr(9) || format('({},{})', id, mark) FROM marks
