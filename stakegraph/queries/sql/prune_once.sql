SELECT src, dst, share
FROM stakes
WHERE src IN (SELECT id FROM marks WHERE mark <> 'R') AND dst IN (SELECT id FROM marks WHERE mark <> 'R')
