SELECT 'node' AS section, id AS src, NULL::BIGINT AS dst, format('      <node id="{}" label="{}" />', id, mark) AS line
FROM marks
UNION ALL
SELECT 'edge', src, dst, format('      <edge source="{}" target="{}" label="{}" />', src, dst, share)
FROM spelled_stakes
