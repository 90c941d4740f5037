SELECT site, 'node' AS section, id AS src, NULL::BIGINT AS dst,
       format('      <node id="{}" label="{}" />', id, mark) AS line
FROM site_marks
UNION ALL
SELECT site, 'edge', src, dst,
       format('      <edge source="{}" target="{}" label="{}" />',
              src, dst, regexp_replace(share::VARCHAR, '(\.\d+?)0*$', '\1'))
FROM site_stakes
