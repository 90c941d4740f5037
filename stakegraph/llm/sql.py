"""DuckDB reference queries that define the expected output of the reports expressible in SQL, over table views."""

COMMON_LINES = r"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
),
lines AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS position FROM split
),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
),
common AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 40 GROUP BY key HAVING count(DISTINCT doc_id) >= 5
),
judged AS (
    SELECT doc_id, line, position, coalesce(doc_id <> keeper, false) AS dropped FROM keyed LEFT JOIN common USING (key)
)
SELECT doc_id,
       count(*) AS n_lines,
       count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged
GROUP BY doc_id
"""

JACCARD_GROUPS = r"""
WITH RECURSIVE split AS (
    SELECT doc_id,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS position, len(words) AS n_words FROM split
),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word, 1) OVER in_text, lead(word, 2) OVER in_text) AS shingle
    FROM words
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY position)
    QUALIFY position <= greatest(n_words - 2, 1)
),
sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
),
shared AS (
    SELECT one.doc_id AS src, other.doc_id AS dst, count(*) AS common
    FROM shingles AS one JOIN shingles AS other USING (shingle)
    GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT src, dst
    FROM shared JOIN sizes AS one ON one.doc_id = src JOIN sizes AS other ON other.doc_id = dst
    WHERE 100 * common >= 90 * (one.n_shingles + other.n_shingles - common)
),
reached AS (
    SELECT doc_id, doc_id AS member FROM documents
    UNION
    SELECT doc_id, dst FROM reached JOIN links ON src = member
)
SELECT doc_id, n_shingles, min(member) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""

# DuckDB has no CRC-32 function, so it is computed bit by bit with the reflected polynomial 0xEDB88320.
IMPORTANCE_SAMPLE = r"""
WITH texts AS (
    SELECT true AS in_corpus, doc_id AS number, text FROM documents
    UNION ALL
    SELECT false, row_number() OVER (), text FROM benchmark
),
split AS (
    SELECT in_corpus, number,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
),
neighbours AS (
    SELECT in_corpus, number, unnest(words) AS word, unnest(words[2:]) AS next_word FROM split
),
features AS MATERIALIZED (
    SELECT in_corpus, number, word AS feature FROM neighbours
    UNION ALL
    SELECT in_corpus, number, word || ' ' || next_word FROM neighbours WHERE next_word IS NOT NULL
),
spelled AS (
    SELECT feature, list_transform(regexp_extract_all(hex(feature), '..'), lambda pair: ('0x' || pair)::BIGINT) AS bytes
    FROM (SELECT DISTINCT feature FROM features)
),
bits AS (
    SELECT feature, flatten(list_transform(bytes, lambda byte: [byte >> place & 1 FOR place IN range(8)])) AS bits
    FROM spelled
),
checksums AS (
    SELECT feature,
           xor(list_reduce(bits, lambda crc, bit: xor(crc >> 1, xor(crc & 1, bit) * 3988292384), 4294967295),
               4294967295) % 10000 AS bucket
    FROM bits
),
hashed AS MATERIALIZED (
    SELECT in_corpus, number, bucket FROM features JOIN checksums USING (feature)
),
counts AS (
    SELECT bucket, count(*) FILTER (in_corpus)::DOUBLE AS s, count(*) FILTER (NOT in_corpus)::DOUBLE AS t
    FROM hashed
    GROUP BY bucket
),
gains AS (
    SELECT bucket, floor(1000 * ln((t + 1) * (sum(s) OVER () + 10000) / ((s + 1) * (sum(t) OVER () + 10000)))) AS gain
    FROM counts
),
weights AS (
    SELECT doc_id, count(gain) AS n_features, coalesce(floor(sum(gain) / count(gain)), 0)::BIGINT AS weight,
           (('0x' || left(sha256('7:' || doc_id), 8))::BIGINT + 0.5::DOUBLE) / 4294967296 AS uniform
    FROM documents LEFT JOIN (FROM hashed JOIN gains USING (bucket) WHERE in_corpus) ON number = doc_id
    GROUP BY doc_id
),
scores AS (
    SELECT doc_id, n_features, weight, weight + floor(-1000 * ln(-ln(uniform)))::BIGINT AS score FROM weights
),
drawn AS (
    SELECT doc_id, row_number() OVER (ORDER BY score DESC, doc_id) AS rank
    FROM scores
    WHERE n_features >= 2 * 20 - 1
    QUALIFY rank <= 25 * count(*) OVER () // 100
)
SELECT doc_id, n_features, weight, score, rank FROM scores LEFT JOIN drawn USING (doc_id)
"""

FILL_IN_MIDDLE_ROUND_TRIP = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS whole, sha256('42:' || doc_id) AS digest,
           regexp_extract_all(whole, '[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+') AS tokens
    FROM documents
),
drawn AS (
    SELECT *, len(tokens) AS n, [('0x' || substr(digest, 8 * place + 1, 8))::BIGINT FOR place IN range(4)] AS h
    FROM split
),
cut AS (
    SELECT doc_id, whole, n,
           least(h[1] % (n + 1), h[2] % (n + 1)) AS low,
           greatest(h[1] % (n + 1), h[2] % (n + 1)) AS high,
           coalesce(array_to_string(tokens[1:low], ''), '') AS before,
           coalesce(array_to_string(tokens[low + 1:high], ''), '') AS middle,
           coalesce(array_to_string(tokens[high + 1:n], ''), '') AS after,
           CASE WHEN whole = '' OR regexp_matches(whole, '<[PSM]>') OR h[3] % 100 >= 50 THEN 'plain'
                WHEN h[4] % 100 < 80 THEN 'spm'
                ELSE 'psm' END AS form
    FROM drawn
)
SELECT doc_id, n, form,
       if(form = 'plain', NULL, length(before)) AS prefix_chars,
       if(form = 'plain', NULL, length(middle)) AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN '<P>' || before || '<S>' || after || '<M>' || middle
                        WHEN 'spm' THEN '<S>' || after || '<P>' || before || '<M>' || middle
                        ELSE whole END) AS output_sha256,
       sha256(whole) AS restored_sha256
FROM cut
"""
