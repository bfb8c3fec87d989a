"""DuckDB reference queries for the corpus job outputs that can be computed exactly."""

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_WORDS_SQL = f"regexp_extract_all(coalesce(text, ''), {_WORD_PATTERN})"

TEXT_STATISTICS_SQL = f"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body, {_WORDS_SQL} AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, {_WORD_PATTERN})] AS lines
    FROM documents
),
repeats AS (
    SELECT doc_id, place
    FROM (SELECT doc_id, words, unnest(range(1, len(words) - 1)) AS place FROM split)
    QUALIFY count(*) OVER (PARTITION BY doc_id, words[place : place + 2]) > 1
),
covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS repeated
    FROM repeats, range(3) AS steps(step) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[\\x20\\x09-\\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(repeated, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""

# Bitwise CRC-32 of the id's decimal digits, using the standard reflected polynomial.
_ID_CHECKSUM_SQL = """xor(4294967295, list_reduce(
    [4294967295] || flatten([
        [(ascii(digit) >> bit) & 1 FOR bit IN range(8)] FOR digit IN split(doc_id::VARCHAR, '')
    ]),
    lambda crc, bit: xor(crc >> 1, (xor(crc, bit) & 1) * 3988292384)
))"""

UNIGRAM_SCORES_SQL = f"""
WITH lowered AS (
    SELECT doc_id, {_ID_CHECKSUM_SQL} % 10 = 0 AS held_out,
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
),
tokens AS (SELECT doc_id, held_out, unnest({_WORDS_SQL} || ['']) AS token FROM lowered),
counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(seen), 0)::BIGINT AS train_tokens, count(*) AS kinds FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
    sum(log10((coalesce(seen, 0) + 0.1) / (train_tokens + 0.1 * (kinds + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, train_tokens
"""

EXACT_NEIGHBOURS_SQL = """
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS point FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
        AND list_bool_or([x <> 0 FOR x IN embedding])
),
pairs AS (
    SELECT asking.vec_id AS query_id, other.vec_id,
        list_inner_product(asking.point, other.point) AS score
    FROM usable AS asking JOIN usable AS other ON asking.vec_id <> other.vec_id
    WHERE asking.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM pairs QUALIFY rank <= 20
"""

# Water-filling allocation: cap the sources in order of saturation and take the highest level.
SOURCE_TARGETS_SQL = f"""
WITH sized AS (SELECT doc_id, source, len({_WORDS_SQL}) AS size FROM documents),
sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
        (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1 AS weight
    FROM sized GROUP BY source
),
levels AS (
    SELECT (sum(source_size) OVER () - 3 * (sum(source_size) OVER filled - source_size))
        / (sum(weight) OVER () - sum(weight) OVER filled + weight) AS level
    FROM sources WINDOW filled AS (ORDER BY source_size / weight, source ROWS UNBOUNDED PRECEDING)
)
SELECT doc_id, size, source_size,
    least(3 * source_size, weight * (SELECT max(level) FROM levels))::DOUBLE AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""

_CLUSTERING_ROUND_SQL = """
members_{now} AS MATERIALIZED (
    SELECT vec_id, cluster, sum((x - centre) * (x - centre))::BIGINT AS distance
    FROM components JOIN centres_{now} USING (place) GROUP BY vec_id, cluster
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
),
centres_{next} AS MATERIALIZED (
    SELECT cluster, place, coalesce(mean, centre) AS centre
    FROM centres_{now} LEFT JOIN (
        SELECT cluster, place, floor(sum(x) / count(*))::BIGINT AS mean
        FROM members_{now} JOIN components USING (vec_id) GROUP BY cluster, place
    ) USING (cluster, place)
),"""

VECTOR_CLUSTERS_SQL = f"""
WITH components AS MATERIALIZED (
    SELECT vec_id, unnest(range(64)) AS place, floor(256 * unnest(embedding)::DOUBLE)::BIGINT AS x
    FROM embeddings
    WHERE len(embedding) = 64 AND list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
),
centres_0 AS MATERIALIZED (
    SELECT dense_rank() OVER (ORDER BY sha256('2:' || vec_id))::INT - 1 AS cluster,
        place, x AS centre
    FROM components QUALIFY cluster < 40
),{"".join(_CLUSTERING_ROUND_SQL.format(now=i, next=i + 1) for i in range(6))}
digests AS (
    SELECT cluster, sha256(string_agg(centre::VARCHAR, ',' ORDER BY place)) AS centroid_sha256
    FROM centres_5 GROUP BY cluster
)
SELECT vec_id, cluster, distance,
    (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
    (sum(distance) OVER ())::BIGINT AS inertia, centroid_sha256
FROM members_5 JOIN digests USING (cluster)
"""
