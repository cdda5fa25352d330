"""DuckDB SQL equivalents of the corpus queries, limited to the columns that SQL can express."""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_FOLDED_WORDS = _WORDS.replace(
    "text",
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')",
)

NEAR_DUPLICATE_COMPONENTS = f"""
WITH RECURSIVE
words AS (SELECT doc_id, {_FOLDED_WORDS} AS w FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(w[i:i + 4], ' ') FOR i IN range(1, greatest(len(w) - 3, 2))]) AS s
    FROM words WHERE len(w) > 0),
sizes AS (SELECT doc_id, count(s) AS n FROM words LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
links AS (
    SELECT a, b
    FROM (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
          FROM shingles x JOIN shingles y ON x.s = y.s AND x.doc_id != y.doc_id GROUP BY ALL)
    JOIN sizes p ON p.doc_id = a JOIN sizes q ON q.doc_id = b
    WHERE 100 * shared >= 80 * (p.n + q.n - shared)),
reached AS (
    SELECT doc_id, doc_id AS other FROM words
    UNION SELECT doc_id, b FROM reached JOIN links ON a = other)
SELECT doc_id, n AS n_shingles, min(other) AS component_id
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n"""

DEDUPLICATED_LINES = f"""
WITH
lines AS (
    SELECT *, row_number() OVER (ORDER BY doc_id, line_no) AS id,
           list_distinct({_FOLDED_WORDS}) AS words
    FROM (SELECT doc_id, unnest(cut) AS text, generate_subscripts(cut, 1) - 1 AS line_no
          FROM (SELECT doc_id, string_split(text, chr(10)) AS cut FROM documents))),
words AS (SELECT id, len(words) AS n, unnest(words) AS word FROM lines),
later AS (
    SELECT y.id FROM words x JOIN words y
      ON x.word = y.word AND x.id < y.id AND 5 * x.n >= 4 * y.n AND 5 * y.n >= 4 * x.n
    GROUP BY x.id, y.id, x.n, y.n HAVING 5 * count(*) >= 4 * (x.n + y.n - count(*))),
judged AS (SELECT doc_id, text, line_no, id IN (FROM later) AS goes FROM lines)
SELECT doc_id,
       if(documents.text IS NULL, NULL, coalesce(
           string_agg(judged.text, chr(10) ORDER BY line_no) FILTER (NOT goes), '')) AS text,
       coalesce(list(line_no::INT ORDER BY line_no) FILTER (goes), []) AS removed_lines,
       count(*) FILTER (goes) AS n_removed_lines
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id, documents.text"""

NEAREST_EMBEDDINGS = """
WITH codes AS (
    SELECT vec_id, array_to_string([if(x > 0 AND NOT isnan(x), 1, 0) FOR x IN embedding], '')::BIT
           AS code
    FROM embeddings WHERE len(embedding) > 0),
pairs AS (
    SELECT q.vec_id AS query_id, i.vec_id AS neighbor_id,
           bit_count(xor(q.code, i.code))::INT AS distance
    FROM codes q, codes i WHERE q.vec_id % 50 = 0)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY distance, neighbor_id))::INT
       AS rank, neighbor_id, distance
FROM pairs QUALIFY rank <= 10"""

QUALITY_SIGNALS = rf"""
WITH
words AS (
    SELECT doc_id, coalesce(text, '') AS body, {_WORDS} AS w,
           [l FOR l IN string_split(body, chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
runs AS (
    SELECT doc_id, unnest(range(1, len(w) - 1)) AS place,
           unnest([w[i:i + 2] FOR i IN range(1, len(w) - 1)]) AS run
    FROM words),
repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS n
    FROM (FROM runs QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1), range(3) steps(step)
    GROUP BY doc_id)
SELECT doc_id, len(w) AS n_words, coalesce(length(array_to_string(w, '')), 0) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM words LEFT JOIN repeats USING (doc_id)"""

SOURCE_SIZES = f"""
SELECT doc_id, len({_WORDS}) AS size, (sum(size) OVER (PARTITION BY source))::BIGINT AS source_size
FROM documents"""

_PLAIN_WORDS = _FOLDED_WORDS.replace(r"\x20\x09-\x0D", r"\x00-\x2F\x3A-\x60\x7B-\x7F")

BENCHMARK_OVERLAP = f"""
WITH
windows AS (
    SELECT DISTINCT item_id, least(len(w), 10) AS n,
           unnest([array_to_string(w[i:i + 9], ' ') FOR i IN range(1, greatest(len(w) - 8, 2))])
               AS run
    FROM (SELECT item_id, {_PLAIN_WORDS} AS w FROM benchmark) WHERE len(w) > 0),
words AS (SELECT doc_id, {_PLAIN_WORDS} AS w FROM documents),
runs AS (
    SELECT doc_id, unnest(range(1, len(w) - n + 2)) AS place,
           unnest([array_to_string(w[i:i + n - 1], ' ') FOR i IN range(1, len(w) - n + 2)]) AS run
    FROM words, (SELECT DISTINCT n FROM windows)),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit,
           list_sort(list_distinct(list(item_id::VARCHAR))) AS ids
    FROM (SELECT doc_id, item_id, unnest(range(place, place + n)) AS word
          FROM runs JOIN windows USING (run))
    GROUP BY doc_id)
SELECT doc_id, len(w) AS n_words, coalesce(hits.n_hit, 0) AS n_hit,
       coalesce(len(ids), 0) AS n_items,
       sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256,
       hits.n_hit IS NOT NULL AS contaminated
FROM words LEFT JOIN hits USING (doc_id)"""

EMBEDDING_DEVIATIONS = """
WITH entries AS (
    SELECT vec_id, floor(1024 * unnest(embedding)::DOUBLE)::BIGINT + 100000 AS x,
           generate_subscripts(embedding, 1) AS dimension
    FROM embeddings WHERE len([c FOR c IN embedding IF isfinite(c)]) = len(embedding))
SELECT vec_id, component::INTEGER AS component, n, sum((n * x - s) * (n * x - s))::BIGINT deviation
FROM (SELECT *, count(*) OVER own AS n, sum(x) OVER own AS s
      FROM entries WINDOW own AS (PARTITION BY dimension)), range(1, 9) components(component)
GROUP BY ALL"""
