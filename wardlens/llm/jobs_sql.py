"""DuckDB SQL reference implementations of selected text jobs, for tests on small tables."""

from string import ascii_lowercase, ascii_uppercase

_LOWERCASE_TEXT = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)
_NON_WHITESPACE_PATTERN = r"'[^\x20\x09-\x0D]+'"
_ALPHANUMERIC_PATTERN = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"

REPEATED_PASSAGES = f"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), {_NON_WHITESPACE_PATTERN}) AS words FROM documents
), places AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT *, if(count(*) OVER ahead = 13, string_agg(word, ' ') OVER ahead, NULL) AS passage
    FROM places
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), judged AS (
    SELECT *, passage IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeats
    FROM windows
), marked AS (
    SELECT *,
        bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS removed
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""

NEAR_DUPLICATES = f"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, {_NON_WHITESPACE_PATTERN}) AS words FROM documents
), places AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM split
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ahead AS shingle
    FROM places
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place <= greatest(n - 4, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT one.doc_id, other.doc_id AS other_id, count(*) AS n
    FROM shingles AS one JOIN shingles AS other USING (shingle) GROUP BY ALL
), links AS (
    SELECT shared.doc_id, other_id
    FROM shared JOIN sizes AS one USING (doc_id) JOIN sizes AS other ON other.doc_id = other_id
    WHERE 100 * n >= 75 * (one.n_shingles + other.n_shingles - n)
), reached AS (
    SELECT doc_id, doc_id AS origin FROM documents
    UNION
    SELECT other_id, origin FROM reached JOIN links USING (doc_id)
)
SELECT doc_id, n_shingles, min(origin) AS component_id, doc_id = min(origin) AS kept
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
"""

BENCHMARK_OVERLAP = f"""
WITH split AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, {_ALPHANUMERIC_PATTERN}) AS words FROM documents
), items AS (
    SELECT item_id::VARCHAR AS item_id,
        regexp_extract_all({_LOWERCASE_TEXT}, {_ALPHANUMERIC_PATTERN}) AS words
    FROM benchmark
), windows AS (
    SELECT item_id, words[place : place + 12] AS passage
    FROM items, unnest(generate_series(1, greatest(len(words) - 12, 1))) AS starts(place)
    WHERE len(words) > 0
), places AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), runs AS (
    SELECT *, list(word) OVER ahead AS run
    FROM places
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), candidates AS (
    SELECT doc_id, place, run[1 : size] AS passage
    FROM runs
    JOIN (SELECT DISTINCT passage[1] AS word, len(passage) AS size FROM windows) USING (word)
), hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + len(passage))) AS hit
    FROM candidates JOIN windows USING (passage)
)
SELECT doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM split) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""
