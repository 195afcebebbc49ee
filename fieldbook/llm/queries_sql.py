"""DuckDB SQL reference implementations of the corpus queries, for small tables with unique ids.

These statements use brute-force comparison, so they are independent of the operators' algorithms.
"""

from string import ascii_lowercase, ascii_uppercase

# One row per word in each document, with its 1-based position and the document's word count.
WORDS_CTE = r"""
texts AS (
    SELECT doc_id, coalesce(text, '') AS text,
        regexp_extract_all(coalesce(documents.text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place,
        len(words) AS n_words
    FROM texts
)"""

# Connected components of `nodes`, identified by their smallest node. `links` must be symmetric.
COMPONENTS_CTE = """
reachable AS (
    SELECT node, node AS other FROM nodes
    UNION
    SELECT node, b FROM reachable JOIN links ON other = a
),
components AS (SELECT node, min(other) AS component_id FROM reachable GROUP BY node)"""

WORD_ORDER_WINDOW = "PARTITION BY doc_id ORDER BY place"

MINHASH_DEDUP = f"""
WITH RECURSIVE {WORDS_CTE},
shingles AS (
    SELECT DISTINCT doc_id,
        string_agg(translate(word, '{ascii_uppercase}', '{ascii_lowercase}'), ' ')
            OVER ({WORD_ORDER_WINDOW} ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING) AS shingle
    FROM words
    QUALIFY place <= greatest(n_words - 2, 1)
),
nodes AS (
    SELECT doc_id AS node, count(shingle) AS size
    FROM texts LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
),
shared AS (
    SELECT one.doc_id AS a, other.doc_id AS b, count(*) AS in_both
    FROM shingles one JOIN shingles other USING (shingle)
    GROUP BY ALL
),
links AS (
    SELECT a, b
    FROM shared JOIN nodes one ON one.node = a JOIN nodes other ON other.node = b
    WHERE 100 * in_both >= 85 * (one.size + other.size - in_both)
),
{COMPONENTS_CTE}
SELECT node AS doc_id, size AS n_shingles, component_id, node = component_id AS kept
FROM nodes JOIN components USING (node)"""

EMBEDDING_DEDUP = f"""
WITH RECURSIVE nodes AS (SELECT vec_id AS node FROM embeddings),
usable AS (
    SELECT vec_id, label, [x::DOUBLE FOR x IN embedding IF isfinite(x)] AS vector
    FROM embeddings
    WHERE len(vector) = len(embedding) AND len([x FOR x IN embedding IF x != 0]) > 0
),
links AS (
    SELECT one.vec_id AS a, other.vec_id AS b
    FROM usable one JOIN usable other USING (label)
    WHERE a != b AND CASE WHEN len(one.vector) = len(other.vector)
        THEN list_cosine_similarity(one.vector, other.vector) >= 0.98 END
),
{COMPONENTS_CTE}
SELECT node AS vec_id, count(b) AS n_links, component_id, node = component_id AS kept
FROM components LEFT JOIN links ON node = a
GROUP BY node, component_id"""

SUBSTRING_DEDUP = f"""
WITH {WORDS_CTE},
passages AS (
    SELECT *, string_agg(word, ' ')
        OVER ({WORD_ORDER_WINDOW} ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS passage
    FROM words
),
judged AS (
    SELECT doc_id, place, word,
        place + 12 <= n_words AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS quoted
    FROM passages
),
marked AS (SELECT *, bool_or(quoted) OVER ({WORD_ORDER_WINDOW} ROWS 12 PRECEDING) AS removed FROM judged)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM texts LEFT JOIN marked USING (doc_id)
GROUP BY doc_id"""

SUFFIX_DEDUP = f"""
WITH encoded AS (SELECT doc_id, encode(text) AS data FROM documents),
places AS (SELECT *, unnest(generate_series(1, octet_length(data))) AS place FROM encoded),
strings AS (
    SELECT doc_id, place, hex(data[place:place]) AS byte,
        place + 399 <= octet_length(data) AS complete, md5_number(data[place:place + 399]) AS digest
    FROM places
),
judged AS (
    SELECT doc_id, place, byte, complete AND count(*) OVER (PARTITION BY digest) > 1 AS repeated
    FROM strings
),
marked AS (SELECT *, bool_or(repeated) OVER ({WORD_ORDER_WINDOW} ROWS 399 PRECEDING) AS removed FROM judged),
runs AS (SELECT *, removed AND NOT lag(removed, 1, false) OVER ({WORD_ORDER_WINDOW}) AS opens FROM marked)
SELECT doc_id, count(byte) AS n_bytes, count(*) FILTER (removed) AS n_removed,
    count(*) FILTER (opens) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), '')))
        AS kept_sha256
FROM encoded LEFT JOIN runs USING (doc_id)
GROUP BY doc_id"""

# The columns of `quality_rules` that do not depend on the learned language baselines.
QUALITY_RULE_COUNTS = rf"""
WITH {WORDS_CTE},
runs AS (
    SELECT doc_id, place, string_agg(word, ' ')
        OVER ({WORD_ORDER_WINDOW} ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS run
    FROM words
),
judged AS (SELECT *, count(*) OVER (PARTITION BY doc_id, run) > 1 AS recurs FROM runs),
marked AS (SELECT *, bool_or(recurs) OVER ({WORD_ORDER_WINDOW} ROWS 4 PRECEDING) AS covered FROM judged),
repeats AS (SELECT doc_id, count(*) AS repeated FROM marked WHERE covered GROUP BY doc_id),
lined AS (
    SELECT *,
        [x FOR x IN string_split(text, chr(10)) IF regexp_matches(x, '[^\x20\x09-\x0D]')] AS lines
    FROM texts
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(repeated, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM lined LEFT JOIN repeats USING (doc_id)"""

# One row per run of Latin letters, with A-Z converted to lowercase.
LETTER_RUNS_SQL = f"""
SELECT doc_id, unnest(regexp_extract_all(
    translate(text, '{ascii_uppercase}', '{ascii_lowercase}'), '[A-Za-zÀ-ÿ]+')) AS word
FROM documents"""


def build_spelling_variants_sql(words_sql: str) -> str:
    """Build SQL that finds spelling variants in `words_sql` via single-character deletions."""
    return f"""
WITH RECURSIVE vocabulary AS (
    SELECT word, count(*) AS n FROM ({words_sql}) WHERE length(word) >= 6 GROUP BY word HAVING n >= 5
),
deletions AS (
    SELECT word, place, word[:place - 1] || word[place + 1:] AS rest
    FROM (SELECT word, unnest(range(1, length(word) + 1)) AS place FROM vocabulary)
),
shorter AS (SELECT word, rest FROM deletions WHERE rest IN (SELECT word FROM vocabulary)),
near AS (
    SELECT a.word, b.word AS other FROM deletions a JOIN deletions b USING (place, rest)
    WHERE a.word <> b.word
    UNION SELECT word, rest FROM shorter UNION SELECT rest, word FROM shorter
),
best AS (
    SELECT near.word, count(*) AS n_near, first(other ORDER BY n DESC, other) AS other,
        max(n) AS most
    FROM near JOIN vocabulary ON other = vocabulary.word GROUP BY near.word
),
forms AS (
    SELECT word, n, coalesce(n_near, 0) AS n_near, if(most >= 5 * n, other, NULL) AS form,
        if(most >= 5 * n, most, NULL) AS form_n
    FROM vocabulary LEFT JOIN best USING (word)
),
chains AS (
    SELECT word, word AS root, form AS further FROM forms
    UNION ALL
    SELECT chains.word, forms.word, forms.form FROM chains JOIN forms ON further = forms.word
)
SELECT word, form, root, n, n_near, form_n FROM forms JOIN chains USING (word)
WHERE further IS NULL"""


SPELLING_VARIANTS = build_spelling_variants_sql(LETTER_RUNS_SQL)

# The exact integer columns of the whitening query, assuming all vectors have the same dimension.
WHITENING_DEVIATIONS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda c: floor(256 * c::DOUBLE)::BIGINT) AS x
    FROM embeddings WHERE len(list_filter(embedding, lambda c: isfinite(c))) = len(embedding)
),
sums AS (
    SELECT place, count(*) AS n, sum(entry) AS total
    FROM (SELECT unnest(x) AS entry, generate_subscripts(x, 1) AS place
          FROM (SELECT DISTINCT x FROM vectors))
    GROUP BY place
)
SELECT vec_id, n, sum((n * x[place] - total) * (n * x[place] - total))::BIGINT AS deviation
FROM vectors JOIN sums ON place <= len(x) GROUP BY vec_id, n"""
