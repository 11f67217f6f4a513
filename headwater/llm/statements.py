"""Independent DuckDB SQL reference implementations of the exact parts of the corpus queries."""

_WORDS = r"""
    regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+')"""

SIMILAR_DOCUMENTS = f"""
WITH RECURSIVE split AS (SELECT doc_id, {_WORDS} AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest([
        array_to_string(words[place : place + 3], ' ')
        FOR place IN generate_series(1, greatest(len(words) - 3, 1))]) AS shingle
    FROM split WHERE len(words) > 0
),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
),
shared AS (
    SELECT a.doc_id, b.doc_id AS partner, count(*) AS common
    FROM shingles AS a JOIN shingles AS b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id
),
links AS (
    SELECT shared.doc_id, partner
    FROM shared JOIN sizes AS a ON a.doc_id = shared.doc_id JOIN sizes AS b ON b.doc_id = partner
    WHERE 100 * common >= 85 * (a.n_shingles + b.n_shingles - common)
),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reach.doc_id, partner FROM reach JOIN links ON links.doc_id = reached
)
SELECT doc_id, n_shingles,
       (SELECT min(reached) FROM reach WHERE reach.doc_id = sizes.doc_id) AS component_id,
       (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
FROM sizes
"""

# ``training`` refers to the documents the model was trained on.
UNIGRAM_SCORES = f"""
WITH counts AS (
    SELECT token, count(*) AS uses
    FROM (SELECT unnest({_WORDS} || ['']) AS token FROM training) GROUP BY token
)
SELECT doc_id, count(*) AS n_tokens, count(uses) AS n_known,
       sum(log10((coalesce(uses, 0) + 1) / (SELECT sum(uses + 1) + 1 FROM counts))) AS base_score
FROM (SELECT doc_id, unnest({_WORDS} || ['']) AS token FROM documents)
LEFT JOIN counts USING (token)
GROUP BY doc_id
"""
