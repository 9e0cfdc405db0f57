"""Brute-force DuckDB reference queries defining the expected output of some corpus jobs."""

EXACT_COPIES_SQL = """
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER same AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""

# Assumes unique document ids.
NEAR_COPIES_SQL = r"""
WITH RECURSIVE
split AS (
    SELECT doc_id, coalesce(text, '') AS whole,
           regexp_extract_all(lower(whole), '[\pL\pM\pN]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
           if(len(words) = 0, whole, array_to_string(words[i:i + 4], ' ')) AS shingle
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 4, 1) + 1)) AS i FROM split)),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))),
reached AS (
    SELECT doc_id, other FROM links
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other)
SELECT doc_id, class_id, n_links, class_size, doc_id = class_id AS kept
FROM (SELECT doc_id, min(other) AS class_id, count(*) AS class_size FROM reached GROUP BY doc_id)
JOIN (SELECT doc_id, count(*) - 1 AS n_links FROM links GROUP BY doc_id) USING (doc_id)
"""

# Assumes unique document ids and item ids.
BENCHMARK_SEARCH_SQL = r"""
WITH
uses AS (
    SELECT doc_id, item_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM (SELECT doc_id, text FROM documents
          UNION ALL BY NAME SELECT item_id, text FROM benchmark)),
counts AS (
    SELECT doc_id, term, count(*) AS tf,
           count(*) OVER (PARTITION BY term) AS df,
           sum(count(*)) OVER (PARTITION BY doc_id) AS size
    FROM uses WHERE doc_id IS NOT NULL GROUP BY doc_id, term),
corpus AS (SELECT count(DISTINCT doc_id) AS texts, sum(tf) AS terms FROM counts),
gains AS (
    SELECT doc_id, term,
           floor(1000 * ln((2 * texts + 2) / (2 * df + 1)))::BIGINT
           * (1000000000 * tf // (1000 * tf + 20 * (50 + 50 * size * texts // terms))) AS gain
    FROM counts, corpus),
scores AS (
    SELECT item_id, doc_id, sum(gain)::BIGINT AS score
    FROM (SELECT DISTINCT item_id, term FROM uses WHERE doc_id IS NULL) JOIN gains USING (term)
    GROUP BY item_id, doc_id)
SELECT item_id, row_number() OVER best_first::INTEGER AS rank, doc_id, score
FROM scores WHERE score > 0
WINDOW best_first AS (PARTITION BY item_id ORDER BY score DESC, doc_id)
QUALIFY rank <= 50
"""
