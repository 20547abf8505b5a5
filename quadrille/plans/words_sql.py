"""DuckDB SQL reference implementations of the queries in :mod:`quadrille.plans.words`."""

from quadrille.plans.links_sql import all_node_ranks_sql

_WORD_LIST = r"regexp_extract_all(text, '[^ \t\r\n,:.!]+')"
_TOKENS = (
    f"SELECT file_name, written_at, unnest({_WORD_LIST}) AS word FROM corpus_lines"
)

TOKEN_COUNTS = r"""
SELECT word, count(*) AS n
FROM (SELECT unnest(regexp_split_to_array(regexp_replace(text, '[ \t,:.!]+$', ''), '[ \t,:.!]'))
          AS word
      FROM corpus_lines WHERE NOT regexp_full_match(text, '[ \t,:.!]+'))
GROUP BY word
"""

WORD_DOCUMENT_COUNTS = f"""
SELECT word, count(*) AS n, count(DISTINCT doc_id) AS n_docs
FROM (SELECT doc_id, unnest({_WORD_LIST}) AS word FROM documents) GROUP BY word
"""

TOP_WORDS_PER_FILE = f"""
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY n DESC, word)::INT AS place,
    word, n, n / sum(n) OVER (PARTITION BY file_name) AS share
FROM (SELECT file_name, word, count(*) AS n FROM ({_TOKENS}) GROUP BY file_name, word)
QUALIFY place <= 10
"""

VOCABULARY_BY_FREQUENCY = f"""
SELECT word, n, row_number() OVER by_frequency AS place,
    sum(n) OVER by_frequency / sum(n) OVER () AS coverage
FROM (SELECT word, count(*) AS n FROM ({_TOKENS}) GROUP BY word)
WINDOW by_frequency AS (ORDER BY n DESC, word)
"""

_ADJACENT_WORD_LINKS = f"""
SELECT unnest([a, b]) AS src, unnest([b, a]) AS dst
FROM (SELECT unnest(words) AS a, unnest(words[2:]) AS b
      FROM (SELECT {_WORD_LIST} AS words FROM corpus_lines))
WHERE b IS NOT NULL
"""

WORD_RANKS = f"""
SELECT name AS word, n_outgoing AS n_links, rank AS word_rank FROM ({all_node_ranks_sql(_ADJACENT_WORD_LINKS)})
"""

WORD_COUNTS_WITH_TIMESTAMPS = f"""
SELECT word, count(*) AS n, min(written_at) AS first_seen_at, max(written_at) AS last_seen_at
FROM ({_TOKENS}) GROUP BY word
"""

INVERTED_INDEX = r"""
WITH split AS (
    SELECT doc_id,
        regexp_split_to_array(regexp_replace(text, '(\r\n|\n|\r)\z', ''), '\r\n|\n|\r') AS lines
    FROM documents WHERE text <> ''),
numbered AS (SELECT doc_id, unnest(lines) AS line, unnest(range(len(lines)))::INT AS number FROM split),
tokens AS (
    SELECT doc_id, number, unnest(regexp_split_to_array(rtrim(line, e' \t,:.!'), '[ \t,:.!]')) AS word
    FROM numbered WHERE NOT regexp_full_match(line, '[ \t,:.!]+'))
SELECT word, doc_id, count(*) AS n, list_sort(list(DISTINCT number)) AS line_numbers
FROM tokens GROUP BY word, doc_id
"""
