"""DuckDB statements stating what the word jobs return."""

_TOKENS = r"""
tok AS (
  SELECT line_id, CAST(pos - 1 AS INTEGER) AS pos, word
  FROM (SELECT line_id, list_filter(regexp_split_to_array(lower(value), '[^a-z0-9_]+'), lambda w: w <> '') AS ws
        FROM text_lines),
       unnest(ws) WITH ORDINALITY AS u(word, pos))
"""

WORD_TOKENS = f"WITH {_TOKENS} SELECT line_id, pos, word FROM tok"

WORD_COUNT = f"WITH {_TOKENS} SELECT word, count(*) AS n FROM tok GROUP BY word"

WORD_COUNT_RUNNING = f"""WITH {_TOKENS}
SELECT line_id, pos, word, count(*) OVER (PARTITION BY word ORDER BY line_id, pos
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n
FROM tok"""

TOP_WORDS = f"""WITH {_TOKENS}, c AS (SELECT word, count(*) AS n FROM tok GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
FROM c ORDER BY n DESC, word LIMIT 100"""

WORD_TOTALS = f"WITH {_TOKENS} SELECT count(DISTINCT word) AS n_words, count(*) AS n_tokens FROM tok"
