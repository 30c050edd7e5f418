"""DuckDB statements stating what the behavior jobs return."""

_DECODED = r"""
p AS (SELECT *, string_split(regexp_replace(value, ',+$', ''), ',') AS parts FROM behavior_lines),
d AS (
  SELECT *,
    CASE WHEN regexp_full_match(parts[1], '[+-]?[0-9]+') THEN TRY_CAST(parts[1] AS BIGINT) END AS user_id,
    CASE WHEN regexp_full_match(parts[2], '[+-]?[0-9]+') THEN TRY_CAST(parts[2] AS BIGINT) END AS item_id,
    CASE WHEN regexp_full_match(parts[3], '[+-]?[0-9]+') THEN TRY_CAST(parts[3] AS INTEGER) END AS category_id,
    parts[4] AS behavior,
    CASE WHEN regexp_full_match(parts[5], '[+-]?[0-9]+') THEN TRY_CAST(parts[5] AS BIGINT) END AS ts
  FROM p),
decoded AS (
  SELECT *, CASE WHEN len(parts) < 5 THEN 'too_few_fields'
                 WHEN user_id IS NULL OR item_id IS NULL OR category_id IS NULL OR ts IS NULL
                 THEN 'bad_number' END AS reason
  FROM d),
parsed AS (SELECT line_id, user_id, item_id, category_id, behavior, ts, file_name, line_no
           FROM decoded WHERE reason IS NULL)
"""

BEHAVIOR_PARSE = f"WITH {_DECODED} SELECT line_id, user_id, item_id, category_id, behavior, ts FROM parsed"

BEHAVIOR_REJECTS = (f"WITH {_DECODED} SELECT line_id, file_name, line_no, value, reason FROM decoded "
                    "WHERE reason IS NOT NULL")

BEHAVIOR_COUNTS = f"WITH {_DECODED} SELECT behavior, count(*) AS n FROM parsed GROUP BY behavior"

PAGE_VIEW_COUNT = (f"WITH {_DECODED} SELECT behavior, count(*) AS n FROM parsed WHERE behavior = 'pv' "
                   "GROUP BY behavior")

PAGE_VIEWS_RUNNING = f"""WITH {_DECODED}
SELECT line_id, behavior, count(*) OVER (ORDER BY file_name, line_no, line_id
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n
FROM parsed WHERE behavior = 'pv'"""

BEHAVIOR_USER_COUNTS = f"""WITH {_DECODED}
SELECT behavior, count(*) AS n_rows, count(DISTINCT user_id) AS n_users FROM parsed GROUP BY behavior"""

BEHAVIOR_HOT_ITEMS = f"""WITH {_DECODED},
counted AS (SELECT ts - ((ts % 300) + 300) % 300 - i * 300 AS window_start, item_id, count(*) AS n_views
            FROM parsed, range(12) r(i) WHERE behavior = 'pv' GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY n_views DESC, item_id) AS rank FROM counted)
SELECT window_start, CAST(rank AS INTEGER) AS rank, item_id, n_views FROM ranked WHERE rank <= 10"""

BEHAVIOR_ITEM_FUNNEL = f"""WITH {_DECODED},
views AS (SELECT item_id, user_id, min(ts) AS first_view FROM parsed WHERE behavior = 'pv' GROUP BY ALL)
SELECT v.item_id, count(*) AS n_viewers,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM parsed p WHERE p.item_id = v.item_id AND p.user_id = v.user_id
                                      AND p.behavior = 'cart' AND p.ts >= v.first_view)) AS n_carted,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM parsed p WHERE p.item_id = v.item_id AND p.user_id = v.user_id
                                      AND p.behavior = 'buy' AND p.ts >= v.first_view)) AS n_buyers
FROM views v GROUP BY v.item_id"""
