"""DuckDB statements that state what the log jobs return, as an independent
check of the Spark plans.  Tables are views named after the landed tables."""

# Decoded log messages: one row per distinct (partition, offset) with the
# decoding outcome.  Shared by the statements below.
_DECODED = r"""
msgs AS (SELECT DISTINCT kafka_partition, kafka_offset, ingest_time, value FROM log_records),
j AS (SELECT *, TRY_CAST(value AS JSON) AS doc FROM msgs),
k AS (
  SELECT *, json_type(doc) AS doc_type,
         json_type(doc, '$."@timestamp"') AS ts_type,
         json_extract_string(doc, '$."@timestamp"') AS ts_text,
         json_type(doc, '$.log') AS log_type,
         json_extract_string(doc, '$.log') AS log_text
  FROM j),
t AS (
  SELECT *,
    CASE WHEN ts_type IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(ts_text AS BIGINT)
         WHEN ts_type = 'DOUBLE' THEN TRY_CAST(trunc(TRY_CAST(ts_text AS DOUBLE)) AS BIGINT)
         WHEN ts_type = 'VARCHAR' AND regexp_full_match(ts_text, '[+-]?[0-9]+') THEN TRY_CAST(ts_text AS BIGINT)
    END AS ts_ms,
    CASE WHEN log_type = 'VARCHAR' THEN log_text END AS line
  FROM k),
s AS (
  SELECT *, list_transform(string_split(regexp_replace(line, '\|+$', ''), '|'),
                           lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS parts
  FROM t),
decoded AS (
  SELECT *,
    CASE WHEN doc_type IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
         WHEN line IS NULL THEN 'no_log'
         WHEN ts_ms IS NULL THEN 'no_timestamp'
         WHEN len(parts) <> 10 THEN 'field_count' END AS reason
  FROM s),
parsed AS (
  SELECT kafka_partition, kafka_offset, ingest_time, ts_ms, epoch_ms(ts_ms) AS event_time,
         parts[1] AS log_time, parts[2] AS path, parts[3] AS request_id, parts[4] AS level,
         parts[5] AS app_name, parts[6] AS host_name, parts[7] AS thread_name,
         parts[8] AS class_name, parts[9] AS tx_id, parts[10] AS message, value AS raw, line
  FROM decoded WHERE reason IS NULL),
err_msg AS (SELECT * FROM parsed WHERE level = 'ERROR' OR contains(message, 'error')),
err_line AS (SELECT * FROM parsed WHERE level = 'ERROR' OR contains(line, 'error'))
"""

_PARSED_COLUMNS = ("kafka_partition, kafka_offset, ts_ms, event_time, log_time, path, request_id, "
                   "level, app_name, host_name, thread_name, class_name, tx_id, message, raw")

LOG_PARSE = f"WITH {_DECODED} SELECT {_PARSED_COLUMNS} FROM parsed"

LOG_REJECTS = (f"WITH {_DECODED} SELECT kafka_partition, kafka_offset, reason, value AS raw "
               "FROM decoded WHERE reason IS NOT NULL")

LOG_SLIM_EVENTS = (f"WITH {_DECODED} SELECT kafka_partition, kafka_offset, ts_ms, app_name, level, line "
                   "FROM parsed")

LOG_ERRORS_BY_MESSAGE = f"WITH {_DECODED} SELECT {_PARSED_COLUMNS} FROM err_msg"

LOG_ERRORS_BY_LINE = (f"WITH {_DECODED} SELECT kafka_partition, kafka_offset, ts_ms, app_name, level, line "
                      "FROM err_line")

_WINDOWED = r"""
pm AS (
  SELECT *, max(ts_ms) OVER (ORDER BY ingest_time, kafka_partition, kafka_offset
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM err_msg),
win AS (
  SELECT pm.*, CAST(floor(ts_ms / 10000.0) AS BIGINT) * 10000 - i * 10000 AS ws
  FROM pm, range(3) r(i))
"""

LOG_WINDOW_COUNTS = f"""WITH {_DECODED}, {_WINDOWED}
SELECT app_name, epoch_ms(ws) AS window_start, epoch_ms(ws + 30000) AS window_end, count(*) AS n_logs
FROM win GROUP BY app_name, ws"""

LOG_WINDOW_ALERTS = f"""WITH {_DECODED}, {_WINDOWED}
SELECT app_name, epoch_ms(ws) AS window_start, epoch_ms(ws + 30000) AS window_end, count(*) AS n_logs,
       list(raw ORDER BY ingest_time, kafka_partition, kafka_offset) AS logs
FROM win WHERE prior_max IS NULL OR prior_max < ws + 35000
GROUP BY app_name, ws HAVING count(*) >= 3"""

WINDOW_ALERT_COUNTS = f"""WITH {_DECODED}, {_WINDOWED}
SELECT app_name, epoch_ms(ws) AS window_start, epoch_ms(ws + 30000) AS window_end, count(*) AS n_logs
FROM win WHERE prior_max IS NULL OR prior_max < ws + 35000
GROUP BY app_name, ws HAVING count(*) >= 3"""

WINDOW_ALERTS_ALL_ROWS = f"""WITH {_DECODED}, {_WINDOWED}
SELECT app_name, epoch_ms(ws) AS window_start, epoch_ms(ws + 30000) AS window_end, count(*) AS n_logs,
       list(raw ORDER BY ingest_time, kafka_partition, kafka_offset) AS logs
FROM win GROUP BY app_name, ws HAVING count(*) >= 3"""

LATE_ERROR_ROWS = f"""WITH {_DECODED}, {_WINDOWED}
SELECT kafka_partition, kafka_offset, any_value(app_name) AS app_name, any_value(ts_ms) AS ts_ms,
       CAST(count(*) AS INTEGER) AS missed, any_value(prior_max - ts_ms) AS lag_ms
FROM win WHERE prior_max >= ws + 35000
GROUP BY kafka_partition, kafka_offset"""

LOG_ALERT_PAYLOADS = f"""WITH {_DECODED}, {_WINDOWED}
SELECT app_name, epoch_ms(ws) AS window_start,
       to_json(list(raw ORDER BY ingest_time, kafka_partition, kafka_offset))::VARCHAR AS logs_json
FROM win WHERE prior_max IS NULL OR prior_max < ws + 35000
GROUP BY app_name, ws HAVING count(*) >= 3"""

APP_ERROR_SUMMARY = f"""WITH {_DECODED}, {_WINDOWED},
alerts AS (SELECT app_name, ws FROM win WHERE prior_max IS NULL OR prior_max < ws + 35000
           GROUP BY app_name, ws HAVING count(*) >= 3)
SELECT p.app_name, count(*) AS n_messages,
       count(*) FILTER (WHERE p.level = 'ERROR' OR contains(p.message, 'error')) AS n_errors_message,
       count(*) FILTER (WHERE p.level = 'ERROR' OR contains(p.line, 'error')) AS n_errors_line,
       coalesce(any_value(a.n), 0) AS n_alerts,
       min(p.event_time) FILTER (WHERE p.level = 'ERROR' OR contains(p.message, 'error')) AS first_error,
       max(p.event_time) FILTER (WHERE p.level = 'ERROR' OR contains(p.message, 'error')) AS last_error
FROM parsed p LEFT JOIN (SELECT app_name, count(*) AS n FROM alerts GROUP BY app_name) a
  ON a.app_name = p.app_name
GROUP BY p.app_name"""

ERROR_RATE_BY_MINUTE = f"""WITH {_DECODED}
SELECT app_name, date_trunc('minute', event_time) AS minute, count(*) AS n_messages,
       count(*) FILTER (WHERE level = 'ERROR' OR contains(message, 'error')) AS n_errors,
       (count(*) FILTER (WHERE level = 'ERROR' OR contains(message, 'error')))::DOUBLE / count(*) AS error_ratio
FROM parsed GROUP BY 1, 2"""

ERRORS_BY_HOST = f"""WITH {_DECODED}
SELECT app_name, host_name, count(*) AS n_errors, min(event_time) AS first_error, max(event_time) AS last_error
FROM err_msg GROUP BY 1, 2"""

TOP_ERROR_MESSAGES = f"""WITH {_DECODED},
c AS (SELECT app_name, message, count(*) AS n FROM err_msg GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY app_name ORDER BY n DESC, message) AS rank FROM c)
SELECT app_name, CAST(rank AS INTEGER) AS rank, message, n FROM r WHERE rank <= 5"""

LOG_REDELIVERIES = """SELECT kafka_partition, kafka_offset, count(*) AS n_copies FROM log_records
GROUP BY 1, 2 HAVING count(*) > 1"""

LOG_RETRY_DUPLICATES = """WITH msgs AS (SELECT DISTINCT kafka_partition, kafka_offset, ingest_time, value
                                        FROM log_records WHERE value IS NOT NULL)
SELECT value, count(*) AS n_messages, min(ingest_time) AS first_ingest FROM msgs
GROUP BY value HAVING count(*) > 1"""

TOPIC_TAIL = """SELECT DISTINCT kafka_partition, kafka_offset, ingest_time, value FROM log_records"""

LOG_ENVELOPE_ENCODE = f"""WITH {_DECODED}
SELECT kafka_partition, kafka_offset,
       json_object('@timestamp', ts_ms, 'log', concat_ws(' | ', log_time, path, request_id, level, app_name,
                   host_name, thread_name, class_name, tx_id, message))::VARCHAR AS value
FROM parsed"""

ROLLING_ALERTS = f"""WITH {_DECODED},
e AS (SELECT kafka_partition, kafka_offset, ts_ms, app_name, level, line,
             count(*) OVER (PARTITION BY app_name ORDER BY ts_ms RANGE BETWEEN 5000 PRECEDING AND CURRENT ROW)
               AS n_recent
      FROM err_line)
SELECT * FROM e WHERE n_recent >= 3"""

TIMER_ALERTS_EVENT_TIME = f"""WITH {_DECODED},
e AS (SELECT kafka_partition, kafka_offset, ts_ms, app_name, level, line,
             15000 + min(ts_ms) OVER (PARTITION BY app_name ORDER BY ts_ms
                                      RANGE BETWEEN 15000 PRECEDING AND CURRENT ROW) AS fire_ms
      FROM err_line),
g AS (SELECT *, count(*) OVER (PARTITION BY app_name, fire_ms) AS g FROM e)
SELECT kafka_partition, kafka_offset, ts_ms, app_name, level, line, fire_ms FROM g WHERE g > 3"""

INGEST_LAG_COUNTS = f"""WITH {_DECODED}
SELECT app_name, count(*) AS n, max(epoch_ms(ingest_time) - ts_ms) AS max_lag FROM parsed GROUP BY 1"""

ERROR_BURSTS = f"""WITH {_DECODED},
l AS (SELECT *, CASE WHEN ts_ms - lag(ts_ms) OVER (PARTITION BY app_name ORDER BY ts_ms, kafka_partition, kafka_offset) <= 30000
                     THEN 0 ELSE 1 END AS new_burst FROM err_msg),
b AS (SELECT *, sum(new_burst) OVER (PARTITION BY app_name ORDER BY ts_ms, kafka_partition, kafka_offset
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS burst FROM l)
SELECT app_name, epoch_ms(min(ts_ms)) AS burst_start, epoch_ms(max(ts_ms)) AS burst_end,
       count(*) AS n_errors, count(DISTINCT host_name) AS n_hosts
FROM b GROUP BY app_name, burst"""

REQUEST_TRACES = f"""WITH {_DECODED},
m AS (SELECT *, level = 'ERROR' OR contains(message, 'error') AS is_error,
             row_number() OVER (PARTITION BY request_id
                                ORDER BY ts_ms, ingest_time, kafka_partition, kafka_offset) AS place
      FROM parsed WHERE request_id <> ''),
a AS (SELECT request_id, app_name, min(place) AS place FROM m GROUP BY ALL)
SELECT m.request_id, min(ts_ms) AS first_ms, max(ts_ms) AS last_ms, count(*) AS n_messages,
       count(*) FILTER (WHERE is_error) AS n_errors,
       any_value((SELECT list(a.app_name ORDER BY a.place) FROM a WHERE a.request_id = m.request_id)) AS apps,
       arg_min(app_name, place) FILTER (WHERE is_error) AS first_error_app
FROM m GROUP BY m.request_id"""
