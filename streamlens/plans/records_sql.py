"""DuckDB statements stating what the config-record jobs return."""

_DECODED = r"""
msgs AS (SELECT DISTINCT kafka_partition, kafka_offset, ingest_time, value FROM config_messages),
j AS (SELECT *, TRY_CAST(value AS JSON) AS doc FROM msgs),
d AS (
  SELECT *, json_type(doc) AS doc_type,
    json_extract_string(doc, '$.label') AS label, json_extract_string(doc, '$.remark') AS remark,
    json_extract_string(doc, '$.value') AS value_text, json_extract_string(doc, '$.voiceValue') AS voice_value,
    json_type(doc, '$.age') AS age_type, json_extract_string(doc, '$.age') AS age_text
  FROM j),
decoded AS (
  SELECT *,
    CASE WHEN age_type IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(age_text AS INTEGER)
         WHEN age_type = 'VARCHAR' AND regexp_full_match(age_text, '[+-]?[0-9]+') THEN TRY_CAST(age_text AS INTEGER)
    END AS age,
    CASE WHEN doc_type IS DISTINCT FROM 'OBJECT' THEN 'bad_json' END AS reason,
    CASE WHEN regexp_full_match(voice_value, '[+-]?[0-9]+') THEN TRY_CAST(voice_value AS INTEGER) END AS voice_int
  FROM d),
parsed AS (SELECT kafka_partition, kafka_offset, ingest_time, label, remark, value_text AS value, voice_value,
                  age, voice_int FROM decoded WHERE reason IS NULL)
"""

_COLS = "kafka_partition, kafka_offset, label, remark, value, voice_value, age"

RECORD_PARSE = f"WITH {_DECODED} SELECT {_COLS} FROM parsed"

RECORD_REJECTS = f"""WITH {_DECODED}
SELECT kafka_partition, kafka_offset, coalesce(reason, 'no_age') AS reason, value AS raw
FROM decoded WHERE reason IS NOT NULL OR age IS NULL"""

RECORD_SCALE = f"""WITH {_DECODED}
SELECT kafka_partition, kafka_offset, label, remark, value, CAST(voice_int::BIGINT * 100 AS VARCHAR) AS voice_value,
       CAST(NULL AS INTEGER) AS age
FROM parsed WHERE voice_int IS NOT NULL"""

RECORD_EVEN = f"WITH {_DECODED} SELECT {_COLS} FROM parsed WHERE voice_int % 2 = 0"

RECORD_ABOVE = f"WITH {_DECODED} SELECT {_COLS} FROM parsed WHERE voice_int > 6"

RECORD_FOLD = f"""WITH {_DECODED},
g AS (SELECT age AS age_key, count(*) AS k,
             string_agg(coalesce(label, 'null'), '' ORDER BY ingest_time, kafka_partition, kafka_offset) AS l,
             string_agg(coalesce(remark, 'null'), '' ORDER BY ingest_time, kafka_partition, kafka_offset) AS r,
             string_agg(coalesce(value, 'null'), '' ORDER BY ingest_time, kafka_partition, kafka_offset) AS v,
             string_agg(coalesce(voice_value, 'null'), '' ORDER BY ingest_time, kafka_partition, kafka_offset) AS vv,
             any_value(label) AS l1, any_value(remark) AS r1, any_value(value) AS v1, any_value(voice_value) AS vv1
      FROM parsed WHERE age IS NOT NULL GROUP BY age)
SELECT age_key, k,
       CASE WHEN k = 1 THEN l1 ELSE l END AS label, CASE WHEN k = 1 THEN r1 ELSE r END AS remark,
       CASE WHEN k = 1 THEN v1 ELSE v END AS value, CASE WHEN k = 1 THEN vv1 ELSE vv END AS voice_value,
       age_key::BIGINT + (k - 1) * CAST(trunc(age_key / 2) AS BIGINT) AS age
FROM g"""

RECORD_FOLD_RUNNING = f"""WITH {_DECODED},
w AS (SELECT *, count(*) OVER o AS k,
             string_agg(coalesce(label, 'null'), '') OVER o AS l,
             string_agg(coalesce(remark, 'null'), '') OVER o AS r,
             string_agg(coalesce(value, 'null'), '') OVER o AS v,
             string_agg(coalesce(voice_value, 'null'), '') OVER o AS vv
      FROM parsed WHERE age IS NOT NULL
      WINDOW o AS (PARTITION BY age ORDER BY ingest_time, kafka_partition, kafka_offset
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT kafka_partition, kafka_offset, age AS age_key, k,
       CASE WHEN k = 1 THEN label ELSE l END AS label, CASE WHEN k = 1 THEN remark ELSE r END AS remark,
       CASE WHEN k = 1 THEN value ELSE v END AS value, CASE WHEN k = 1 THEN voice_value ELSE vv END AS voice_value,
       age::BIGINT + (k - 1) * CAST(trunc(age / 2) AS BIGINT) AS age
FROM w"""

CONFIG_LOAD = f"WITH {_DECODED} SELECT label, remark, value AS \"VALUE\", voice_value FROM parsed"
