"""DuckDB statements stating what the metric jobs return."""

_DECODED = r"""
msgs AS (SELECT DISTINCT kafka_partition, kafka_offset, ingest_time, value FROM metric_messages),
j AS (SELECT *, TRY_CAST(value AS JSON) AS doc FROM msgs),
d AS (
  SELECT *, json_type(doc) AS doc_type,
    CASE WHEN json_type(doc, '$.name') = 'VARCHAR' THEN json_extract_string(doc, '$.name') END AS name,
    CASE WHEN json_type(doc, '$.timestamp') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract_string(doc, '$.timestamp') AS BIGINT) END AS ts_ms,
    CASE WHEN json_type(doc, '$.fields') = 'OBJECT' THEN json_extract(doc, '$.fields') END AS fields_doc,
    CASE WHEN json_type(doc, '$.tags') = 'OBJECT' THEN json_extract(doc, '$.tags') END AS tags_doc
  FROM j),
decoded AS (
  SELECT *, CASE WHEN doc_type IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
                 WHEN name IS NULL THEN 'no_name'
                 WHEN fields_doc IS NULL THEN 'no_fields'
                 WHEN ts_ms IS NULL THEN 'no_timestamp' END AS reason
  FROM d),
ok AS (SELECT * FROM decoded WHERE reason IS NULL),
fe AS (
  SELECT kafka_partition, kafka_offset, unnest(json_keys(fields_doc)) AS field, fields_doc FROM ok),
fv AS (
  SELECT kafka_partition, kafka_offset, field,
         json_type(fields_doc, '$."' || field || '"') AS vt,
         json_extract_string(fields_doc, '$."' || field || '"') AS vs
  FROM fe),
values_ AS (
  SELECT o.kafka_partition, o.kafka_offset, o.ingest_time, o.name, o.ts_ms,
         CASE WHEN json_type(o.tags_doc, '$.host_ip') = 'VARCHAR' THEN json_extract_string(o.tags_doc, '$.host_ip')
              WHEN json_type(o.tags_doc, '$.host_ip') = 'NULL' THEN NULL
              ELSE json_extract(o.tags_doc, '$.host_ip')::VARCHAR END AS host_ip,
         fv.field, CAST(fv.vs AS DOUBLE) AS value
  FROM ok o JOIN fv USING (kafka_partition, kafka_offset)
  WHERE fv.vt IN ('BIGINT', 'UBIGINT', 'DOUBLE'))
"""

METRIC_REJECTS = (f"WITH {_DECODED} SELECT kafka_partition, kafka_offset, reason, value AS raw "
                  "FROM decoded WHERE reason IS NOT NULL")

METRIC_NAMES = (f"WITH {_DECODED} SELECT kafka_partition, kafka_offset, name, ts_ms, "
                "'metrics_' || name AS index, 'metrics' AS doc_type FROM ok")

METRIC_ROLLUP_MINUTE = f"""WITH {_DECODED}
SELECT name, host_ip, field, date_trunc('minute', epoch_ms(ts_ms)) AS minute, count(*) AS n,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS avg_value
FROM values_ GROUP BY 1, 2, 3, 4"""

METRIC_VALUE_COUNTS = f"WITH {_DECODED} SELECT name, field, count(*) AS n FROM values_ GROUP BY 1, 2"

METRIC_LATEST = f"""WITH {_DECODED}
SELECT name, host_ip, field,
       arg_max(ts_ms, (ts_ms, ingest_time, kafka_partition, kafka_offset)) AS ts_ms,
       arg_max(value, (ts_ms, ingest_time, kafka_partition, kafka_offset)) AS value
FROM values_ GROUP BY 1, 2, 3"""

METRIC_FIELD_ENTRIES = f"""WITH {_DECODED}
SELECT kafka_partition, kafka_offset, field, value FROM values_"""
