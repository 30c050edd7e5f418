"""DuckDB statements stating what the connect jobs return."""

CONNECT_STREAMS = """
SELECT 'ints' AS side, line_id AS src_id, line_no AS int_value, CAST(NULL AS VARCHAR) AS text_value
FROM behavior_lines
UNION ALL
SELECT 'texts', line_id, CAST(NULL AS INTEGER), value FROM text_lines"""

CONNECT_SIDE_TEXTS = """
SELECT line_id AS src_id, CAST(NULL AS INTEGER) AS int_value, value AS text_value FROM text_lines"""
