"""Log jobs against independent DuckDB statements, on regular and odd tables."""

import pytest

from streamlens.plans import logs as P
from streamlens.plans import logs_sql as S
from tests.compare import assert_same, duck
from tests.conftest import data_dir

CASES = [
    (P.log_parse, S.LOG_PARSE, ()),
    (P.log_rejects, S.LOG_REJECTS, ()),
    (P.log_slim_events, S.LOG_SLIM_EVENTS, ()),
    (P.log_errors_by_message, S.LOG_ERRORS_BY_MESSAGE, ()),
    (P.log_errors_by_line, S.LOG_ERRORS_BY_LINE, ()),
    (P.log_window_counts, S.LOG_WINDOW_COUNTS, ()),
    (P.log_window_alerts, S.LOG_WINDOW_ALERTS, ()),
    (P.window_alert_counts, S.WINDOW_ALERT_COUNTS, ()),
    (P.window_alerts_all_rows, S.WINDOW_ALERTS_ALL_ROWS, ()),
    (P.late_error_rows, S.LATE_ERROR_ROWS, ()),
    (P.log_alert_payloads, S.LOG_ALERT_PAYLOADS, ("logs_json",)),
    (P.app_error_summary, S.APP_ERROR_SUMMARY, ()),
    (P.error_rate_by_minute, S.ERROR_RATE_BY_MINUTE, ()),
    (P.errors_by_host, S.ERRORS_BY_HOST, ()),
    (P.top_error_messages, S.TOP_ERROR_MESSAGES, ()),
    (P.log_redeliveries, S.LOG_REDELIVERIES, ()),
    (P.log_retry_duplicates, S.LOG_RETRY_DUPLICATES, ()),
    (P.topic_tail, S.TOPIC_TAIL, ()),
    (P.log_envelope_encode, S.LOG_ENVELOPE_ENCODE, ("value",)),
    (P.rolling_alerts, S.ROLLING_ALERTS, ()),
    (P.timer_alerts_event_time, S.TIMER_ALERTS_EVENT_TIME, ()),
    (P.error_bursts, S.ERROR_BURSTS, ()),
    (P.request_traces, S.REQUEST_TRACES, ()),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,json_cols", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, job, sql, json_cols):
    d = data_dir(folder)
    assert_same(job(spark, d), duck(d, sql), json_columns=json_cols)
