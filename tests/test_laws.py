"""Laws, round trips and accuracy bounds that hold for every input."""

import json
from collections import Counter

import duckdb
import pytest

from streamlens.operators import logs as L
from streamlens.plans import behavior as B
from streamlens.plans import behavior_sql as BS
from streamlens.plans import logs as P
from streamlens.plans import words as Wd
from tests.compare import duck
from tests.conftest import data_dir

FOLDERS = ["sf0.01", "odd"]


def _keys(df):
    return Counter((r[0], r[1]) for r in df.select("kafka_partition", "kafka_offset").collect())


@pytest.mark.parametrize("folder", FOLDERS)
def test_envelope_encoding_round_trips(spark, folder):
    d = data_dir(folder)
    parsed = P.log_parse(spark, d)
    encoded = L.encode_envelopes(parsed)
    again = L.accepted_logs(L.decode_envelopes(encoded)).select(*[c for c in L.PARSED_COLUMNS if c != "raw"])
    original = parsed.select(*[c for c in L.PARSED_COLUMNS if c != "raw"])
    assert again.exceptAll(original).count() == 0 and original.exceptAll(again).count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_approximate_distinct_counts(spark, folder):
    d = data_dir(folder)
    exact = {r[0]: r[1] for r in duck(d, BS.BEHAVIOR_USER_COUNTS)
             [["behavior", "n_users"]].itertuples(index=False)}
    for r in B.approx_distinct_users(spark, d).collect():
        assert abs(r["n_users"] - exact[r["behavior"]]) <= 0.05 * exact[r["behavior"]]
    words_exact = Wd.word_count(spark, d).count()
    est = Wd.approx_distinct_words(spark, d).first()
    assert abs(est["n_words"] - words_exact) <= 0.05 * words_exact
    assert est["n_tokens"] == Wd.word_tokens(spark, d).count()


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_hitters_bounds(spark, folder):
    d = data_dir(folder)
    counts = {r["word"]: r["n"] for r in Wd.word_count(spark, d).collect()}
    total = sum(counts.values())
    got = {r["word"]: r["n_est"] for r in Wd.approx_top_words(spark, d).collect()}
    for w, n in counts.items():
        if n >= 0.001 * total:
            assert w in got
        if n < 0.0005 * total:
            assert w not in got
    for w, est in got.items():
        assert abs(est - counts[w]) <= 0.0005 * total


def _rank_ok(values, q, got):
    values = sorted(values)
    n = len(values)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks)


@pytest.mark.parametrize("folder", FOLDERS)
def test_alert_laws(spark, folder):
    d = data_dir(folder)
    alerts = {(r[0], r[1]): r[2] for r in P.log_window_alerts(spark, d).select("app_name", "window_start", "n_logs").collect()}
    all_rows = {(r[0], r[1]): r[2] for r in P.window_alerts_all_rows(spark, d).select("app_name", "window_start", "n_logs").collect()}
    for k, n in alerts.items():
        assert all_rows[k] >= n
    counts = P.window_alert_counts(spark, d).select("app_name", "window_start", "n_logs").collect()
    assert {(r[0], r[1]): r[2] for r in counts} == alerts
    payloads = {(r[0], r[1]): json.loads(r[2]) for r in P.log_alert_payloads(spark, d).collect()}
    logs = {(r[0], r[1]): list(r[2]) for r in P.log_window_alerts(spark, d).select("app_name", "window_start", "logs").collect()}
    assert payloads == logs


def _incidents_model(alert_rows, members):
    out = set()
    by_app = {}
    for app, start, end in alert_rows:
        by_app.setdefault(app, []).append((start, end))
    for app, ws in by_app.items():
        ws.sort()
        cur = None
        for s, e in ws:
            if cur and s <= cur[1]:
                cur = [cur[0], max(cur[1], e), cur[2] + 1, cur[3] | members[(app, s)]]
            else:
                if cur:
                    out.add((app, cur[0], cur[1], cur[2], len(cur[3])))
                cur = [s, e, 1, set(members[(app, s)])]
        out.add((app, cur[0], cur[1], cur[2], len(cur[3])))
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_incidents_match_model(spark, folder):
    from streamlens.operators import windows as Wn
    d = data_dir(folder)
    errs = P.errors_by_message(spark, d)
    members = {}
    for r in Wn.counted_memberships(errs).collect():
        members.setdefault((r["app_name"], r["window_start_ms"]), set()).add((r["kafka_partition"], r["kafka_offset"]))
    alert_rows = [(a, s, s + 30000) for (a, s), m in members.items() if len(m) >= 3]
    members = {k: v for k, v in members.items() if len(v) >= 3}
    got = {(r[0], int(r[1].timestamp() * 1000), int(r[2].timestamp() * 1000), r[3], r[4])
           for r in P.alert_incidents(spark, d).collect()}
    assert got == _incidents_model(alert_rows, members)
