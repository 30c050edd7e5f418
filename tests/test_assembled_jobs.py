"""Assembled jobs from source to sink, stopped and resumed."""

import random

from streamlens.operators.connect import connect
from streamlens.sinks.console import labelled
from streamlens.sources.text import read_text_lines
from streamlens.streaming import jobs
from streamlens.streaming.jobs import  page_view_job

NOW = {"availableNow": True}


def test_page_views_are_counted_from_csv_files(spark, tmp_path):
    # Made-up behavior files; each begins with a header line, which is no valid row.
    r, counts, views = random.Random(3), [], 0
    (tmp_path / "csv").mkdir()

    def keep(rows, batch_id):
        counts.append([tuple(x) for x in rows.collect()])
    for step in range(2):
        for name in "ab":
            kinds = [r.choice(["pv", "pv", "buy", "PV"]) for _ in range(400)]
            views += kinds.count("pv")
            (tmp_path / "csv" / f"{step}{name}.csv").write_text(
                "user,item,category,behavior,ts\n" + "".join(f"{i},7,3,{k},1772409600\n" for i, k in enumerate(kinds)))
        page_view_job(read_text_lines(spark, str(tmp_path / "csv"), streaming=True), str(tmp_path / "ck"),
                      str(tmp_path / "state"), str(tmp_path / "bad"), keep, NOW).awaitTermination(300)
        assert counts[-1] == [("pv", views)]
    bad = spark.read.parquet(str(tmp_path / "bad")).collect()
    assert len(bad) == 4 and {x.line_no for x in bad} == {1} and len({x.line_id for x in bad}) == 4


def test_both_sides_are_printed_with_their_names(spark, tmp_path, monkeypatch):
    def to_memory(rows, label, checkpoint, trigger):
        """Stands in for the console, which the test cannot read."""
        return (labelled(rows, label).writeStream.format("memory").queryName(f"printed_{label}")
                .option("checkpointLocation", checkpoint).trigger(**trigger).start())
    monkeypatch.setattr(jobs, "print_stream", to_memory)
    sides = []
    for name, rows, schema in (("ints", [(1, 41)], "src_id bigint, int_value bigint"),
                               ("texts", [(1, "forty-two")], "src_id bigint, text_value string")):
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / name))
        sides.append(spark.readStream.schema(schema).parquet(str(tmp_path / name)))
    for query in jobs.print_sides_job(connect(*sides), str(tmp_path / "ck"), NOW):
        query.awaitTermination(300)
    assert [tuple(r) for r in spark.table("printed_ints").collect()] == [("ints", 1, 41, None)]
    assert [tuple(r) for r in spark.table("printed_texts").collect()] == [("texts", 1, None, "forty-two")]
