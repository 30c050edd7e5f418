"""Text files read as numbered lines, also when a file spans many splits."""

from streamlens.sources.text import read_text_lines


def test_line_numbers_follow_the_file(spark, tmp_path):
    # Made-up CSV-like files; the larger one is read in many small splits.
    big = [f"{i},item{i},7,pv,{1700000000 + i}" for i in range(20000)]
    (tmp_path / "a.csv").write_text("\n".join(big) + "\n")
    (tmp_path / "b.csv").write_text("x\ny\nz\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        rows = read_text_lines(spark, str(tmp_path)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    by_file = {}
    for r in rows:
        by_file.setdefault(r["file_name"].rsplit("/", 1)[-1], {})[r["line_no"]] = r["value"]
    assert by_file["b.csv"] == {1: "x", 2: "y", 3: "z"}
    assert by_file["a.csv"] == {i + 1: line for i, line in enumerate(big)}
