"""User-behavior CSV lines: ``user_id,item_id,category_id,behavior,ts``.

Lines are decoded strictly: no header detection, quoting or trimming.  A
line splits at every comma with trailing empty pieces dropped; it needs at
least five pieces, and extra pieces are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamlens.functions import int32_text, int64_text, split_dropping_trailing_empty
from streamlens.operators.logs import _materialize
from streamlens.operators.ordered import block_of, running_count
from streamlens.operators.windows import pane_windows

PAGE_VIEW = "pv"


def decode_behavior_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Add typed columns and ``reason`` (null, 'too_few_fields' or 'bad_number')."""
    staged = _materialize(lines, split_dropping_trailing_empty(F.col(value_col), ",").alias("_p"))
    p = F.col("_p")
    staged = staged.select(
        "*",
        int64_text(F.get(p, F.lit(0))).alias("user_id"), int64_text(F.get(p, F.lit(1))).alias("item_id"),
        int32_text(F.get(p, F.lit(2))).alias("category_id"), F.get(p, F.lit(3)).alias("behavior"),
        int64_text(F.get(p, F.lit(4))).alias("ts"))
    reason = (F.when(F.size("_p") < 5, F.lit("too_few_fields"))
              .when(F.col("user_id").isNull() | F.col("item_id").isNull()
                    | F.col("category_id").isNull() | F.col("ts").isNull(), F.lit("bad_number")))
    return staged.withColumn("reason", reason).drop("_p")


def accepted_behavior(decoded: DataFrame) -> DataFrame:
    return (decoded.where(F.col("reason").isNull())
            .select("line_id", "user_id", "item_id", "category_id", "behavior", "ts"))


def rejected_behavior(decoded: DataFrame) -> DataFrame:
    return (decoded.where(F.col("reason").isNotNull())
            .select("line_id", "file_name", "line_no", "value", "reason"))


def behavior_counts(rows: DataFrame) -> DataFrame:
    """Rows per exact behavior text (partial aggregation on every partition)."""
    return rows.groupBy("behavior").agg(F.count(F.lit(1)).alias("n"))


def page_view_count(rows: DataFrame) -> DataFrame:
    """One row ('pv', n); no row at all when there is no page view."""
    return behavior_counts(rows.where(F.col("behavior") == PAGE_VIEW))


def page_views_running(rows: DataFrame, block_lines: int = 1 << 16) -> DataFrame:
    """Running page-view count in reading order (file_name, line_no).

    Every page view shares one key, so the running count is split into
    blocks of ``block_lines`` lines per file with a carry-in per block."""
    pv = (rows.where(F.col("behavior") == PAGE_VIEW)
          .select("line_id", "behavior", "file_name", "line_no")
          .withColumn("_block", block_of("line_no", block_lines)))
    return (running_count(pv, order=["file_name", "line_no", "line_id"],
                          bucket=["file_name", "_block"], out="n")
            .select("line_id", "behavior", "n"))


def distinct_users(rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact rows and HyperLogLog++ distinct users per behavior text."""
    return (rows.groupBy("behavior")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.approx_count_distinct("user_id", rsd).alias("n_users")))


def hot_items(rows: DataFrame, size_s: int = 3600, slide_s: int = 300, top: int = 10) -> DataFrame:
    """The ``top`` most viewed items of every sliding window, ties by item.

    Views are counted per item and pane, panes are merged into windows, and
    each task keeps its own best items of a window before they meet."""
    views = rows.where(F.col("behavior") == PAGE_VIEW).select("item_id", "ts")
    counts = pane_windows(views, ["item_id"], "ts", size_s, slide_s, {"n_views": F.count(F.lit(1))})
    best = Window.partitionBy("window_start").orderBy(F.desc("n_views"), F.asc("item_id"))
    return (counts.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .select("window_start", "rank", "item_id", "n_views"))


def item_funnel(rows: DataFrame) -> DataFrame:
    """Per viewed item: users who viewed it, and of them those who put it in
    the cart or bought it at or after their first view.

    Each user's rows for an item shrink to three times on the map side, and
    the users of a popular item are counted in parts."""
    def seen(behavior: str, pick):
        return pick(F.when(F.col("behavior") == behavior, F.col("ts")))
    users = rows.groupBy("item_id", "user_id").agg(
        seen(PAGE_VIEW, F.min).alias("_viewed"), seen("cart", F.max).alias("_carted"), seen("buy", F.max).alias("_bought"))
    return (users.where(F.col("_viewed").isNotNull()).groupBy("item_id")
            .agg(F.count(F.lit(1)).alias("n_viewers"),
                 F.count_if(F.col("_carted") >= F.col("_viewed")).alias("n_carted"),
                 F.count_if(F.col("_bought") >= F.col("_viewed")).alias("n_buyers")))
