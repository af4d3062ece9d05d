"""Order-dependent building blocks that stay parallel under hot keys.

* :func:`running_sum` computes running totals per key in a fixed order. A plain window
  partitioned by the key would put a best-selling medicine's whole history in one task,
  so the sum is taken in two levels: totals per (key, chunk), a running offset over the
  chunks, then a window inside each (key, chunk). ``chunk`` must be a coarse prefix of the
  order (for example the hour of a timestamp that leads the order).
* :func:`assign_ids` numbers rows 1, 2, ... in a global order by ranges of that order,
  without a single-partition window.
* :func:`overlap_join` pairs two sets of half-open intervals on a number line per key
  and returns the length of each overlap. Both sides are cut into buckets of a per-key
  width, joined on (key, bucket), and each pair is kept only in the bucket where its
  overlap starts. Work grows with the output, not with the product of the two sides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import stage


def running_sum(df: DataFrame, keys: list[str], order: list[Column | str], values: dict[str, Column],
                chunk: Column, inclusive: bool = True, how: str = "sum", busy: Column | None = None) -> DataFrame:
    """Adds, for each ``name: expr`` in ``values``, the running sum of ``expr`` per ``keys``.

    Rows are taken in ``order`` (which must be a total order within a key and must sort
    by ``chunk`` first). ``inclusive`` counts the current row. ``how="max"`` gives the
    running maximum instead (nulls ignored, null before the first value).

    The rows are shuffled once, by (keys, chunk). Each (keys, chunk) group gets its own
    running values and total; only the small table of chunk totals is shuffled again, by
    ``keys``, to turn totals into offsets.

    ``busy``, if given, is true for all rows of the keys that are too large for one task. Only
    those are cut into chunks; the rest need no totals or offsets.
    """
    agg = F.sum if how == "sum" else F.max
    tmp = {name: f"_v_{name}" for name in values}
    d = df.withColumn("_chunk", chunk if busy is None else F.when(busy, chunk))
    if busy is not None:
        d = d.dropna(subset=keys)  # as the join with the offsets does otherwise
    for name, expr in values.items():
        d = d.withColumn(tmp[name], F.coalesce(expr, F.lit(0)) if how == "sum" else expr)
    inside = Window.partitionBy(*keys, "_chunk").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1 if how == "max" and not inclusive else Window.currentRow)
    d = d.select("*", *[agg(tmp[n]).over(inside).alias(f"_in_{n}") for n in values])
    cut = d if busy is None else d.where(F.col("_chunk").isNotNull())
    totals = cut.groupBy(*keys, "_chunk").agg(*[agg(tmp[n]).alias(f"_t_{n}") for n in values])
    before = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "_chunk", *[
        (F.coalesce(F.sum(f"_t_{n}").over(before), F.lit(0)) if how == "sum"
         else F.max(f"_t_{n}").over(before)).alias(f"_o_{n}") for n in values])
    d = d.join(offsets, [*keys, "_chunk"], "inner" if busy is None else "left")
    for n in values:
        if how == "sum":
            run = F.coalesce(F.col(f"_o_{n}"), F.lit(0)) + F.col(f"_in_{n}")
            d = d.withColumn(n, run if inclusive else run - F.col(tmp[n]))
        else:
            d = d.withColumn(n, F.greatest(F.col(f"_o_{n}"), F.col(f"_in_{n}")))
    return d.drop("_chunk", *tmp.values(), *[f"_o_{n}" for n in values],
                  *[f"_in_{n}" for n in values])


def assign_ids(df: DataFrame, order: list[Column | str], start: int, name: str) -> DataFrame:
    """Numbers rows ``start + 1, start + 2, ...`` in ``order``, which must be a total order.

    Rows are dealt out by ranges of ``order``, so no task holds more than its range however
    many rows fall on one day. They are staged with their place in the range, because a
    second computation could draw other ranges.
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = stage(ranged.withColumn("_at", F.monotonically_increasing_id()), f"numbered-{name}")
    # The upper bits of the place are the range, the lower 33 the position in it.
    placed = placed.withColumn("_range", F.shiftright("_at", 33))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range: this window and broadcast are over the list of ranges, not over the rows.
    offsets = (placed.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
               .select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off")))
    position = F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    return (placed.join(F.broadcast(offsets), "_range")
            .withColumn(name, F.lit(start) + F.col("_off") + position + 1)
            .drop("_range", "_at", "_off"))


def overlap_join(left: DataFrame, right: DataFrame, key: str, left_span: tuple[str, str],
                 right_span: tuple[str, str], width: DataFrame) -> DataFrame:
    """Pairs of rows of ``left`` and ``right`` with the same ``key`` whose intervals overlap.

    ``left_span`` and ``right_span`` name the start and end columns of half-open intervals
    ``[start, end)``. ``width`` holds one row per key with a positive bucket width ``_w``.
    Returns the joined columns of both sides plus ``overlap``, the overlap's length.
    Column names other than ``key`` must differ between the two sides.
    """
    ls, le = left_span
    rs, re_ = right_span

    def cut(df: DataFrame, s: str, e: str) -> DataFrame:
        return (df.join(width, key)
                .where(F.col(e) > F.col(s))
                .withColumn("_bucket", F.explode(F.sequence(
                    F.floor(F.col(s) / F.col("_w")).cast("bigint"),
                    F.floor((F.col(e) - 1) / F.col("_w")).cast("bigint")))))

    lb = cut(left, ls, le)
    rb = cut(right, rs, re_).drop("_w")
    lo = F.greatest(F.col(ls), F.col(rs))
    hi = F.least(F.col(le), F.col(re_))
    return (lb.join(rb, [key, "_bucket"])
            .where((hi > lo) & (F.floor(lo / F.col("_w")) == F.col("_bucket")))
            .withColumn("overlap", (hi - lo).cast("bigint"))
            .drop("_bucket", "_w"))
