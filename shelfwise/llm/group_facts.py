"""Joining rows with facts about their groups when a few groups hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Groups with at least this part of all rows are broadcast; there can be no more than this many.
LARGE_GROUPS = 1000


def join_group_facts(rows: DataFrame, facts: DataFrame, key: str, size: str) -> DataFrame:
    """``rows`` with the columns of ``facts``, which has one row per ``key``; null where it has none.

    ``size`` names the column of ``facts`` that counts a group's rows. Rows of large groups
    meet their facts by a broadcast, so no task receives a whole large group; all other rows
    meet them by a shuffle on ``key``. ``facts`` is read three times: stage it first.
    """
    total = facts.agg(F.sum(size)).first()[0] or 0
    is_large = F.col(size) * LARGE_GROUPS >= total
    values = F.struct(*[c for c in facts.columns if c != key])
    large = facts.where(is_large).select(key, values.alias("_large"))
    small = facts.where(~is_large).select(F.col(key).alias("_key"), F.lit(0).cast("long").alias("_spot"), values.alias("_small"))
    met = rows.join(F.broadcast(large), key, "left")
    done = F.col("_large").isNotNull()
    # Rows that are done take part in the shuffle join without a key, so they need another column to spread by.
    met = (met.withColumn("_open", F.when(~done, F.col(key)))
           .withColumn("_at", F.when(done | F.col(key).isNull(), F.pmod(F.xxhash64(*rows.columns), F.lit(1 << 30)))
                       .otherwise(F.lit(0))))
    joined = met.join(small, (F.col("_open") == F.col("_key")) & (F.col("_at") == F.col("_spot")), "left")
    found = F.coalesce("_large", "_small")
    return joined.select(*rows.columns, *[found[c].alias(c) for c in facts.columns if c != key])
