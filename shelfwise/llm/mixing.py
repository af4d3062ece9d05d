"""Mix sources to target shares by repeating or leaving out documents at random.

Each source has a repetition rate, its target share over its present share. A document is
repeated as often as a Poisson variable with that mean says; the variable is read off the
document's own hash, so the same seed always gives the same mix, on any cluster, also when
tasks run again. The copies are then dealt over all partitions and ordered by hash: a global
shuffle in one exchange. Everything runs in Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.session import stage

#: Without given weights, a source's share is its number of documents to this power.
SHARE_POWER = 0.7
#: Sources up to which the table of rates is broadcast: some 100 bytes to 1 kB each.
BROADCAST_SOURCES = 20_000
SALTS = 64
#: Larger means are split into equal parts of at most this mean, whose counts add up.
PART_MEAN = 16.0
LARGEST_DRAW = 100


def _uniform(*parts: Column) -> Column:
    """A number in (0, 1) that depends on ``parts`` alone."""
    return (F.shiftrightunsigned(F.xxhash64(*parts), 11) + 0.5) / float(1 << 53)


def _poisson_cdf(mean: Column) -> Column:
    """Cumulative chances of 0, 1, 2, ... for a mean of at most PART_MEAN."""
    start = F.struct(F.exp(-mean).alias("p"), F.exp(-mean).alias("sum"), F.array(F.exp(-mean)).alias("cdf"))

    def add(acc, k):
        p = acc["p"] * mean / k
        return F.struct(p.alias("p"), (acc["sum"] + p).alias("sum"),
                        F.array_append(acc["cdf"], acc["sum"] + p).alias("cdf"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(LARGEST_DRAW)), start, add, lambda acc: acc["cdf"])


def source_rates(documents: DataFrame, weights: DataFrame | None = None, epochs: float = 1.0) -> DataFrame:
    """``(source, rate)``: how often a document of each source is to appear on average.

    ``weights(source, weight)`` are the target shares, in any unit; a source without one, or
    with a null or negative one, gets none. ``epochs`` is the size of the mix over the
    present size. A null source is a source of its own.
    """
    counts = documents.groupBy("source").agg(F.count("*").alias("n"))
    if weights is None:
        targets = counts.withColumn("weight", F.pow(F.col("n").cast("double"), F.lit(SHARE_POWER)))
    else:
        given = weights.groupBy(F.col("source").alias("_s")).agg(F.sum("weight").alias("weight"))
        targets = counts.join(given, F.col("source").eqNullSafe(F.col("_s")), "left").drop("_s")
    targets = stage(targets.withColumn("weight", F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0))), "targets")
    total = targets.agg(F.sum("n").alias("n"), F.sum("weight").alias("weight")).first()
    scale = epochs * total["n"] / total["weight"] if total["weight"] else 0.0
    return targets.select("source", (F.col("weight") * scale / F.col("n")).alias("rate"))


def mix_sources(documents: DataFrame, weights: DataFrame | None = None, epochs: float = 1.0,
                seed: int = 1) -> DataFrame:
    """``documents`` repeated to the target shares, in random order, with ``copy`` from 1.

    Repeated rows of one ``doc_id`` are repeated equally often. All columns are kept, whatever
    their names; one named ``copy`` is replaced. No documents, or no positive weight, give no
    rows.
    """
    rates = source_rates(documents, weights, epochs)
    parts = F.ceil(F.col("rate") / PART_MEAN)
    source = [F.coalesce("source", F.lit("")).alias("name"), F.col("source").isNull().alias("unnamed")]
    keys = ["name", "unnamed"]
    rates = stage(rates.where("rate > 0").select(
        *source, parts.alias("parts"), _poisson_cdf(F.col("rate") / parts).alias("cdf")), "rates")
    keyed = documents.drop("copy").select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), *source)
    if rates.count() <= BROADCAST_SOURCES:
        drawn = keyed.join(F.broadcast(rates), keys)
    else:
        salted = rates.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
        drawn = keyed.withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(SALTS)).cast("int")).join(salted, [*keys, "salt"])
    copies = F.aggregate(
        F.sequence(F.lit(1).cast("long"), F.col("parts")), F.lit(0),
        lambda acc, i: acc + F.size(F.filter("cdf", lambda c: c < _uniform(F.lit(seed), F.col("id"), i))))
    repeated = (drawn.withColumn("copies", copies).where("copies > 0")
                .select("row", "id", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
                .select("row", "copy", F.xxhash64(F.lit(seed), F.lit("place"), "id", "copy").alias("place")))
    n = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return repeated.repartition(n, "place").sortWithinPartitions("place").select("row.*", "copy")


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents of ``root``, large sources thinned and small ones repeated."""
    return mix_sources(spark.read.parquet(f"{root}/documents.parquet"))
