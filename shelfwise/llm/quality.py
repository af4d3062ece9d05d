"""Text quality by compression: does a text resemble good or bad examples?

Two zstandard dictionaries are filled with labelled texts, one good and one bad. A text like
the good ones gets smaller with the good dictionary. The difference of the two sizes, over
the text's own size, is turned into the chance of being good by a monotone curve fitted on
other labelled texts. A long text would soon learn more from itself than from a dictionary, so
all of it is compressed in blocks, each with nothing but the dictionary before it.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

#: Labelled texts read per class: half fill the dictionary, half fit the curve.
SAMPLE_PER_CLASS = 3000
#: Longest text taken into the sample, so that its size is bounded (60 MB at most).
SAMPLE_TEXT_BYTES = 10_000
DICTIONARY_BYTES = 1 << 20
BLOCK_BYTES = 2000
LEVEL = 3
CURVE_POINTS = 40


def is_held_out(doc_id) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def sample_labelled(documents: DataFrame, labels: DataFrame, label: str) -> list[tuple[str, int]]:
    """At most SAMPLE_PER_CLASS labelled texts per class of the 0/1 column ``label``.

    Labels are taken in the order of a hash of ``doc_id``; held-out documents, with
    ``crc32(doc_id) % 3 = 1``, and null labels are left out.
    """
    usable = labels.where((F.crc32(F.col("doc_id").cast("string")) % 3 != 1) & F.col(label).isin(0, 1))
    order = F.xxhash64("doc_id")
    chosen = None
    for value in (0, 1):
        some = (usable.where(F.col(label) == value).select("doc_id", F.col(label).alias("label"))
                .distinct().orderBy(order, "doc_id").limit(SAMPLE_PER_CLASS))
        chosen = some if chosen is None else chosen.union(some)
    rows = (documents.select("doc_id", "text").where(F.octet_length("text").between(1, SAMPLE_TEXT_BYTES))
            .join(F.broadcast(chosen), "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id", "text").collect())
    return [(r["text"], r["label"]) for r in rows]


class CompressionModel:
    """Two dictionaries, and the curve from size difference to the chance of being good."""

    def __init__(self, sample: list[tuple[str, int]], good_share: float):
        texts = {k: [t.encode() for t, label in sample if label == k] for k in (0, 1)}
        self.dictionaries = [b"\n".join(texts[k][::2])[:DICTIONARY_BYTES] for k in (0, 1)]
        compressors = self.compressors()
        values = [np.array([self.difference(t, compressors) for t in texts[k][1::2]]) for k in (0, 1)]
        self.xs, self.ys = _monotone_curve(values[0], values[1], good_share)

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        out = []
        for data in self.dictionaries:
            held = zstandard.ZstdCompressionDict(data or b"\0" * 8, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            held.precompute_compress(level=LEVEL)
            out.append(zstandard.ZstdCompressor(dict_data=held))
        return out

    @staticmethod
    def difference(text: bytes, compressors: list) -> float:
        """How much smaller the good dictionary makes a text than the bad one, by its size."""
        if not text:
            return 0.0
        blocks = [text[at:at + BLOCK_BYTES] for at in range(0, len(text), BLOCK_BYTES)]
        bad, good = (sum(len(c.compress(block)) for block in blocks) for c in compressors)
        return (bad - good) / len(text)

    def score(self, differences) -> np.ndarray:
        return np.interp(differences, self.xs, self.ys)


def _monotone_curve(bad: np.ndarray, good: np.ndarray, good_share: float) -> tuple[np.ndarray, np.ndarray]:
    """Share of good texts by difference, made non-decreasing by pooling neighbours.

    Classes are weighted to their shares among all labels, with one example of each class
    added to every step. Without examples of both classes, the share itself is the score.
    """
    if not len(bad) or not len(good):
        return np.array([0.0]), np.array([good_share])
    x = np.concatenate([bad, good])
    w = np.concatenate([np.full(len(bad), (1 - good_share) / len(bad)), np.full(len(good), good_share / len(good))])
    y = np.concatenate([np.zeros(len(bad)), np.ones(len(good))])
    order = np.argsort(x, kind="stable")
    pools: list[list[float]] = []
    for part in np.array_split(order, min(CURVE_POINTS, len(x))):
        even = w.mean() / 2
        pools.append([x[part].mean(), (w[part] * y[part]).sum() + even, w[part].sum() + 2 * even, 1])
        while len(pools) > 1 and pools[-2][1] / pools[-2][2] > pools[-1][1] / pools[-1][2]:
            a, b = pools.pop(-2), pools.pop()
            n = a[3] + b[3]
            pools.append([(a[0] * a[3] + b[0] * b[3]) / n, a[1] + b[1], a[2] + b[2], n])
    return np.array([p[0] for p in pools]), np.array([p[1] / p[2] for p in pools])


def fit(documents: DataFrame, labels: DataFrame) -> CompressionModel:
    """Fit on labelled documents that are not held out (``labels(doc_id, quality)``)."""
    usable = labels.where((F.crc32(F.col("doc_id").cast("string")) % 3 != 1) & F.col("quality").isin(0, 1))
    share = usable.agg(F.avg("quality")).first()[0]
    return CompressionModel(sample_labelled(documents, labels, "quality"), 0.5 if share is None else float(share))


def score_quality(documents: DataFrame, model: CompressionModel) -> DataFrame:
    """``documents`` with ``score``, the chance that the text is good.

    Every row is scored by its text alone; a null text scores as an empty one. All columns
    are kept; one named ``score`` is replaced.
    """
    documents = documents.drop("score")
    schema = StructType([*documents.schema.fields, StructField("score", DoubleType())])
    names = documents.columns

    def score(batches):
        compressors = model.compressors()
        for batch in batches:
            texts = batch.column(names.index("text"))
            values = [model.difference((t.as_py() or "").encode(), compressors) for t in texts]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(model.score(values), pa.float64())],
                                             [*names, "score"])

    return documents.mapInArrow(score, schema)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document of ``root``, with the rows that never taught the model."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    model = fit(documents, spark.read.parquet(f"{root}/labels.parquet"))
    return score_quality(documents, model).select(
        "doc_id", (F.crc32(F.col("doc_id").cast("string")) % 3 == 1).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
