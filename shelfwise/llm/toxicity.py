"""Toxicity by a chain of linear classifiers over words and word beginnings.

Categories are predicted one after the other; each model also sees the probabilities of the
categories before it. In training these come from models that have not seen the document
(out-of-fold predictions), so that later models learn how far to trust earlier ones.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from shelfwise.llm.words import Words, distinct, iter_words

#: Labelled texts read per category and value, and the longest of them: 80 MB at most.
SAMPLE_PER_VALUE = 2000
SAMPLE_TEXT_BYTES = 10_000
#: Word beginnings of these many bytes count besides whole words.
PREFIX_BYTES = [4, 5, 6]
HASH_BITS = 20
MOST_FEATURES = 600
FOLDS = 4
RIDGE = 3e-4


def text_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of each word occurrence, and the text (within ``words``) it is in."""
    kinds = [words.hashes, *(words.prefix_hashes(n) + np.uint64(n) for n in PREFIX_BYTES)]
    text = np.repeat(np.arange(len(words.rows)), np.diff(words.bounds))
    return (np.concatenate(kinds) >> np.uint64(64 - HASH_BITS)).astype(np.int64), np.tile(text, len(kinds))


def _logit(p: np.ndarray) -> np.ndarray:
    p = np.clip(p, 1e-4, 1 - 1e-4)
    return np.log(p / (1 - p)) / 4


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _fit_linear(x: np.ndarray, y: np.ndarray, steps: int = 12) -> np.ndarray:
    """Ridge-penalised logistic regression by Newton steps; the last weight is the bias."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)]).astype(np.float32)
    ridge = np.full(x.shape[1], RIDGE, np.float32)
    ridge[-1] = 1e-6
    w = np.zeros(x.shape[1], np.float32)
    for _ in range(steps):
        p = _sigmoid(x @ w).astype(np.float32)
        slope = x.T @ (p - y.astype(np.float32)) / len(x) + ridge * w
        bend = (x.T * (p * (1 - p) + np.float32(1e-4))) @ x / len(x) + np.diag(ridge)
        move = np.linalg.solve(bend.astype(float), slope.astype(float)).astype(np.float32)
        w -= move
        if np.abs(move).max() < 1e-3:
            break
    return w


class ChainModel:
    """Linear models of several categories, each fed with the probabilities before it."""

    def __init__(self, texts: list[str], labels: np.ndarray, categories: list[str]):
        """``labels`` has a row per text and a 0/1 column per category, NaN where unknown."""
        self.categories, self.models = categories, []
        docs, features = _document_features(texts)
        fold = np.arange(len(texts)) % FOLDS
        before = np.zeros((len(texts), 0), np.float32)
        for k in range(len(categories)):
            y = labels[:, k]
            known = ~np.isnan(y)
            chosen = _telling_features(docs, features, y)
            x = np.hstack([_matrix(docs, features, chosen, len(texts)), before])
            outside = np.full(len(texts), np.nanmean(y) if known.any() else 0.0, np.float32)
            for f in range(FOLDS):
                if (train := known & (fold != f)).any() and (fold == f).any():
                    outside[fold == f] = self._apply(x[fold == f], _fit_linear(x[train], y[train]))
            weights = _fit_linear(x[known], y[known]) if known.any() else np.zeros(x.shape[1] + 1, np.float32)
            self.models.append((chosen, weights))
            before = np.hstack([before, _logit(outside)[:, None].astype(np.float32)])

    @staticmethod
    def _apply(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
        return _sigmoid(x @ weights[:-1] + weights[-1])

    def predict(self, column: pa.Array) -> np.ndarray:
        """Probabilities of every category for every text of a string column."""
        out = np.zeros((len(column), len(self.categories)))
        tables = []
        for chosen, weights in self.models:
            table = np.zeros(1 << HASH_BITS, np.float32)
            table[chosen] = weights[:len(chosen)]
            tables.append(table)
        any_ = reduce(np.logical_or, [t != 0 for t in tables])
        for words in iter_words(column):
            features, text = text_features(words)
            hit = any_[features]
            pairs = distinct(text[hit] << HASH_BITS | features[hit])
            text, features = pairs >> HASH_BITS, pairs & ((1 << HASH_BITS) - 1)
            before = np.zeros((len(words.rows), 0))
            for k, (chosen, weights) in enumerate(self.models):
                z = np.bincount(text, tables[k][features], len(words.rows)) + weights[-1]
                p = _sigmoid(z + before @ weights[len(chosen):-1])
                out[words.rows.start:words.rows.stop, k] = p
                before = np.hstack([before, _logit(p)[:, None]])
        return out


def _document_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``(document, feature)`` pairs as two arrays."""
    parts = [np.empty(0, np.int64)]
    for words in iter_words(pa.array(texts, pa.string())):
        features, text = text_features(words)
        parts.append(distinct((text + words.rows.start) << HASH_BITS | features))
    pairs = np.concatenate(parts)
    return pairs >> HASH_BITS, pairs & ((1 << HASH_BITS) - 1)


def _telling_features(docs: np.ndarray, features: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Features whose share of documents differs most surely between the two classes."""
    n1, n0 = max(1, (y == 1).sum()), max(1, (y == 0).sum())
    with1 = np.bincount(features[y[docs] == 1], minlength=1 << HASH_BITS)
    with0 = np.bincount(features[y[docs] == 0], minlength=1 << HASH_BITS)
    share = (with1 + with0 + 1) / (n1 + n0 + 2)
    z = np.abs(with1 / n1 - with0 / n0) / np.sqrt(share * (1 - share) * (1 / n1 + 1 / n0))
    best = np.argsort(-z, kind="stable")[:MOST_FEATURES]
    return np.sort(best[z[best] > 4])


def _matrix(docs: np.ndarray, features: np.ndarray, chosen: np.ndarray, n: int) -> np.ndarray:
    place = np.full(1 << HASH_BITS, -1)
    place[chosen] = np.arange(len(chosen))
    out, at = np.zeros((n, len(chosen)), np.float32), place[features]
    out[docs[at >= 0], at[at >= 0]] = 1
    return out


def fit(documents: DataFrame, labels: DataFrame, categories: list[str]) -> ChainModel:
    """Fit on a bounded sample of labelled documents, in the order of a hash of ``doc_id``.

    ``labels(doc_id, <categories>)`` holds 0, 1 or null. Documents with
    ``crc32(doc_id) % 3 = 1`` are held out for measuring accuracy.
    """
    usable = labels.where(F.crc32(F.col("doc_id").cast("string")) % 3 != 1).dropDuplicates(["doc_id"])
    some = [usable.where(F.col(c) == v).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_PER_VALUE)
            for c in categories for v in (0, 1)]
    chosen = reduce(DataFrame.union, some).select("doc_id", *categories).distinct()
    rows = (documents.select("doc_id", "text").where(F.octet_length("text").between(1, SAMPLE_TEXT_BYTES))
            .join(F.broadcast(chosen), "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id", "text").collect())
    known = np.array([[np.nan if r[c] is None else r[c] for c in categories] for r in rows], float)
    return ChainModel([r["text"] for r in rows], known.reshape(len(rows), len(categories)), categories)


def score_toxicity(documents: DataFrame, model: ChainModel) -> DataFrame:
    """``documents`` with a column ``p_<category>`` per category of the model.

    Every row is scored by its whole text alone; a null text scores as an empty one. All
    columns are kept, those of the same name replaced.
    """
    added = [f"p_{c}" for c in model.categories]
    documents = documents.drop(*added)
    names = documents.columns
    schema = StructType([*documents.schema.fields, *(StructField(c, DoubleType()) for c in added)])

    def score(batches):
        for batch in batches:
            p = model.predict(batch.column(names.index("text")))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *(pa.array(p[:, k], pa.float64()) for k in range(len(added)))], [*names, *added])

    return documents.mapInArrow(score, schema)


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """The toxic documents of ``root``, with the probability of each category of the chain.

    The chain asks first whether a text is of low quality, then whether it is toxic.
    """
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{root}/labels.parquet").select(
        "doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    scored = score_toxicity(documents, fit(documents, labels, ["low_quality", "toxic"]))
    return scored.where("p_toxic >= 0.5").select("doc_id", "p_low_quality", "p_toxic")
