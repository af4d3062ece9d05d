"""Short codes for vectors: each of four parts is replaced by its nearest codebook entry.

Components become integers first, so every distance is exact and results do not depend on
how Spark splits the table. Codebooks are refined in rounds: parts are assigned to their
nearest entries, then each entry moves to the mean of its parts.

A part remembers its entry and their exact distance. If that entry stayed where it was, no
other unmoved entry can have become nearer, so the part is compared with the moved entries
only. All other parts are compared with the whole codebook. Of entries at equal distance
the one with the lower index wins in both cases.

Only codebooks, of a fixed size, travel between the cluster and the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.group_facts import join_group_facts
from shelfwise.session import drop_staged, stage

SCALE = 1024
PARTS = 4
ENTRIES = 256
ROUNDS = 4
#: Scaled components are held within this bound, so that sums of squares stay exact.
LARGEST = 1 << 26
EXACT_DOUBLES = 1 << 53

_STATE = "vec_id long, label string, scaled array<int>, codes array<int>, gaps array<long>"


def distances(x: np.ndarray, book: np.ndarray) -> np.ndarray:
    """Exact squared distances of integer rows ``x`` from every row of ``book``."""
    reach = max(int(np.abs(x).max(initial=1)), int(np.abs(book).max(initial=1)))
    # Matrix products of doubles are much faster, and exact while all sums stay below 2 to the 53rd.
    kind = np.float64 if 4 * x.shape[1] * reach * reach < EXACT_DOUBLES else np.int64
    a, b = x.astype(kind), book.astype(kind)
    return ((a * a).sum(1)[:, None] - 2 * (a @ b.T) + (b * b).sum(1)).astype(np.int64)


def nearest(x: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of every row and its squared distance; ties go to the lower index."""
    found = distances(x, book)
    codes = found.argmin(1)
    return codes, found[np.arange(len(x)), codes]


def reassign(x: np.ndarray, book: np.ndarray, moved: np.ndarray, codes: np.ndarray,
             gaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What :func:`nearest` gives, from an earlier assignment and the entries that moved since."""
    codes, gaps = codes.copy(), gaps.copy()
    lost = moved[codes]
    candidates = np.flatnonzero(moved)
    stayed = np.flatnonzero(~lost)
    if len(candidates) and len(stayed):
        at, gap = nearest(x[stayed], book[candidates])
        entry = candidates[at]
        better = (gap < gaps[stayed]) | ((gap == gaps[stayed]) & (entry < codes[stayed]))
        codes[stayed[better]], gaps[stayed[better]] = entry[better], gap[better]
    if lost.any():
        codes[lost], gaps[lost] = nearest(x[lost], book)
    return codes, gaps


def _matrix(column: pa.ListArray, n: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(n, -1)


def _lists(values: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    n, width = values.shape
    return pa.ListArray.from_arrays(pa.array(np.arange(0, n * width + 1, width), pa.int32()), pa.array(values.ravel(), kind))


def _assigner(books: np.ndarray, moved: np.ndarray | None):
    """A function for ``mapInArrow`` that assigns every part; ``moved`` is None in the first round."""
    parts, _, width = books.shape

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = len(batch)
            if not n:
                continue
            x = _matrix(batch.column("scaled"), n).reshape(n, parts, width)
            codes, gaps = np.empty((n, parts), np.int64), np.empty((n, parts), np.int64)
            if moved is not None:
                old_codes, old_gaps = (_matrix(batch.column(c), n) for c in ("codes", "gaps"))
            for p in range(parts):
                codes[:, p], gaps[:, p] = (nearest(x[:, p], books[p]) if moved is None else reassign(
                    x[:, p], books[p], moved[p], old_codes[:, p], old_gaps[:, p]))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("vec_id", "label", "scaled")), _lists(codes, pa.int32()),
                 _lists(gaps, pa.int64())], ["vec_id", "label", "scaled", "codes", "gaps"])

    return assign


def _sums(shape: tuple[int, int, int]):
    """A function for ``mapInArrow``: how many parts each entry has in a task, and their sums."""
    parts, entries, width = shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((parts * entries, width), np.int64), np.zeros(parts * entries, np.int64)
        for batch in batches:
            n = len(batch)
            if n:
                x = _matrix(batch.column("scaled"), n).reshape(n * parts, width)
                slots = (_matrix(batch.column("codes"), n) + np.arange(parts) * entries).ravel()
                order = np.argsort(slots, kind="stable")
                used, first = np.unique(slots[order], return_index=True)
                sums[used] += np.add.reduceat(x[order], first)
                counts += np.bincount(slots, minlength=len(counts))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(counts[used], pa.int64()),
                                          _lists(sums[used], pa.int64())], ["slot", "n", "sums"])

    return add


def _moved_books(state: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks with each used entry at the rounded-down mean of its parts."""
    width = books.shape[2]
    means = (state.select("scaled", "codes").mapInArrow(_sums(books.shape), "slot int, n long, sums array<long>")
             .groupBy("slot").agg(F.sum("n").alias("n"), *[F.sum(F.col("sums")[k]).alias(f"s{k}") for k in range(width)]))
    out = books.copy().reshape(-1, width)
    for row in means.collect():  # at most one row per codebook entry
        out[row["slot"]] = [row[f"s{k}"] // row["n"] for k in range(width)]
    return out.reshape(books.shape)


def compress_vectors(vectors: DataFrame, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes of ``vectors(vec_id, label, embedding)`` and the codebooks they refer to.

    The first result has, per vector, ``vec_id``, ``label`` (as text), and per part ``codes``
    and ``gaps``, the squared distances. The second holds the codebooks by part, entry and
    position. Codebooks start as the parts of the vectors with the smallest ids; with fewer
    than 256 vectors they are shorter.

    Vectors that are null, empty or hold null or non-finite components are left out, and so
    are vectors of another length than the one with the smallest id, or of a length that
    does not divide by four. Components beyond 65536 count as that bound. Repeated rows each
    get a code. Other columns are ignored. An empty table gives an empty result.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    usable = (vectors.select("vec_id", F.col("label").cast("string").alias("label"), "embedding")
              .where(finite & (F.size("embedding") > 0) & (F.size("embedding") % PARTS == 0)))
    bound = F.lit(float(LARGEST))
    scaled = F.transform("embedding", lambda x: F.floor(
        F.greatest(-bound, F.least(bound, x.cast("double") * SCALE))).cast("int"))
    usable = usable.select("vec_id", "label", scaled.alias("scaled"))
    seeds = [r["scaled"] for r in usable.orderBy("vec_id", "scaled").limit(ENTRIES).collect()]
    size = len(seeds[0]) if seeds else PARTS
    seeds = [s for s in seeds if len(s) == size]
    books = np.array(seeds, np.int64).reshape(len(seeds), PARTS, size // PARTS).transpose(1, 0, 2)
    none = F.lit(None)
    state = (usable.where(F.size("scaled") == size)
             .select("*", none.cast("array<int>").alias("codes"), none.cast("array<long>").alias("gaps")))
    if not seeds:
        return state.drop("scaled"), books
    moved, last = None, None
    for turn in range(rounds + 1):
        state = stage(state.mapInArrow(_assigner(books, moved), _STATE), "vector-codes")
        if last is not None:
            drop_staged(last)
        last = state
        if turn < rounds:
            new = _moved_books(state, books)
            moved, books = (new != books).any(2), new
    return state.drop("scaled"), books


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """Code and error of every embedding of ``root``, and the errors' sum per label."""
    codes, books = compress_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    code = F.array_join(F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "")
    error = F.aggregate("gaps", F.lit(0).cast("long"), lambda total, gap: total + gap)
    known = F.when(F.col("label").isNull(), F.lit("")).otherwise(F.concat(F.lit("="), F.col("label")))
    coded = codes.select("vec_id", code.alias("code"), error.alias("error"), known.alias("label"))
    labels = stage(coded.groupBy("label").agg(F.sum("error").alias("label_error"), F.count("*").alias("n")), "label-errors")
    return join_group_facts(coded, labels, "label", "n").select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
