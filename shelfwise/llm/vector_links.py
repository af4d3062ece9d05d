"""Find all pairs of near-duplicate embeddings through a pivot-permutation index.

Every vector is described by the reference vectors nearest to it, in order. Vectors with a
high cosine share some of these pivots, so an inverted list per pivot brings them together; what
meets there is verified by its exact cosine. How many pivots that takes depends on the number
of references and on how the vectors spread, so it is found by trial on pairs of known cosine.

Angles obey the triangle inequality, which spares most of the work for large groups of
copies. Vectors within half the permitted angle of a common centre form a ball and are all
linked with one another; two balls are linked member by member only where their centres and
radii leave the answer open. So a group of copies costs about its size, not its square.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.components import connected_components
from shelfwise.session import stage

MIN_COSINE = 0.9
#: Least share of pairs at just MIN_COSINE that meet in a list.
RECALL = 0.999
#: Reference vectors: the square root of the number of vectors, within these bounds.
FEWEST_REFERENCES, MOST_REFERENCES = 16, 2048
#: Vectors compared at once when balls are formed; list entries per task when they are joined.
BALL_ROWS, LIST_ROWS = 2000, 20_000
TRIAL_PAIRS = 2000
SLACK = 1e-7

_BALL = "ball long, radius double, size long, centre binary, ids array<long>, vectors binary, pivots array<int>"


def _directions(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors in double precision, and the rows they come from.

    Null, empty and zero vectors and those with null or non-finite components are left out,
    as are those whose length differs from the most common one in the batch.
    """
    rows, out = [], []
    for k, value in enumerate(column):
        v = value.values
        if v is None or not len(v) or v.null_count:
            continue
        x = v.to_numpy(zero_copy_only=False).astype(np.float64)
        if np.isfinite(x).all() and (top := np.abs(x).max()) > 0:
            x = x / top
            rows.append(k)
            out.append(x / np.sqrt((x * x).sum()))
    return np.array(rows, np.int64), out


def reference_vectors(vectors: DataFrame, n: int) -> tuple[np.ndarray, int]:
    """At most ``n`` references, and by how many of the nearest to index a vector.

    References are vectors in the order of a hash of their id, near copies skipped. Four times ``n`` vectors are looked at. Only vectors of the most common length count.
    """
    rows = (vectors.where("embedding IS NOT NULL").orderBy(F.xxhash64("vec_id"), "vec_id").limit(4 * n)
            .select("embedding").toArrow().column(0).combine_chunks())
    _, found = _directions(rows)
    if not found:
        return np.empty((0, 0)), 0
    sizes = [len(x) for x in found]
    usual = max(set(sizes), key=lambda s: (sizes.count(s), s))
    kept: list[np.ndarray] = []
    for most in (0.8, 0.98):  # closer ones only if too few others exist, as with a common direction
        for x in found:
            if len(x) == usual and len(kept) < n and (not kept or (np.array(kept) @ x).max() < most):
                kept.append(x)
    references = np.array(kept)
    return references, pivot_count(np.array([x for x in found if len(x) == usual][-TRIAL_PAIRS:]), references)


def pivot_count(sample: np.ndarray, references: np.ndarray) -> int:
    """How many nearest references two vectors at MIN_COSINE need, to share one with RECALL.

    Tried on each vector of ``sample`` and a second one turned from it towards the next vector.
    """
    away = np.roll(sample, 1, axis=0)
    away = away - (away * sample).sum(1, keepdims=True) * sample
    length = np.sqrt((away * away).sum(1, keepdims=True))
    usable = length[:, 0] > 1e-6
    if not usable.any():
        return 1
    x = sample[usable]
    y = MIN_COSINE * x + np.sqrt(1 - MIN_COSINE ** 2) * (away / np.maximum(length, 1e-6))[usable]
    ranks = [np.argsort(np.argsort(-(v @ references.T), axis=1), axis=1) for v in (x, y)]
    return int(np.quantile(np.maximum(*ranks).min(1), RECALL, method="higher")) + 1


def _balls(ids: np.ndarray, x: np.ndarray, references: np.ndarray, n_pivots: int, half: float) -> list[dict]:
    """Cover some vectors with balls whose members all link; most hold one vector.

    A ball has the pivots of all its members.
    """
    pivots = np.argsort(-(x @ references.T), axis=1, kind="stable")[:, :n_pivots].astype(np.int32)
    near = pivots[:, 0]
    balls = []
    for pivot in np.unique(near):
        left = np.flatnonzero(near == pivot)
        close = x[left] @ x[left].T >= np.cos(1.4 * half)
        free = np.ones(len(left), bool)
        for k in np.argsort(-close.sum(1), kind="stable"):
            if not free[k]:
                continue
            members = np.flatnonzero(close[k] & free)
            centre = x[left[members]].sum(0)
            centre /= np.sqrt((centre * centre).sum())
            angles = np.arccos(np.clip(x[left[members]] @ centre, -1, 1))
            inside = angles <= half - SLACK
            if len(members) == 1 or not inside[members == k].all():
                members, centre, angles, inside = np.array([k]), x[left[k]], np.zeros(1), np.ones(1, bool)
            members, angles = members[inside], angles[inside]
            free[members] = False
            own = left[members]
            balls.append({"ball": int(ids[own].min()), "radius": float(angles.max()) if len(own) > 1 else 0.0,
                          "size": len(own), "centre": centre.tobytes(), "ids": ids[own], "vectors": x[own].tobytes(),
                          "pivots": np.unique(pivots[own])})
    return balls


def _record_batch(rows: list[dict], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "double": pa.float64(), "binary": pa.binary(), "boolean": pa.bool_(),
             "array<long>": pa.list_(pa.int64()), "array<int>": pa.list_(pa.int32())}
    fields = [part.split(" ") for part in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], kinds[k]) for n, k in fields],
                                      [n for n, _ in fields])


def _near_balls(table: pa.Table, limit: float) -> pa.Table:
    """Pairs of balls in the same inverted list that may hold links; each pair in one list only."""
    key = table["key"].to_numpy()
    order = np.argsort(key, kind="stable")
    ball, radius, size = (table[c].to_numpy()[order] for c in ("ball", "radius", "size"))
    centres = np.frombuffer(b"".join(table["centre"].take(pa.array(order)).to_pylist()), np.float64).reshape(len(order), -1)
    pivots = [frozenset(p) for p in table["pivots"].take(pa.array(order)).to_pylist()]
    ends = np.flatnonzero(np.concatenate([[True], np.diff(key[order]) != 0, [True]]))
    found = []
    for start, end in zip(ends[:-1], ends[1:]):
        for first in range(start, end, BALL_ROWS):
            rows = slice(first, min(first + BALL_ROWS, end))
            cosine = np.clip(centres[rows] @ centres[start:end].T, -1, 1)
            reach = radius[rows, None] + radius[None, start:end]
            single = reach == 0
            angle = np.arccos(cosine)
            possible = np.where(single, cosine >= MIN_COSINE, angle - reach <= limit + SLACK)
            a, b = np.nonzero(possible & (ball[rows, None] < ball[None, start:end]))
            sure = single[a, b] | (angle[a, b] + reach[a, b] <= limit - SLACK)
            for i, j, s in zip(a + first, b + start, sure):
                if min(pivots[i] & pivots[j]) == key[order[start]]:
                    found.append({"a": ball[i], "b": ball[j], "size_a": size[i], "size_b": size[j], "sure": s})
    return pa.Table.from_batches([_record_batch(found, "a long, b long, size_a long, size_b long, sure boolean")])


def link_vectors(vectors: DataFrame) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every ``vec_id`` of ``vectors(vec_id, embedding)``.

    Vectors link from a cosine of MIN_COSINE on. ``component_id`` is the smallest id that links
    reach, and the vector with that id is kept. Null, empty and zero vectors, and those with
    null or non-finite components or another length than the rest, link with nothing. Rows
    that repeat an id count once, with the smallest of their vectors.
    """
    spark = vectors.sparkSession
    vectors = stage(vectors.groupBy("vec_id").agg(F.min("embedding").alias("embedding")), "vectors")
    n = vectors.count()
    references, n_pivots = reference_vectors(vectors, int(np.clip(np.sqrt(n), FEWEST_REFERENCES, MOST_REFERENCES)))
    limit = float(np.arccos(MIN_COSINE))

    def cover(batches):
        for batch in batches:
            for start in range(0, len(batch), BALL_ROWS):
                part = batch.slice(start, BALL_ROWS)
                rows, found = _directions(part.column("embedding"))
                same = [k for k, x in enumerate(found) if references.size and len(x) == references.shape[1]]
                if same:
                    ids = part.column("vec_id").to_numpy()[rows[same]]
                    yield _record_batch(_balls(ids, np.array([found[k] for k in same]), references, n_pivots, limit / 2), _BALL)

    balls = stage(vectors.mapInArrow(cover, _BALL), "balls")
    lists = balls.select(F.explode("pivots").alias("key"), "ball", "radius", "size", "centre", "pivots")
    tasks = max(1, n * n_pivots // LIST_ROWS)
    near = stage(lists.groupBy(F.pmod(F.xxhash64("key"), F.lit(tasks)).alias("part")).applyInArrow(
        lambda table: _near_balls(table, limit), "a long, b long, size_a long, size_b long, sure boolean"), "near")

    sure = near.where("sure")
    gained = (sure.select(F.col("a").alias("ball"), F.col("size_b").alias("n")).union(sure.select("b", "size_a"))
              .groupBy("ball").agg(F.sum("n").alias("gained")))
    checked = stage(_member_links(near.where("NOT sure"), balls), "checked")
    own = (checked.select(F.explode("ids").alias("m")).groupBy("m.id").agg(F.sum("m.n").alias("n"))
           .withColumnRenamed("id", "vec_id"))
    part = connected_components(sure.select("a", "b").union(checked.select("a", "b")))
    members = (balls.join(gained, "ball", "left").join(part, balls["ball"] == part["node"], "left")
               .select(F.explode("ids").alias("vec_id"), F.coalesce("component", "ball").alias("component_id"),
                       (F.col("size") - 1 + F.coalesce("gained", F.lit(0))).alias("n_links")))
    found = members.join(own, "vec_id", "left").select(
        "vec_id", (F.col("n_links") + F.coalesce("n", F.lit(0))).alias("n_links"), "component_id")
    return (vectors.select("vec_id").join(found, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def _member_links(pairs: DataFrame, balls: DataFrame) -> DataFrame:
    """Links between the members of balls that lie neither surely near nor surely apart."""
    held = balls.select("ball", "ids", "vectors")
    both = (pairs.select("a", "b").join(held.toDF("a", "ids_a", "vectors_a"), "a")
            .join(held.toDF("b", "ids_b", "vectors_b"), "b"))

    def verify(batches):
        schema = pa.schema([("a", pa.int64()), ("b", pa.int64()),
                            ("ids", pa.list_(pa.struct([("id", pa.int64()), ("n", pa.int64())])))])
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                x = np.frombuffer(r["vectors_a"]).reshape(len(r["ids_a"]), -1)
                y = np.frombuffer(r["vectors_b"]).reshape(len(r["ids_b"]), -1)
                linked = x @ y.T >= MIN_COSINE
                if linked.any():
                    counts = [*zip(r["ids_a"], linked.sum(1)), *zip(r["ids_b"], linked.sum(0))]
                    rows.append({"a": r["a"], "b": r["b"], "ids": [{"id": i, "n": int(n)} for i, n in counts if n]})
            yield pa.RecordBatch.from_pylist(rows, schema)

    return both.mapInArrow(verify, "a long, b long, ids array<struct<id:long,n:long>>")


def embedding_links(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate links and components of all embeddings of ``root``."""
    return link_vectors(spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding"))
