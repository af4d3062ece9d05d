"""Exact self-join of documents on the Jaccard similarity of their word shingles.

A document's set holds its distinct five-word shingles (its whole word sequence if it has
fewer words). Two documents link when the sets' similarity reaches a threshold. The join
is a grouped prefix join:

1. Documents with equal sets collapse into one node.
2. Shingles are counted over the whole corpus. With each node's shingles in order from
   rare to frequent, two nodes can only link if they share one of their first
   ``n - ceil(threshold * n) + 1`` shingles, the prefix. A node whose prefix has only
   shingles that no other node holds links with nothing and is done.
3. Remaining nodes with the same prefix and the same size form one group. Group pairs come
   from shared prefix shingles; pairs whose sizes rule a link out are filtered.
4. Group pairs are expanded and members verified exactly: first each group against a few
   partners, one a turn, which joins up most copies; then every pair whose members are still
   in different components. Pairs within a component cannot change it and are never built, so
   thousands of copies of one text do not cost their square.

Shingles are compared by 40 bits of their hash and their bucket, sets by 64 bits. Steps 1 to 3 move packed arrays rather
than one row per shingle: a corpus has about as many shingles as words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.components import connected_components
from shelfwise.llm.words import iter_words, mix, shingles
from shelfwise.session import stage

THRESHOLD_PERCENT = 75
FLUSH_SHINGLES = 1_500_000
RESIDUE_BITS = np.uint64(40)
TOKEN_BYTES = 6
#: Turns in which nodes are tried against one partner each before all open pairs are.
PARTNER_TURNS = 2

_PACKED = "bucket int, nodes binary, sizes binary, counts binary, low binary, high binary"


def shingle_join(documents: DataFrame, percent: int = THRESHOLD_PERCENT) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``documents(doc_id, text)``.

    ``component_id`` is the smallest ``doc_id`` that can be reached by links, the
    document's own included. Null, empty and blank texts have no shingles and link with
    nothing. Rows that repeat a ``doc_id`` are kept, each with its own size. Other columns
    are ignored. An empty table gives an empty result.
    """
    documents = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    sets = stage(documents.mapInArrow(_summaries, "doc_id long, n_shingles long, node long"), "sets")
    records = stage(_candidates(documents.select("text"), percent), "records")
    links = _links(records, percent)
    joined = connected_components(links)
    label = F.coalesce("component", "node")
    nodes = (sets.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("first"))
             .join(joined, "node", "left").select("node", "first", label.alias("component")))
    smallest = nodes.groupBy("component").agg(F.min("first").alias("component_id"))
    nodes = nodes.join(smallest, "component").select("node", "component_id")
    return (sets.join(nodes, "node", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def _text_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Per text: its batch, its row, its sorted set of shingle hashes and the set's hash."""
    for batch in batches:
        for words in iter_words(batch.column("text")):
            hashes, bounds = shingles(words)
            for a, b in zip(bounds[:-1], bounds[1:]):
                hashes[a:b].sort()
            new = np.ones(len(hashes), bool)
            new[1:] = hashes[1:] != hashes[:-1]
            new[bounds[:-1][np.diff(bounds) > 0]] = True
            hashes, bounds = hashes[new], np.concatenate([[0], np.cumsum(new)])[bounds]
            sizes = np.diff(bounds)
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes + np.repeat(sizes, sizes).astype(np.uint64)))])
            keys = mix(sums[bounds[1:]] - sums[bounds[:-1]])
            for row, a, b, key in zip(words.rows, bounds[:-1], bounds[1:], keys):
                yield batch, row, hashes[a:b], key


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sizes, keys, current = [], [], None

    def done(batch):
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id").cast(pa.int64()), pa.array(sizes, pa.int64()),
             pa.array(np.array(keys, np.uint64).view(np.int64))], ["doc_id", "n_shingles", "node"])

    for batch, _, own, key in _text_sets(batches):
        if current is not None and batch is not current:
            yield done(current)
            sizes, keys = [], []
        current = batch
        sizes.append(len(own))
        keys.append(key)
    if current is not None:
        yield done(current)


def _candidates(texts: DataFrame, percent: int) -> DataFrame:
    """Nodes that share a prefix shingle: ``node, size, prefix, shared``.

    ``prefix`` holds the prefix shingles that other nodes hold too, ``shared`` all such
    shingles of the node, packed.
    """
    buckets = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def deal(batches):
        seen: set[int] = set()
        held, n = [], 0
        for _, _, own, key in _text_sets(batches):
            if len(own) and int(key) not in seen:
                seen.add(int(key))
                held.append((key, own))
                n += len(own)
                if n >= FLUSH_SHINGLES:
                    yield from _dealt(held, buckets)
                    held, n = [], 0
        if held:
            yield from _dealt(held, buckets)

    def count(batches):
        parts = _by_bucket(batches)
        for bucket in sorted(parts):
            yield from _counted(bucket, parts.pop(bucket), buckets)

    dealt = texts.mapInArrow(deal, _PACKED).repartitionById(buckets, "bucket")
    counted = dealt.mapInArrow(count, f"{_PACKED}, freq binary, home int").repartitionById(buckets, "home")
    return counted.mapInArrow(lambda batches: _prefixes(batches, percent),
                              "node long, size long, prefix array<long>, shared binary")


def _packed(bucket: int, nodes, sizes, counts, residues) -> dict:
    return {"bucket": int(bucket), "nodes": nodes.tobytes(), "sizes": sizes.astype(np.uint32).tobytes(),
            "counts": counts.astype(np.uint32).tobytes(), "low": residues.astype(np.uint32).tobytes(),
            "high": (residues >> np.uint64(32)).astype(np.uint8).tobytes()}


def _unpacked(row: dict) -> tuple:
    residues = (np.frombuffer(row["high"], np.uint8).astype(np.uint64) << np.uint64(32)) | \
        np.frombuffer(row["low"], np.uint32)
    return (np.frombuffer(row["nodes"], np.uint64), np.frombuffer(row["sizes"], np.uint32),
            np.frombuffer(row["counts"], np.uint32), residues)


def _batch(rows: list[dict], names: str) -> pa.RecordBatch:
    kinds = {"bucket": pa.int32(), "home": pa.int32()}
    names = [part.split()[0] for part in names.split(", ")]
    return pa.RecordBatch.from_arrays(
        [pa.array([r[c] for r in rows], kinds.get(c, pa.binary())) for c in names], names)


def _dealt(held: list[tuple], buckets: int) -> Iterator[pa.RecordBatch]:
    """Split the sets of some nodes by shingle: one row per bucket of shingles."""
    nodes = np.array([key for key, _ in held], np.uint64)
    sizes = np.array([len(own) for _, own in held], np.int64)
    hashes = np.concatenate([own for _, own in held])
    owner = np.repeat(np.arange(len(held), dtype=np.int32), sizes)
    bucket = ((hashes >> RESIDUE_BITS) % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket.astype(np.uint16) if buckets < 65536 else bucket, kind="stable")
    residues = (hashes & np.uint64((1 << 40) - 1))[order]
    owner, ends = owner[order], np.searchsorted(bucket[order], np.arange(buckets + 1))
    rows = []
    for b in range(buckets):
        own = owner[ends[b]:ends[b + 1]]
        if len(own):
            first = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]]))
            who = own[first]
            rows.append(_packed(b, nodes[who], sizes[who], np.diff(np.append(first, len(own))),
                                residues[ends[b]:ends[b + 1]]))
    yield _batch(rows, _PACKED)


def _by_bucket(batches: Iterator[pa.RecordBatch]) -> dict[int, list]:
    parts: dict[int, list] = {}
    for batch in batches:
        for row in batch.to_pylist():
            parts.setdefault(row["bucket"], []).append(_unpacked(row))
    return parts


def _counted(bucket: int, parts: list[tuple], homes: int) -> Iterator[pa.RecordBatch]:
    """Count the nodes of each shingle; send those that several hold home to their nodes."""
    nodes, sizes, counts = (np.concatenate([p[i] for p in parts]) for i in range(3))
    residues = np.concatenate([p[3] for p in parts])
    _, first = np.unique(nodes, return_index=True)
    fresh = np.zeros(len(nodes), bool)
    fresh[first] = True  # equal sets that several tasks have seen count once
    keep = np.repeat(fresh, counts)
    residues, owner = residues[keep], np.repeat(np.arange(len(nodes)), np.where(fresh, counts, 0))
    order = np.argsort(residues)
    ordered = residues[order]
    first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(ordered) else order
    times = np.diff(np.append(first, len(ordered)))
    freq = np.empty(len(ordered), np.uint32)
    freq[order] = np.repeat(times, times)
    shared = freq > 1
    residues, owner, freq = residues[shared], owner[shared], freq[shared]
    home = (nodes[owner] % np.uint64(homes)).astype(np.int64)
    order = np.lexsort((owner, home))
    residues, owner, freq, home = residues[order], owner[order], freq[order], home[order]
    ends = np.searchsorted(home, np.arange(homes + 1))
    rows = []
    for h in range(homes):
        part = slice(ends[h], ends[h + 1])
        own = owner[part]
        if len(own):
            first = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]]))
            who = own[first]
            rows.append(_packed(bucket, nodes[who], sizes[who], np.diff(np.append(first, len(own))),
                                residues[part]) | {"freq": freq[part].tobytes(), "home": h})
    if rows:
        yield _batch(rows, f"{_PACKED}, freq binary, home int")


def prefix_length(size, percent: int):
    """How many of its rarest shingles a set must compare to find every set similar to it."""
    return size - (size * percent + 99) // 100 + 1


def prefix_length_column(size, percent: int):
    return size - F.ceil(size * percent / 100) + 1


def _prefixes(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    nodes, sizes, tokens, freqs = [], [], [], []
    for batch in batches:
        for row in batch.to_pylist():
            who, size, counts, residues = _unpacked(row)
            nodes.append(np.repeat(who, counts))
            sizes.append(np.repeat(size, counts))
            tokens.append(residues | (np.uint64(row["bucket"]) << RESIDUE_BITS))
            freqs.append(np.frombuffer(row["freq"], np.uint32))
    if not nodes:
        return
    nodes, sizes, tokens, freqs = map(np.concatenate, (nodes, sizes, tokens, freqs))
    _, group, n_shared = np.unique(nodes, return_inverse=True, return_counts=True)
    open_ = (sizes - n_shared[group]) < prefix_length(sizes.astype(np.int64), percent)
    nodes, sizes, tokens, freqs = nodes[open_], sizes[open_], tokens[open_], freqs[open_]
    order = np.lexsort((tokens, freqs, nodes))
    nodes, sizes, tokens = nodes[order], sizes[order], tokens[order]
    bounds = np.flatnonzero(np.concatenate([[True], nodes[1:] != nodes[:-1], [True]])) if len(nodes) else [0]
    rows = []
    for a, b in zip(bounds[:-1], bounds[1:]):
        size = int(sizes[a])
        reach = prefix_length(size, percent) - (size - (b - a))
        rows.append((nodes[a].view(np.int64), size, tokens[a:a + reach].view(np.int64),
                     pack(np.sort(tokens[a:b]))))
        if len(rows) == 1000 or b == bounds[-1]:
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int64()),
                 pa.array([r[2] for r in rows], pa.list_(pa.int64())),
                 pa.array([r[3] for r in rows], pa.binary())], ["node", "size", "prefix", "shared"])
            rows = []


def pack(tokens: np.ndarray) -> bytes:
    return tokens.view(np.uint8).reshape(-1, 8)[:, :TOKEN_BYTES].tobytes()


def unpack(data: bytes) -> np.ndarray:
    wide = np.zeros((len(data) // TOKEN_BYTES, 8), np.uint8)
    wide[:, :TOKEN_BYTES] = np.frombuffer(data, np.uint8).reshape(-1, TOKEN_BYTES)
    return wide.view(np.uint64).ravel()


def _links(records: DataFrame, percent: int) -> DataFrame:
    """Enough verified links ``(a, b)`` between nodes to connect every component."""
    same = ["size", "prefix_key"]
    keyed = records.withColumn("prefix_key", F.xxhash64("prefix"))
    groups = stage(keyed.groupBy(*same).agg(F.min("node").alias("group"), F.first("prefix").alias("prefix"),
                                              F.count("*").alias("members")), "groups")
    members = stage(keyed.select("node", *same).join(groups.select(*same, "group"), same)
                    .select("node", "group", "size"), "members")
    postings = _postings(groups, percent)
    links = stage(_verified(members.where("node != group").select(
        F.col("node").alias("a"), F.col("group").alias("b")), records, percent), "links")
    for turn in range(PARTNER_TURNS):
        _, spread = _spread(members, postings, links)
        links = stage(links.union(_verified(_partners(spread, turn), records, percent)), "links")
    placed, spread = _spread(members, postings, links)
    return links.union(_verified(_open_pairs(placed, spread, percent), records, percent))


def _postings(groups: DataFrame, percent: int) -> DataFrame:
    """``group, size, token, at``: where each group has its shared prefix shingles.

    The shingles of one passage tend to have the same groups. Of shingles with equal lists
    only the first in order stays: the others would find the same pairs again. A shingle
    of a single group stays if that has several members, which may link with one another.
    """
    lead = prefix_length_column(F.col("size"), percent) - F.size("prefix")
    all_ = stage(groups.select("group", "size", "members", lead.alias("lead"), F.posexplode("prefix").alias("k", "token"))
                 .select("group", "size", "members", "token", (F.col("lead") + F.col("k")).alias("at")), "postings")
    lists = all_.groupBy("token").agg(
        F.count("*").alias("n"), F.sum("at").alias("place"), F.bit_xor(F.xxhash64("group")).alias("x"),
        F.bit_xor(F.xxhash64("group", F.lit(1))).alias("y"), F.sum("members").alias("nodes")).where("nodes > 1")
    first = lists.groupBy("n", "x", "y").agg(F.min_by("token", F.struct("place", "token")).alias("token"))
    return stage(all_.drop("members").join(first.select("token"), "token", "left_semi"), "postings")


def _spread(members: DataFrame, postings: DataFrame, links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every node's component, and the lists that still span several components.

    A list has a row per group and component, with one of their nodes, and names its main
    component, the one with the most nodes.
    """
    placed = stage(members.join(connected_components(links), "node", "left")
                   .withColumn("component", F.coalesce("component", "node")), "placed")
    lists = postings.join(placed.groupBy("group", "component").agg(
        F.count("*").alias("n"), F.min("node").alias("node")), "group")
    parts = lists.groupBy("token", "component").agg(F.sum("n").alias("n"))
    main = (parts.groupBy("token").agg(F.max_by("component", F.struct("n", "component")).alias("main"),
                                       F.count("*").alias("parts")).where("parts > 1").select("token", "main"))
    return placed, stage(lists.join(main, "token"), "spread")


def _partners(spread: DataFrame, turn: int) -> DataFrame:
    """One partner for every node, in another component than its own, a different kind each turn.

    Candidates are the nodes that have a list's shingle earliest: few rarer shingles come
    before it, so they are the least altered of many near copies and link with most of them.
    Of the candidates from its lists, a node first tries the least altered one, then the one
    that it meets most often.
    """
    heads = spread.groupBy("token").agg(F.min_by(F.struct("node", "component", "at"), F.struct("at", "node")).alias("head"))
    met = (spread.join(heads, "token").where(F.col("component") != F.col("head.component"))
           .groupBy(F.col("node").alias("a"), F.col("head.node").alias("b"))
           .agg(F.count("*").alias("hits"), F.min("head.at").alias("at")))
    order = F.struct(-F.col("at"), "hits", "b") if turn == 0 else F.struct("hits", -F.col("at"), "b")
    return met.groupBy("a").agg(F.max_by("b", order).alias("b"))


def _open_pairs(placed: DataFrame, spread: DataFrame, percent: int) -> DataFrame:
    """Node pairs of different components that share a prefix shingle and may be similar.

    If the shingle is the first that two sets share, what follows it bounds their overlap.
    """
    left = spread.where("component != main").select(
        "token", F.col("group").alias("g"), F.col("component").alias("c"), F.col("size").alias("s"),
        F.col("at").alias("p"))
    most = F.least(F.col("size") - F.col("at"), F.col("s") - F.col("p"))
    pairs = left.join(spread, "token").where(
        (F.col("component") != F.col("c"))
        & ((F.col("component") == F.col("main")) | (F.col("component") > F.col("c")))
        & (100 * most >= percent * (F.col("size") + F.col("s") - most))
    ).select("g", "c", F.col("group").alias("h"), F.col("component").alias("d")).distinct()
    a = placed.select(F.col("group").alias("g"), F.col("component").alias("c"), F.col("node").alias("a"))
    b = placed.select(F.col("group").alias("h"), F.col("component").alias("d"), F.col("node").alias("b"))
    return pairs.join(a, ["g", "c"]).join(b, ["h", "d"]).select("a", "b")


def _verified(pairs: DataFrame, records: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` of nodes whose whole sets reach the threshold."""
    left = records.select(F.col("node").alias("a"), F.col("size").alias("size_a"), F.col("shared").alias("set_a"))
    right = records.select(F.col("node").alias("b"), F.col("size").alias("size_b"), F.col("shared").alias("set_b"))

    def verify(batches):
        for batch in batches:
            a, b, size_a, set_a, size_b, set_b = (batch.column(c) for c in (
                "a", "b", "size_a", "set_a", "size_b", "set_b"))
            keep = []
            for i in range(len(batch)):
                x, y = unpack(set_a[i].as_py()), unpack(set_b[i].as_py())
                common = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * common >= percent * (size_a[i].as_py() + size_b[i].as_py() - common))
            yield pa.RecordBatch.from_arrays([a, b], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return pairs.join(left, "a").join(right, "b").mapInArrow(verify, "a long, b long")


def document_links(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate components of every document of ``root``."""
    return shingle_join(spark.read.parquet(f"{root}/documents.parquet"))
