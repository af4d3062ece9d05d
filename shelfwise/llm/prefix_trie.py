"""The tree of common openings of conversations, built with double-array tries.

Conversations that start with the same turns share the nodes of these turns. For a model
that processes each shared opening once, the tree tells what that saves.

1. A turn becomes a key of 20 bytes, from its role, text and word count, and a conversation
   the keys of its turns in a row. Texts never leave the task that reads them.
2. Conversations are partitioned by ranges of these keys, so each task gets neighbouring
   openings. Equal conversations fall side by side, and a task that has many of them may
   end in the middle: no opening is too frequent for one task.
3. A task numbers the turns it holds from 0 on, packs its shard of the tree into two arrays
   (BASE and CHECK), walks every conversation through them at once and sums up from the
   leaves to the root.
4. Only nodes on a shard's first and last path can continue in another shard. Their figures
   are added up over shards, less what two neighbouring shards both counted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.group_facts import join_group_facts
from shelfwise.session import stage

KEY_BYTES, COUNT_BYTES = 16, 4
STEP = KEY_BYTES + COUNT_BYTES
#: A shard is packed once it holds this many conversations or turns.
SHARD_ROWS = 200_000
SHARD_TURNS = 1_000_000
#: How many gaps are tried before the children of a node go behind all others.
GAP_TRIES = 32
WORD = r"[^\x20\x09-\x0D]+"

_NODES = ("node binary, parent binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, "
          "n_leaves long, tokens long, words long, ends string, end_id long, first binary, last binary")
_EMPTY = hashlib.sha256().hexdigest()


class DoubleArray:
    """A trie over sequences of small integers in two arrays.

    The child of state ``s`` for code ``c`` is ``t = base[s] + c``, if ``check[t] == s``.
    State 0 is the root. Bases may be negative: a node with one child can use any free place.
    """

    def __init__(self, codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        """Pack the sequences ``codes[starts[i]:starts[i] + lengths[i]]``, given in lexical order of codes' keys.

        Afterwards ``levels[d]`` holds the sequences with more than ``d`` codes and the states
        that these reach with code ``d``.
        """
        self.base = np.zeros(1024, np.int64)
        self.check = np.full(1024, -1, np.int64)
        self.top, self.gap = 1, 1
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        rows, states = np.arange(len(starts)), np.zeros(len(starts), np.int64)
        while True:
            longer = lengths[rows] > len(self.levels)
            rows, states = rows[longer], states[longer]
            if not len(rows):
                break
            code = codes[starts[rows] + len(self.levels)]
            self._add_children(states, code)
            states = self.base[states] + code
            self.levels.append((rows, states))

    def _add_children(self, parents: np.ndarray, codes: np.ndarray) -> None:
        order = np.lexsort((codes, parents))
        parents, codes = parents[order], codes[order]
        new = np.concatenate([[True], (parents[1:] != parents[:-1]) | (codes[1:] != codes[:-1])])
        parents, codes = parents[new], codes[new]
        first = np.flatnonzero(np.concatenate([[True], parents[1:] != parents[:-1]]))
        count = np.diff(np.append(first, len(parents)))
        for at, n in zip(first[count > 1], count[count > 1]):
            self._place(int(parents[at]), codes[at:at + n])
        only = first[count == 1]
        self._reserve(self.top + len(only))
        places = np.arange(self.top, self.top + len(only))
        self.base[parents[only]] = places - codes[only]
        self.check[places] = parents[only]
        self.top += len(only)

    def _place(self, parent: int, codes: np.ndarray) -> None:
        span = codes - codes[0]
        at = self.gap
        for _ in range(GAP_TRIES):
            while at < self.top and self.check[at] >= 0:
                at += 1
            self._reserve(at + int(span[-1]) + 1)
            if (self.check[at + span] < 0).all():
                break
            at += 1
        else:
            at = self.top
            self._reserve(at + int(span[-1]) + 1)
        self.base[parent] = at - int(codes[0])
        self.check[at + span] = parent
        self.top = max(self.top, at + int(span[-1]) + 1)
        while self.gap < self.top and self.check[self.gap] >= 0:
            self.gap += 1

    def _reserve(self, size: int) -> None:
        if size > len(self.base):
            more = max(size, 2 * len(self.base)) - len(self.base)
            self.base = np.concatenate([self.base, np.zeros(more, np.int64)])
            self.check = np.concatenate([self.check, np.full(more, -1, np.int64)])


def _path_keys(path: bytes) -> list[bytes]:
    """A key for every opening of a path, from the empty one to the whole path."""
    digest = hashlib.sha256()
    keys = [digest.digest()[:KEY_BYTES]]
    for at in range(0, len(path), STEP):
        digest.update(path[at:at + STEP])
        keys.append(digest.copy().digest()[:KEY_BYTES])
    return keys


def _shard(paths: list[bytes], ids: list[list[int]]) -> pa.RecordBatch:
    """The nodes of one shard: distinct ``paths`` in order and the conversations of each."""
    lengths = np.array([len(p) // STEP for p in paths], np.int64)
    raw = np.frombuffer(b"".join(paths), np.uint8).reshape(-1, STEP)
    starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    codes = np.unique(raw.view(f"V{STEP}").ravel(), return_inverse=True)[1] if len(raw) else np.empty(0, np.int64)
    trie = DoubleArray(codes.astype(np.int64), starts, lengths)

    n = trie.top
    convs, children = np.zeros(n, np.int64), np.zeros(n, np.int64)
    depth, words = np.zeros(n, np.int64), np.zeros(n, np.int64)
    low, end = np.full(n, np.iinfo(np.int64).max), np.full(n, -1, np.int64)
    sizes, smallest = np.array([len(i) for i in ids], np.int64), np.array([i[0] for i in ids], np.int64)
    counted = raw[:, KEY_BYTES:].copy().view(">u4").ravel().astype(np.int64)
    convs[0], low[0] = sizes.sum(), smallest.min()
    end[np.zeros(int((lengths == 0).sum()), np.int64)] = np.flatnonzero(lengths == 0)
    for d, (rows, states) in enumerate(trie.levels):
        np.add.at(convs, states, sizes[rows])
        np.minimum.at(low, states, smallest[rows])
        depth[states], words[states] = d + 1, counted[starts[rows] + d]
        last = lengths[rows] == d + 1
        end[states[last]] = rows[last]
    used = np.flatnonzero(trie.check[:n] >= 0)
    parent = trie.check[:n]
    children += np.bincount(parent[used], minlength=n)
    leaves, tokens, distinct_words = (children == 0).astype(np.int64), convs * words, words.copy()
    for _, states in reversed(trie.levels):
        states = np.unique(states)
        for total in (leaves, tokens, distinct_words):
            np.add.at(total, parent[states], total[states])

    # The first and the last path may go on in other shards: their nodes get keys by which shards meet.
    keys: dict[int, bytes] = {}
    for k in {0, len(paths) - 1}:
        path = [0]
        for code in codes[starts[k]:starts[k] + lengths[k]]:
            path.append(int(trie.base[path[-1]] + code))
        keys |= zip(path, _path_keys(paths[k]))
    nodes = np.concatenate([[0], used])
    rows = []
    for s in nodes.tolist():
        up, mine = int(parent[s]), ids[end[s]] if end[s] >= 0 else []
        listed = ",".join(map(str, mine))
        rows.append((keys.get(s), keys.get(up), None if up < 0 or up in keys else int(low[up]),
                     listed if s in keys else hashlib.sha256(listed.encode()).hexdigest(), mine[0] if mine else None))
    edge = [None] * len(rows)
    columns = [[r[0] for r in rows], [r[1] for r in rows], depth[nodes], low[nodes], [r[2] for r in rows], convs[nodes],
               children[nodes], leaves[nodes], tokens[nodes], distinct_words[nodes], [r[3] for r in rows],
               [r[4] for r in rows], [paths[0], *edge[1:]], [paths[-1], *edge[1:]]]
    return _batch(columns)


def _batch(columns: list) -> pa.RecordBatch:
    kinds = {"binary": pa.binary(), "long": pa.int64(), "string": pa.string()}
    names, types = zip(*(part.split() for part in _NODES.split(", ")))
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[t]) for c, t in zip(columns, types)], list(names))


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack a task's conversations, which come in order of path and id."""
    paths, ids, n_rows, n_turns = [], [], 0, 0
    for batch in batches:
        for path, conv_id in zip(batch.column("path").to_pylist(), batch.column("conv_id").to_pylist()):
            if n_rows >= SHARD_ROWS or n_turns >= SHARD_TURNS:
                yield _shard(paths, ids)
                paths, ids, n_rows, n_turns = [], [], 0, 0
            if not paths or paths[-1] != path:
                paths.append(path)
                ids.append([])
                n_turns += len(path) // STEP
            ids[-1].append(conv_id)
            n_rows += 1
    if paths:
        yield _shard(paths, ids)


def _counted_twice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What a shard's last path and the next shard's first path made both shards count."""
    for batch in batches:
        for last, following in zip(batch.column("last").to_pylist(), batch.column("following").to_pylist()):
            shared = 0
            while last[shared:shared + STEP] == following[shared:shared + STEP] and shared < len(last):
                shared += STEP
            n = shared // STEP
            counted = np.frombuffer(last[:shared], np.uint8).reshape(-1, STEP)[:, KEY_BYTES:].copy().view(">u4").ravel()
            words = np.append(np.cumsum(counted[::-1].astype(np.int64))[::-1], 0)
            words = np.concatenate([[words[0]], words[:-1]]) if n else words
            keys, none = _path_keys(last[:shared]), [None] * (n + 1)
            # A path that the next shard repeats or continues is no leaf of its own in the first one.
            leaf = -int(shared == len(last))
            yield _batch([keys, [None, *keys[:-1]], np.arange(n + 1), none, none, np.zeros(n + 1, np.int64),
                          [-1] * n + [0], [leaf] * (n + 1), np.zeros(n + 1, np.int64), -words, none, none, none, none])


def _end_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per node over its lists of ids, which come in order."""
    current, digest = None, None

    def done():
        return pa.RecordBatch.from_arrays([pa.array([current], pa.binary()), pa.array([digest.hexdigest()], pa.string())],
                                          ["node", "ends_sha256"])

    for batch in batches:
        for node, ends in zip(batch.column("node").to_pylist(), batch.column("ends").to_pylist()):
            if node != current:
                if digest:
                    yield done()
                current, digest = node, hashlib.sha256(ends.encode())
            else:
                digest.update(b"," + ends.encode())
    if digest:
        yield done()


def conversation_paths(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """``(conv_id, path)``: the keys of each conversation's turns in a row."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    key = F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, 2 * KEY_BYTES)
    words = F.lpad(F.hex(F.regexp_count(text, F.lit(WORD)).cast("long")), 2 * COUNT_BYTES, "0")
    keyed = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", F.struct(F.col("turn").alias("turn"), F.concat(key, words).alias("key")).alias("turn"))
    if members is not None:
        keyed = keyed.unionByName(members.where(F.col("conv_id").isNotNull()).select("conv_id"), allowMissingColumns=True)
    return keyed.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns")).select(
        "conv_id", F.unhex(F.array_join(F.col("turns")["key"], "")).alias("path"))


def common_openings(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """One row per distinct opening of the conversations in ``turns(conv_id, turn, role, text)``.

    An opening is a conversation's first ``depth`` turns, from none at all (the root) to all
    of them. Columns: ``conv_id``, the smallest conversation that starts so; ``depth``;
    ``parent_conv_id``, the ``conv_id`` of the opening one turn shorter (null for the root);
    ``n_convs``, the conversations that start so; ``n_children``; ``n_leaves``, the openings
    from here on that nothing continues, itself included; ``saved_tokens``, the words that need
    no second processing from here on; ``ends_sha256``, a digest of the conversations that
    end here, as ascending ids joined by commas.

    Turns go by ``turn``, nulls first, equal ones in a fixed order of their content. Null
    roles and texts count as empty. Rows without ``conv_id`` are ignored. ``members(conv_id)``
    names further conversations, which belong to the root if they have no turns. Other
    columns are ignored. Without conversations the result is empty.
    """
    paths = conversation_paths(turns, members)
    shards = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    nodes = stage(paths.repartitionByRange(shards, "path", "conv_id").sortWithinPartitions("path", "conv_id")
                  .mapInArrow(_shards, _NODES), "trie-shards")

    # One row per shard: this window is over the list of shards, not over conversations.
    edges = nodes.where("first IS NOT NULL").select("first", "last")
    following = F.lead("first").over(Window.orderBy("first", "last"))
    twice = edges.select("last", following.alias("following")).where("following IS NOT NULL")
    upper = nodes.where("node IS NOT NULL").unionByName(twice.mapInArrow(_counted_twice, _NODES))
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "tokens", "words")]
    upper = stage(upper.groupBy("node", "parent", "depth").agg(F.min("conv_id").alias("conv_id"), *sums), "trie-upper")
    ends = (nodes.where("node IS NOT NULL AND end_id IS NOT NULL").select("node", "end_id", "ends")
            .repartition("node").sortWithinPartitions("node", "end_id").mapInArrow(_end_digests, "node binary, ends_sha256 string"))

    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
               (F.col("tokens") - F.col("words")).alias("saved_tokens"), "ends_sha256"]
    lower = nodes.where("node IS NULL").withColumnRenamed("ends", "ends_sha256")
    settled = lower.where("parent IS NULL").select(*columns)
    open_ = ["parent", "conv_id", "depth", "n_convs", "n_children", "n_leaves", "tokens", "words", "ends_sha256"]
    below = lower.where("parent IS NOT NULL").select(*open_).unionByName(
        upper.join(ends, "node", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(_EMPTY))).select(*open_))
    parents = upper.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"),
                           F.col("n_children").alias("size"))
    return settled.unionByName(join_group_facts(below, parents, "parent", "size").select(*columns))
