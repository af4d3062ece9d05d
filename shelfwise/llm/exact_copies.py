"""Exact duplicates among whole texts, found with compressed radix tries.

Two texts are equal when they agree after each run of white space has become one space.

1. Every task inserts its texts into a trie of byte strings. A text's end in the trie keeps
   the smallest document id and the number of rows, so thousands of copies leave a task as
   one row. A trie that has grown past its memory sends its largest subtree on.
2. These rows are partitioned by the text's length and hash and inserted, as full byte
   strings, into a trie again. Rows arrive in order of length and hash, so when this trie is
   full, all it holds is complete and leaves it.
3. Every document looks up its group by the SHA-256 of its text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.group_facts import join_group_facts
from shelfwise.session import stage

WHITE_SPACE = r"[\x20\x09-\x0D]+"
#: Bytes of text a trie holds before it hands some over.
TRIE_BYTES = 48 << 20
ROW_BYTES = 200
BATCH_BYTES = 8 << 20


class _Node:
    """The bytes that lead here from the node above, what follows, and the texts that end here."""

    __slots__ = ("label", "below", "first", "rows")

    def __init__(self, label: bytes, first=None, rows: int = 0):
        self.label, self.below, self.first, self.rows = label, None, first, rows


def _smaller(a, b):
    return b if a is None else a if b is None else min(a, b)


class TextTrie:
    """Distinct byte strings with, for each, its smallest id and its number of rows."""

    def __init__(self):
        self.root = _Node(b"")
        self.held: dict[int, int] = {}
        self.size = 0

    def insert(self, text: bytes, first: int | None, rows: int) -> None:
        node, at = self.root, 0
        while at < len(text):
            child = node.below.get(text[at]) if node.below else None
            if child is None:
                child = _Node(text[at:])
                node.below = node.below or {}
                node.below[text[at]] = child
                self._grow(text[0], len(text) - at + ROW_BYTES)
                node, at = child, len(text)
            elif text.startswith(child.label, at):
                node, at = child, at + len(child.label)
            else:
                shared = _shared_length(child.label, text, at)
                upper = _Node(child.label[:shared])
                child.label = child.label[shared:]
                upper.below = {child.label[0]: child}
                node.below[text[at]] = upper
                self._grow(text[0], ROW_BYTES)
                node, at = upper, at + shared
        node.first = first if not node.rows else _smaller(node.first, first)
        node.rows += rows

    def _grow(self, branch: int, n: int) -> None:
        self.held[branch] = self.held.get(branch, 0) + n
        self.size += n

    def take_largest(self) -> Iterator[tuple]:
        """Remove the largest subtree below the root; gives its texts, smallest ids and row counts."""
        branch = max(self.held, key=self.held.get)
        self.size -= self.held.pop(branch)
        return _entries(self.root.below.pop(branch))

    def take_all(self) -> Iterator[tuple]:
        root, self.root, self.held, self.size = self.root, _Node(b""), {}, 0
        return _entries(root)


def _shared_length(label: bytes, text: bytes, at: int) -> int:
    """How many bytes ``label`` and ``text[at:]`` have in common at their start."""
    low, high = 0, min(len(label), len(text) - at)
    while low < high:
        middle = (low + high + 1) // 2
        if label[low:middle] == text[at + low:at + middle]:
            low = middle
        else:
            high = middle - 1
    return low


def _entries(top: _Node) -> Iterator[tuple]:
    todo = [(b"", top)]
    while todo:
        above, node = todo.pop()
        text = above + node.label
        if node.rows:
            yield text, node.first, node.rows
        todo += [(text, child) for child in (node.below or {}).values()]


def _combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct texts of a task, as far as they fit in memory at once."""
    trie = TextTrie()
    for batch in batches:
        for text, doc_id in zip(batch.column("text"), batch.column("doc_id").to_pylist()):
            trie.insert(text.as_buffer().to_pybytes(), doc_id, 1)
            while trie.size > TRIE_BYTES:
                yield from _text_batches(trie.take_largest())
    yield from _text_batches(trie.take_all())


def _text_batches(entries: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    rows, n = [], 0

    def batch():
        return pa.RecordBatch.from_arrays(
            [pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.int64()),
             pa.array([r[2] for r in rows], pa.int64())], ["text", "first", "n"])

    for entry in entries:
        rows.append(entry)
        n += len(entry[0]) + ROW_BYTES
        if n > BATCH_BYTES:
            yield batch()
            rows, n = [], 0
    if rows:
        yield batch()


def _own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The groups of one partition, whose rows come in order of length and hash."""
    trie, last = TextTrie(), None

    def groups():
        for part in _text_batches(trie.take_all()):
            digests = [hashlib.sha256(t.as_buffer()).hexdigest() for t in part.column("text")]
            yield pa.RecordBatch.from_arrays([pa.array(digests, pa.string()), part.column("first"), part.column("n")],
                                             ["text_sha256", "keep_id", "group_size"])

    for batch in batches:
        columns = [batch.column(c).to_pylist() for c in ("length", "hash", "first", "n")]
        for text, length, hash_, first, n in zip(batch.column("text"), *columns):
            if (length, hash_) != last and trie.size > TRIE_BYTES:
                yield from groups()
            last = length, hash_
            trie.insert(text.as_buffer().to_pybytes(), first, n)
    yield from groups()


def exact_copies(documents: DataFrame) -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, text_sha256)`` for every row of ``documents(doc_id, text)``.

    ``keep_id`` is the smallest ``doc_id`` among the rows with an equal text, the document
    that stays; ``group_size`` counts these rows. A null text counts as empty. Rows that
    repeat a ``doc_id`` count as rows of their own and are kept or dropped together; a null
    ``doc_id`` is kept only if its whole group has none. Other columns are ignored. An empty
    table gives an empty result.
    """
    text = F.regexp_replace(F.coalesce(F.col("text").cast("string"), F.lit("")), WHITE_SPACE, " ")
    normal = documents.select("doc_id", text.alias("text"))
    distinct = (normal.select("doc_id", F.col("text").cast("binary").alias("text"))
                .mapInArrow(_combine, "text binary, first long, n long")
                .select(F.length("text").alias("length"), F.xxhash64("text").alias("hash"), "text", "first", "n"))
    groups = stage(distinct.repartition("length", "hash").sortWithinPartitions("length", "hash")
                   .mapInArrow(_own, "text_sha256 string, keep_id long, group_size long"), "text-groups")
    rows = normal.select("doc_id", F.sha2("text", 256).alias("text_sha256"))
    return join_group_facts(rows, groups, "text_sha256", "group_size").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which documents of ``root`` are exact copies, and which one of each group stays."""
    return exact_copies(spark.read.parquet(f"{root}/documents.parquet"))
