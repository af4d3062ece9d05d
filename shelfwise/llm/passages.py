"""Find passages that documents share, by a join of short paragraphs on their rarest hashes.

A shared passage may lie anywhere within longer text. So a paragraph here is a run of
PARAGRAPH_WORDS words from the start of the text and from words that the text itself singles
out: every passage of PASSAGE_WORDS words holds a whole one, the same in each copy, wherever
it was pasted and however it is punctuated.

1. Every distinct paragraph is listed under the lowest few hashes of its five-word shingles:
   as many as two similar paragraphs need to meet under at least one.
2. Paragraphs that meet may just share a frequent phrase. A sketch of 64 bits tells which of them
   have another that they may be similar to; it never rules out a similar one.
3. Nearly all similar paragraphs differ only at their ends. They share a run of shingles that is
   long enough to make them similar, so grouping by such runs links them. Where a short phrase
   repeats throughout, equal sets of shingles do so.
4. Those that may be similar in another way, as where a phrase moves, are joined exactly, by the
   similarity of their shingles. Linked paragraphs form clusters. Each cluster
   stays in the document with the smallest id and is marked for removal everywhere else.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.group_facts import join_group_facts
from shelfwise.llm.ngram_join import shingle_join
from shelfwise.llm.words import SHINGLE_WORDS, iter_words, mix, shingles
from shelfwise.operators.components import connected_components
from shelfwise.session import stage

PARAGRAPH_WORDS = 25
#: Every passage of this length holds a whole paragraph.
PASSAGE_WORDS = 50
SIMILARITY = 0.75
_SPAN = PARAGRAPH_WORDS - SHINGLE_WORDS + 1
#: Shingles that only one of two similar paragraphs has: at most this many, so no more bits of their sketches differ.
MOST_DIFFERENT = math.floor(2 * _SPAN * (1 - SIMILARITY) / (1 + SIMILARITY))
#: Each of two similar paragraphs has at most half of those, so one of its lowest hashes is common to both.
LOWEST_HASHES = MOST_DIFFERENT // 2 + 1
#: Two paragraphs that have a run of so many different shingles in common are similar, whatever else they hold.
RUN_SHINGLES = _SPAN - MOST_DIFFERENT // 2
_RUNS = _SPAN - RUN_SHINGLES + 1
#: Paragraphs under one hash that each is compared with; longer lists go to the exact join whole.
NEIGHBOURS = 256
_LISTED = "key long, content long, sketch long"
_CLOSELY = ", ".join([_LISTED, "second long, size long", *(f"run{k} long" for k in range(_RUNS))])


def _sliding(function, values: np.ndarray, width: int) -> np.ndarray:
    """``function`` (minimum or maximum) over every run of ``width`` values."""
    done = 1
    while 2 * done <= width:
        values, done = function(values[:-done], values[done:]), 2 * done
    return function(values[:len(values) - width + done], values[width - done:])


def _low_points(words, hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Words whose shingle has the lowest hash among all starts of paragraphs in some passage."""
    n, width = len(words.starts), PASSAGE_WORDS - PARAGRAPH_WORDS + 1
    if n < PASSAGE_WORDS:
        return np.zeros(n, bool)
    text = np.repeat(np.arange(len(words.rows)), np.diff(words.bounds))
    at, left = np.arange(n), words.bounds[text + 1] - np.arange(n)
    height = np.zeros(n, np.uint64)
    fits = left >= PARAGRAPH_WORDS
    height[fits] = hashes[(at - words.bounds[text] + bounds[text])[fits]]
    lowest = np.where(left[:n - width + 1] >= PASSAGE_WORDS, _sliding(np.minimum, height, width), np.uint64(0))
    return fits & (height == _sliding(np.maximum, np.pad(lowest, width - 1), width))


def _paragraphs(words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All whole paragraphs: first word, text, content hash, and the hashes of their shingles."""
    hashes, bounds = shingles(words)
    n = len(words.starts)
    first = _low_points(words, hashes, bounds)
    first[words.bounds[:-1][words.bounds[:-1] < n]] = True
    text = np.repeat(np.arange(len(words.rows)), np.diff(words.bounds))
    at = np.flatnonzero(first)
    at = at[at + PARAGRAPH_WORDS <= words.bounds[text[at] + 1]]
    text = text[at]
    own = hashes[(at - words.bounds[text] + bounds[text])[:, None] + np.arange(_SPAN)]
    return at, text, _ordered_hash(own), own


def _places(batches):
    """Where each paragraph is."""
    for batch in batches:
        ids = batch.column("doc_id").to_numpy()
        for words in iter_words(batch.column("text")):
            at, text, content, _ = _paragraphs(words)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[text + words.rows.start]), pa.array((at - words.bounds[text]).astype(np.int32)),
                 pa.array(content.view(np.int64))], ["doc_id", "at", "content"])


def _ordered_hash(hashes: np.ndarray) -> np.ndarray:
    """One hash for each row of hashes and their order."""
    return mix((hashes * (2 * np.arange(hashes.shape[1], dtype=np.uint64) + np.uint64(1))).sum(1, dtype=np.uint64))


def _sets(own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The shingles of every paragraph in order of their hashes, and which of them are the first of their kind."""
    own = np.sort(own, axis=1)
    return own, np.pad(own[:, 1:] != own[:, :-1], ((0, 0), (1, 0)), constant_values=True)


def _kinds(content: np.ndarray, own: np.ndarray) -> np.ndarray:
    """The content of every paragraph, or the hash of its set if it repeats shingles: many such have equal sets."""
    ordered, new = _sets(own)
    return np.where(new.all(1), content, mix(mix(np.where(new, ordered, np.uint64(0))).sum(1, dtype=np.uint64)))


def _runs(content: np.ndarray, own: np.ndarray) -> list[np.ndarray]:
    """The hashes of every paragraph's runs. One that repeats shingles has its kind instead."""
    kind = _kinds(content, own)
    return [np.where(kind == content, _ordered_hash(own[:, k:k + RUN_SHINGLES]), kind) for k in range(_RUNS)]


def _sketch(own: np.ndarray, new: np.ndarray, shift: int) -> np.ndarray:
    """64 bits of which each shingle flips one, so no more bits of two sketches differ than shingles do."""
    bit = np.uint64(1) << ((own >> np.uint64(shift)) & np.uint64(63))
    return np.bitwise_xor.reduce(np.where(new, bit, np.uint64(0)), axis=1)


def _by_run(batches):
    """Every paragraph under each of its runs."""
    for batch in batches:
        for words in iter_words(batch.column("text")):
            _, _, content, own = _paragraphs(words)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(_runs(content, own)).view(np.int64)),
                                              pa.array(np.tile(content, _RUNS).view(np.int64))], ["run", "content"])


def _listed(batches, closely: bool = False):
    """Every paragraph under its lowest hashes, with its sketch; repeated paragraphs leave a slice of text once.

    ``closely`` lists kinds of paragraphs, with what tells more exactly which of them may be similar.
    """
    for batch in batches:
        for words in iter_words(batch.column("text")):
            _, _, content, own = _paragraphs(words)
            runs = _runs(content, own) if closely else []
            content, first = np.unique(_kinds(content, own) if closely else content, return_index=True)
            own, new = _sets(own[first])
            more = [_sketch(own, new, 52), new.sum(1).astype(np.uint64), *(run[first] for run in runs)] if closely else []
            # A paragraph that repeats shingles has a smaller set: it is listed under all of them.
            row, at = np.nonzero(new & ((np.arange(_SPAN) < LOWEST_HASHES) | ~new.all(1)[:, None]))
            yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)) for values in (
                own[row, at], content[row], _sketch(own, new, 58)[row], *(values[row] for values in more))],
                (_CLOSELY if closely else _LISTED).replace(" long", "").split(", "))


def _may_link(rows: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether listed paragraphs ``a`` and ``b`` may be similar, and are not known to be so by a run."""
    differ = np.bitwise_count((rows[2, a] ^ rows[2, b]).view(np.uint64))
    if len(rows) == 3:
        return differ <= MOST_DIFFERENT
    second, size, runs = rows[3], rows[4], rows[5:]
    differ = np.maximum(differ, np.bitwise_count((second[a] ^ second[b]).view(np.uint64)))
    return ((differ * (1 + SIMILARITY) <= (size[a] + size[b]) * (1 - SIMILARITY))
            & ~(runs[:, None, a] == runs[None, :, b]).any((0, 1)))


def _with_neighbours(batches):
    """Paragraphs that may be similar to another one under the same key; rows come in order of key and content."""
    held = None
    for batch in batches:
        rows = np.array([column.to_numpy() for column in batch.columns])
        rows = rows if held is None else np.concatenate([held, rows], axis=1)
        if not rows.size:
            continue
        rows = rows[:, np.concatenate([[True], (rows[:2, 1:] != rows[:2, :-1]).any(0)])]
        key, content = rows[:2]
        near, at = np.zeros(len(key), bool), np.arange(len(key))
        for step in range(1, NEIGHBOURS + 1):
            at = at[:np.searchsorted(at, len(key) - step)]
            at = at[key[at] == key[at + step]]
            if not len(at):
                break
            open_ = at[~(near[at] & near[at + step])]
            open_ = open_[_may_link(rows, open_, open_ + step)]
            near[open_] = near[open_ + step] = True
        if len(at):
            near |= np.isin(key, key[at])
        yield pa.RecordBatch.from_arrays([pa.array(content[near])], ["content"])
        # The last list may go on in the next batch. If it is long already, a part is enough to tell.
        start = max(np.searchsorted(key, key[-1]), len(key) - NEIGHBOURS - 1)
        held = rows[:, start:]


def _met(listed: DataFrame) -> DataFrame:
    """The contents of listed paragraphs that may be similar to another one."""
    return listed.repartition("key").sortWithinPartitions("key", "content").mapInArrow(_with_neighbours, "content long").distinct()


def _texts_of_paragraphs(batches):
    """The wanted paragraphs of every document as text, by content."""
    for batch in batches:
        wanted = batch.column("wanted")
        for words in iter_words(batch.column("text")):
            at, text, content, own = _paragraphs(words)
            kinds = _kinds(content, own).view(np.int64)
            content, own = content.view(np.int64), wanted.slice(words.rows.start, len(words.rows))
            ends = np.searchsorted(text, np.arange(len(words.rows) + 1))
            keep = np.concatenate([np.isin(content[i:j], own[k].values.to_numpy()) for k, (i, j) in enumerate(zip(ends[:-1], ends[1:]))])
            content, first = np.unique(content[keep], return_index=True)
            at, kinds = at[keep][first], kinds[keep][first]
            texts = [words.data[a:b].tobytes().decode() for a, b in zip(words.starts[at], words.ends[at + PARAGRAPH_WORDS - 1])]
            yield pa.RecordBatch.from_arrays([pa.array(content), pa.array(kinds), pa.array(texts, pa.string())], ["content", "kind", "text"])


def _paragraph_texts(texts: DataFrame, places: DataFrame, wanted: DataFrame) -> DataFrame:
    """``(content, kind, text)`` of the wanted paragraphs, each read from the first document that has it.

    Rows that repeat a document repeat its paragraphs.
    """
    sources = (places.join(wanted, "content", "left_semi").groupBy("content").agg(F.min("doc_id").alias("doc_id"))
               .groupBy("doc_id").agg(F.collect_list("content").alias("wanted")))  # no more than the document's own paragraphs
    return texts.join(sources, "doc_id").select("text", "wanted").mapInArrow(_texts_of_paragraphs, "content long, kind long, text string")


def _clusters(texts: DataFrame, places: DataFrame) -> DataFrame:
    """``(content, component)`` for every paragraph that is similar to a different one."""
    wanted = stage(_met(texts.select("text").mapInArrow(_listed, _LISTED)), "met-paragraphs")
    known = stage(_paragraph_texts(texts, places, wanted), "paragraph-texts")
    alike = (known.select("text").mapInArrow(_by_run, "run long, content long")
             .select(F.col("content").alias("a"), F.min("content").over(Window.partitionBy("run").orderBy("content")).alias("b"))
             .where("a != b"))
    other = _met(known.select("text").mapInArrow(lambda batches: _listed(batches, closely=True), _CLOSELY))
    compared = stage(known.join(other.withColumnRenamed("content", "kind"), "kind", "left_semi").dropDuplicates(["kind"])
                     .select(F.col("content").alias("doc_id"), "text"), "compared-paragraphs")
    joined = shingle_join(compared, round(100 * SIMILARITY)).select("doc_id", "component_id")
    return connected_components(alike.union(joined)).withColumnRenamed("node", "content")


def shared_paragraphs(documents: DataFrame) -> DataFrame:
    """``(doc_id, at, cluster, kept)`` for every paragraph that another document has too.

    ``at`` is its first word. ``kept`` is true in the document with the smallest id of the
    cluster, so every cluster stays in exactly one document.
    """
    texts = documents.where("doc_id IS NOT NULL").select("doc_id", F.col("text").cast("string").alias("text"))
    places = stage(texts.mapInArrow(_places, "doc_id long, at int, content long"), "paragraph-places")
    clusters = _clusters(texts, places)
    held = places.groupBy("content").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.count("*").alias("n"))
    held = stage(held.join(clusters, "content", "left").where("low != high OR component IS NOT NULL")
                 .withColumn("cluster", F.coalesce("component", "content")), "shared-contents")
    firsts = (held.groupBy("cluster").agg(F.min("low").alias("first"), F.max("high").alias("last"))
              .where("first != last").select("cluster", "first"))
    facts = stage(held.join(firsts, "cluster").select("content", "cluster", "first", "n"), "paragraph-clusters")
    return join_group_facts(places, facts, "content", "n").where("first IS NOT NULL").select(
        "doc_id", "at", "cluster", (F.col("doc_id") == F.col("first")).alias("kept"))


def shared_passages(documents: DataFrame) -> DataFrame:
    """``(doc_id, first_word, n_words, cluster, kept)`` for every passage that documents share.

    Overlapping paragraphs of a document make one passage if both stay or both go. Passages to
    remove leave out what belongs to a paragraph that stays, so removing them loses no text:
    each paragraph is still whole in one document. ``cluster`` names the group of copies.

    Ends are as exact as paragraphs lie: up to 25 words at either end of a copied passage may
    not be reported. Repetition within one document is no sharing. Null, empty and short texts
    share nothing, and neither does an empty table. Rows that repeat a ``doc_id`` count as
    one document. Other columns are ignored.
    """
    found = shared_paragraphs(documents).repartition("doc_id").groupBy("doc_id", "at").agg(
        F.min("cluster").alias("cluster"), F.bool_or("kept").alias("kept"))
    # Both windows run from their start, so a long text takes time in proportion to its length.
    before, after = (Window.partitionBy("doc_id").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
                     for order in (F.asc("at"), F.desc("at")))
    end = F.col("at") + PARAGRAPH_WORDS
    kept_end, kept_start = F.max(F.when(F.col("kept"), end)).over(before), F.min(F.when(F.col("kept"), F.col("at"))).over(after)
    parts = found.select("doc_id", "cluster", "kept", "at", end.alias("end"), kept_end.alias("kept_end"), kept_start.alias("kept_start"))
    parts = parts.select("doc_id", "cluster", "kept",
                         F.when(F.col("kept"), F.col("at")).otherwise(F.greatest("at", "kept_end")).alias("at"),
                         F.when(F.col("kept"), F.col("end")).otherwise(F.least("end", "kept_start")).alias("end")).where("at < end")
    order = Window.partitionBy("doc_id").orderBy("at", "end")
    new = F.coalesce((F.col("kept") != F.lag("kept").over(order)) | (F.col("at") > F.lag("end").over(order)), F.lit(True))
    return (parts.withColumn("new", new.cast("int")).withColumn("passage", F.sum("new").over(order))
            .groupBy("doc_id", "passage", "kept").agg(
                F.min("at").alias("first_word"), (F.max("end") - F.min("at")).alias("n_words"), F.min("cluster").alias("cluster"))
            .select("doc_id", "first_word", "n_words", "cluster", "kept"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages that documents of ``root`` share, with what to keep and what to remove."""
    return shared_passages(spark.read.parquet(f"{root}/documents.parquet"))
