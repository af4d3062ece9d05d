"""Find benchmark items in training documents.

The items form a BM25 inverted index; every passage of every document is a query against it.
Scores are relative to what an item scores against itself, so one threshold fits all items
and all items above it are retrieved. Postings lie in blocks of items with the largest
weight of each block (block-max WAND): a block is scored only where the sum of these maxima
reaches the threshold. Retrieved items are then verified: the document must hold most
five-word shingles both of the item's first half, the question, and of its second, the answer.
Items longer than a passage are indexed in parts; if one part is retrieved, the whole item is
verified against the whole document.

Benchmarks are worked off in groups of bounded size, so an index always fits a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.words import distinct, iter_words, shingles

SCORE = 0.7
OVERLAP = 0.75
#: Items per index: some 10 MB for items of a few hundred words.
INDEX_ITEMS = 20_000
BLOCK_ITEMS = 16
K1, B = 1.2, 0.75
#: Words of an item that are indexed as one part.
PART_WORDS = 2000


class ItemIndex:
    """BM25 weights of benchmark items by term, in blocks with their maxima."""

    def __init__(self, items: list[tuple[int, str]]):
        self.ids, self.halves, self.item_of, bags = [], [], [], []
        for item, text in items:
            words = next(iter_words(pa.array([text])), None)
            if words is None or not len(words.hashes):
                continue
            at = text.encode()
            cut = int(words.starts[len(words.starts) // 2])
            parts = [at[:cut].decode(), at[cut:].decode()] if len(words.starts) >= 10 else [text]
            self.ids.append(item)
            self.halves.append([np.unique(shingles(next(iter_words(pa.array([p]))))[0]) for p in parts])
            n_parts = -(-len(words.hashes) // PART_WORDS)
            self.item_of += [len(self.ids) - 1] * n_parts
            bags += np.array_split(words.hashes, n_parts)
        self.n_parts = np.bincount(self.item_of) if bags else np.empty(0, np.int64)
        lengths = np.array([len(b) for b in bags] or [1])
        self.stride = int(lengths.max())
        terms, item, count = [], [], []
        for k, bag in enumerate(bags):
            own, n = np.unique(bag, return_counts=True)
            terms.append(own)
            item.append(np.full(len(own), k))
            count.append(n)
        terms, item, count = (np.concatenate(x) if bags else np.empty(0, t)
                              for x, t in ((terms, np.uint64), (item, np.int64), (count, np.int64)))
        self.terms, term, holders = np.unique(terms, return_inverse=True, return_counts=True)
        idf = np.log1p((len(bags) - holders + 0.5) / (holders + 0.5))[term]
        weight = idf * count * (K1 + 1) / (count + K1 * (1 - B + B * lengths[item] / lengths.mean()))
        weight /= np.bincount(item, weight, len(bags))[item] if len(item) else 1
        self.postings = _Lists(term, item, weight, len(self.terms))
        key, place = np.unique(term * (len(bags) // BLOCK_ITEMS + 1) + item // BLOCK_ITEMS, return_inverse=True)
        top = np.zeros(len(key))
        np.maximum.at(top, place, weight)
        self.n_blocks = len(bags) // BLOCK_ITEMS + 1
        self.blocks = _Lists(key // self.n_blocks, key % self.n_blocks, top, len(self.terms))

    def search(self, column: pa.Array) -> Iterator[tuple[int, int, float, float, float]]:
        """Leaks in the texts of a column: row, item, score, question and answer overlap."""
        for words in iter_words(column) if self.ids else ():
            at = np.searchsorted(self.terms, words.hashes)
            at[at == len(self.terms)] = 0
            hit = np.flatnonzero(self.terms[at] == words.hashes)
            counts = np.diff(words.bounds)
            first_passage = np.concatenate([[0], np.cumsum(counts // self.stride + 1)])
            text = np.repeat(np.arange(len(counts)), counts)[hit]
            # Passages are two strides long and overlap by half: every part fits one of them.
            passage = first_passage[text] + (hit - words.bounds[text]) // self.stride
            earlier = passage > first_passage[text]
            passage = np.concatenate([passage, passage[earlier] - 1])
            queries = distinct(passage * len(self.terms) + np.concatenate([at[hit], at[hit][earlier]]))
            passage, term = queries // len(self.terms), queries % len(self.terms)
            whole, verified = None, {}
            for p, part, score in self._retrieve(passage, term, int(first_passage[-1])):
                k, item = int(np.searchsorted(first_passage, p, side="right")) - 1, self.item_of[part]
                if self.n_parts[item] > 1:
                    if (k, item) not in verified:
                        hashes, bounds = whole = whole or shingles(words)
                        verified[k, item] = self._overlaps(item, hashes[bounds[k]:bounds[k + 1]])
                    overlaps = verified[k, item]
                    if min(overlaps) >= OVERLAP:
                        yield words.rows[k], self.ids[item], score, overlaps[0], overlaps[-1]
                    continue
                start = int(words.bounds[k]) + (p - int(first_passage[k])) * self.stride
                end = min(start + 2 * self.stride, int(words.bounds[k + 1]))
                passage_text = words.data[words.starts[start]:words.ends[end - 1]].tobytes().decode("utf-8", "replace")
                overlaps = self._overlaps(item, shingles(next(iter_words(pa.array([passage_text]))))[0])
                if min(overlaps) >= OVERLAP:
                    yield words.rows[k], self.ids[item], score, overlaps[0], overlaps[-1]

    def _overlaps(self, item: int, own: np.ndarray) -> list[float]:
        return [float(np.isin(half, own).mean()) for half in self.halves[item]]

    def _retrieve(self, passage: np.ndarray, term: np.ndarray, n: int) -> Iterator[tuple[int, int, float]]:
        """All parts of items that reach the threshold for some passage."""
        query, block, top = self.blocks.of(term)
        bound = np.bincount(passage[query] * self.n_blocks + block, top, n * self.n_blocks)
        open_ = (bound >= SCORE - 1e-9).reshape(n, self.n_blocks)
        alive = open_.any(1)[passage]
        passage, term = passage[alive], term[alive]
        query, item, weight = self.postings.of(term)
        keep = open_[passage[query], item // BLOCK_ITEMS]
        cell = passage[query[keep]] * len(self.item_of) + item[keep]
        cells, place = np.unique(cell, return_inverse=True)
        scores = np.bincount(place, weight[keep], len(cells))
        for k in np.flatnonzero(scores >= SCORE - 1e-9):
            yield int(cells[k] // len(self.item_of)), int(cells[k] % len(self.item_of)), float(scores[k])


class _Lists:
    """Postings ``(value, weight)`` by term, each term's together."""

    def __init__(self, term, value, weight, n_terms: int):
        order = np.argsort(term, kind="stable")
        self.value, self.weight = value[order], weight[order]
        self.bounds = np.searchsorted(term[order], np.arange(n_terms + 1))

    def of(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All postings of the given terms, with the position of their term in ``terms``."""
        sizes = self.bounds[terms + 1] - self.bounds[terms]
        query = np.repeat(np.arange(len(terms)), sizes)
        at = np.arange(len(query)) + np.repeat(self.bounds[terms] - np.cumsum(sizes) + sizes, sizes)
        return query, self.value[at], self.weight[at]


def item_indexes(benchmark: DataFrame) -> Iterator[ItemIndex]:
    """Indexes over groups of at most INDEX_ITEMS items of ``benchmark(item_id, text)``."""
    items = benchmark.where("text IS NOT NULL").select("item_id", "text").distinct()
    groups = -(-items.count() // INDEX_ITEMS)
    for g in range(groups):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == g).orderBy("item_id", "text").collect()
        yield ItemIndex([(r["item_id"], r["text"]) for r in rows])


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, item_id, score, question_overlap, answer_overlap)`` for every leaked item.

    An item found in several passages of a text is reported once, with its best score; a
    repeated row is reported as often as it occurs. Null and empty texts and items leak
    nothing. Items of fewer than ten words are verified as one piece.
    """
    schema = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"
    documents = documents.select("doc_id", "text")

    def searched(index):
        def search(batches):
            for batch in batches:
                best: dict[tuple, tuple] = {}
                for row, item, *values in index.search(batch.column("text")):
                    best[row, item] = max(best.get((row, item), ()), tuple(values))
                rows = [(batch.column("doc_id")[row].as_py(), item, *v) for (row, item), v in best.items()]
                yield pa.RecordBatch.from_pylist(
                    [dict(zip(("doc_id", "item_id", "score", "question_overlap", "answer_overlap"), r)) for r in rows],
                    pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("score", pa.float64()),
                               ("question_overlap", pa.float64()), ("answer_overlap", pa.float64())]))
        return documents.mapInArrow(search, schema)

    found = [searched(index) for index in item_indexes(benchmark)]
    return reduce(DataFrame.union, found) if found else documents.sparkSession.createDataFrame([], schema)


def drop_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without the rows whose text holds a benchmark item; all columns stay."""
    for index in item_indexes(benchmark):
        place = documents.columns.index("text")

        def clean(batches, index=index, place=place):
            for batch in batches:
                keep = np.ones(len(batch), bool)
                for row, *_ in index.search(batch.column(place)):
                    keep[row] = False
                yield batch.filter(pa.array(keep))

        documents = documents.mapInArrow(clean, documents.schema)
    return documents


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in the documents of ``root``."""
    return find_leaks(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
