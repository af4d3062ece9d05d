"""Exact copies, common openings and vector codes against plain versions, odd rows included."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from shelfwise.llm import exact_copies, prefix_trie, vector_codes


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("trie_bytes", [48 << 20, 2000])
def test_exact_copies_equal_grouping_by_text(spark, monkeypatch, trie_bytes):
    """Also when tries hand over subtrees after every few texts."""
    monkeypatch.setattr(exact_copies, "TRIE_BYTES", trie_bytes)
    rng = random.Random(1)
    texts = [None, "", " ", "\t\n", "a", "ab", "abc", "ab c", "ab\r\n c", "é", "é", "ab c", "x" * 300_000, "x" * 299_999]
    texts += ["".join(rng.choices("ab ", k=rng.randrange(12))) for _ in range(600)] + ["one text of many copies"] * 500
    rows = [(k, t, "clash") for k, t in enumerate(texts)]
    rng.shuffle(rows)
    docs = spark.createDataFrame([*rows, (3, "\t\n", "clash")], "doc_id long, text string, keep_id string").repartition(5)
    normal = {k: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for k, t in enumerate(texts)}
    groups: dict[str, list] = {}
    for k in [*normal, 3]:
        groups.setdefault(normal[k], []).append(k)
    want = sorted((k, min(groups[normal[k]]), len(groups[normal[k]]), k == min(groups[normal[k]]), _sha(normal[k]))
                  for k in [*normal, 3])
    assert sorted(map(tuple, exact_copies.exact_copies(docs).collect())) == want
    assert exact_copies.exact_copies(docs.limit(0)).count() == 0


def _plain_openings(conversations: dict[int, list[tuple]]) -> list[tuple]:
    nodes: dict[tuple, list] = {}
    for c in sorted(conversations):
        for d in range(len(conversations[c]) + 1):
            nodes.setdefault(tuple(conversations[c][:d]), []).append(c)
    out = []
    for path, members in nodes.items():
        below = [p for p in nodes if p[:len(path)] == path]
        childless = [p for p in below if not any(q[:-1] == p and q for q in nodes)]
        saved = sum((len(nodes[p]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) for p in below if p)
        ends = ",".join(str(c) for c in members if len(conversations[c]) == len(path))
        out.append((members[0], len(path), nodes[path[:-1]][0] if path else None, len(members),
                    sum(q[:-1] == path for q in nodes if q), len(childless), saved, _sha(ends)))
    return sorted(out, key=str)


@pytest.mark.parametrize("shard_rows", [200_000, 3])
def test_common_openings_equal_a_plain_tree(spark, monkeypatch, shard_rows):
    """Made-up chats with many equal ones; also when every shard holds only three of them."""
    monkeypatch.setattr(prefix_trie, "SHARD_ROWS", shard_rows)
    rng, conversations, rows = random.Random(2), {}, []
    for c in range(160):
        turns = [(rng.choice(["user", None]), rng.choice(["hi there", "a b  c", "", None, "ok"]))
                 for _ in range(rng.choice([1, 1, 2, 3, 3, 6]))]
        if c % 3 == 0:
            turns = [("user", "hi there"), ("assistant", "ok\x0bthen")]
        conversations[c] = [(r or "", t or "") for r, t in turns]
        rows += [(c, k or None, r, t, 0) for k, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    conversations |= {900: [], 901: []}
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int")
    members = spark.createDataFrame([(900,), (901,), (5,)], "conv_id long")
    got = sorted(map(tuple, prefix_trie.common_openings(turns, members).collect()), key=str)
    assert got == _plain_openings(conversations)
    assert prefix_trie.common_openings(turns.limit(0)).count() == 0


def test_double_array_finds_what_it_holds():
    rng = np.random.default_rng(3)
    sequences = sorted({tuple(rng.integers(0, 50, rng.integers(1, 6)).tolist()) for _ in range(3000)})
    lengths = np.array([len(s) for s in sequences])
    trie = prefix_trie.DoubleArray(np.concatenate(sequences), np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths)
    seen = {}
    for s in sequences:
        state = 0
        for d, code in enumerate(s):
            below = trie.base[state] + code
            assert trie.check[below] == state
            assert seen.setdefault(int(below), s[:d + 1]) == s[:d + 1]
            state = below
    assert len(seen) == len({s[:d + 1] for s in sequences for d in range(len(s))}) == (trie.check >= 0).sum()


def _plain_codes(vectors: dict[int, np.ndarray], rounds: int = 4):
    ids = sorted(vectors)
    x = np.floor(np.array([vectors[i] for i in ids], np.float64) * 1024).astype(np.int64).reshape(len(ids), 4, -1)
    books = x[:256].transpose(1, 0, 2).copy()
    for turn in range(rounds + 1):
        d = ((x.transpose(1, 0, 2)[:, :, None] - books[:, None]) ** 2).sum(3)
        codes = d.argmin(2)
        if turn < rounds:
            for p in range(4):
                for e in set(codes[p].tolist()):
                    books[p, e] = x[codes[p] == e, p].sum(0) // (codes[p] == e).sum()
    return {i: (codes[:, k].tolist(), d.min(2)[:, k].tolist()) for k, i in enumerate(ids)}, books


@pytest.mark.parametrize("n, spread", [(900, 0.05), (90, 1.0), (600, 60000.0)])
def test_vector_codes_equal_full_rescans(spark, n, spread):
    """Few distinct values make ties; large ones need whole-number arithmetic."""
    rng = np.random.default_rng(4)
    x = np.round(rng.normal(size=(n, 8)) * 9).clip(-9, 9) / 9 * spread
    x = x.astype(np.float32)
    rows = [(k + 10, v.tolist(), k % 3) for k, v in enumerate(x)]
    odd = [(1, None, 0), (2, [], 0), (3, [None] * 8, 0), (4, [float("nan")] * 8, 0), (5, [float("inf")] * 8, None), (99999, [1.0] * 4, 0)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int").repartition(3)
    codes, books = vector_codes.compress_vectors(vectors)
    want, want_books = _plain_codes({k + 10: v for k, v in enumerate(x)})
    assert (books == want_books).all()
    assert {r.vec_id: (r.codes, r.gaps) for r in codes.collect()} == want
    assert vector_codes.compress_vectors(vectors.limit(0))[0].count() == 0
