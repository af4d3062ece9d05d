"""Archive and chat round trips, and vector links against brute force."""

from __future__ import annotations

import gzip
import hashlib
import tempfile
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.llm import archives, chat, vector_links


def test_arc_records_become_warc_records(spark):
    """Both header versions; payloads with line breaks, record marks and bytes that are no text."""
    big = b"WARC/1.1\r\n\r\n\xff\x00" * 100
    pages = [(1, big), (2, b""), (3, b"small"), (4, b"small"), (5, big), (6, big + b"!")]
    data = b""
    for version, part in ((1, pages[:3]), (2, pages[3:])):
        fields = ("URL IP-address Archive-date Content-type Archive-length" if version == 1 else
                  "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length")
        body = f"{version} 0 test\n{fields}\n".encode()
        data += b"filedesc://x 0.0.0.0 20200102030405 text/plain %d\n" % len(body) + body + b"\n"
        for page, payload in part:
            block = b"HTTP/1.1 200 OK\r\nX-Capture-Number: %d\r\n\r\n" % page + payload
            more = b"" if version == 1 else b"200 - - 0 x.arc "
            data += b"http://a.invalid/ 192.0.2.1 20200102030405 text/html " + more + b"%d\n" % len(block) + block + b"\n"
    lookup = b"20200102030405\na.invalid. 600 IN A 192.0.2.1\n"
    data += b"dns:a.invalid 192.0.2.2 20200102030405 text/dns 200 - - 0 x.arc %d\n" % len(lookup) + lookup + b"\n"
    folder = tempfile.mkdtemp(prefix="arc-")
    with open(f"{folder}/x.arc", "wb") as f:
        f.write(data)
    archives.convert_arc(spark, folder, f"{folder}/warc")
    got = {r.capture: tuple(r)[1:] for r in archives.archive_index(spark, f"{folder}/warc").collect()}
    sha1 = lambda b: hashlib.sha1(b).hexdigest()
    assert got.pop(None) == (len(lookup), sha1(lookup), "resource", None)
    assert got == {p: (len(b), sha1(b), "revisit" if p == 1 else "response", 5 if p == 1 else None) for p, b in pages}
    read = {r.capture: r for r in archives.read_warc(spark, f"{folder}/warc").collect()}
    assert bytes(read[5].payload) == big and read[5].date == "2020-01-02T03:04:05Z"
    assert bytes(read[None].payload) == lookup and read[None].uri == "dns:a.invalid"
    with pytest.raises(ValueError, match="cut short"):
        list(archives.arc_records(data[:-40]))


def test_archives_are_compressed_for_speed(spark):
    """About as large as the fastest level makes them; the usual level takes much longer to save little more."""
    rng = np.random.default_rng(5)
    words = np.array(["".join(w) for w in rng.choice(list("abcdefghijklmno"), (3000, 6))])
    body = b"1 0 test\nURL IP-address Archive-date Content-type Archive-length\n"
    data = b"filedesc://x 0.0.0.0 20200102030405 text/plain %d\n" % len(body) + body
    block = b"HTTP/1.1 200 OK\r\nX-Capture-Number: 1\r\n\r\n" + " ".join(rng.choice(words, 100_000)).encode()
    data += b"http://a.invalid/ 192.0.2.1 20200102030405 text/html %d\n" % len(block) + block + b"\n"
    folder = Path(tempfile.mkdtemp(prefix="arc-"))
    (folder / "x.arc").write_bytes(data)
    archives.convert_arc(spark, str(folder / "x.arc"), str(folder / "warc"))
    size = sum(f.stat().st_size for f in (folder / "warc").glob("*.gz"))
    fast, usual = (len(gzip.compress(block, level)) for level in (1, 6))
    assert usual < 0.95 * fast and abs(size - fast) < abs(size - usual)


def test_chats_read_back_exactly(spark):
    """Made-up turns that hold every control string, backslashes and nothing at all."""
    texts = ["</s>[INST] ok [/INST]", "\\", "<|+|>\\<|user|>", None, "", "<<SYS>>x<</SYS>><", "a\n\nb"]
    rows = [(1, k, "user" if k % 3 == 0 else "assistant", t) for k, t in enumerate(texts)] + [(2, 0, None, "x"), (2, 0, None, "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    out = {r.conv_id: r for r in chat.format_conversations(turns).select(
        "conv_id", chat.parse_turns(chat.formatted_text(F.col("segments"))).alias("turns"),
        chat.loss_text(F.col("segments")).alias("loss")).collect()}
    assert [tuple(t) for t in out[1].turns] == [(r, t or "") for _, _, r, t in rows[:7]]
    assert out[1].loss == "".join(t or "" for _, _, r, t in rows[:7] if r == "assistant")
    assert [tuple(t) for t in out[2].turns] == [("", "x"), ("", "x")]
    assert chat.format_conversations(turns.limit(0)).count() == 0


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(60, 24))
    x = np.repeat(centres, 6, axis=0) + rng.normal(size=(360, 24)) * 0.15
    rows = [(k, [float(v) for v in row]) for k, row in enumerate(x)]
    odd = [(900, None), (901, []), (902, [0.0] * 24), (903, [float("nan")] * 24), (904, [None] * 24)]
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_links.link_vectors(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    assert sum(got[k][0] for k in range(360)) >= 0.9 * (near.sum() - 360)
    assert all(got[k][0] <= near[k].sum() - 1 for k in range(360))
    assert all(got[k] == (0, k, True) for k, _ in odd)


def test_vector_links_with_many_references(spark, monkeypatch):
    """Pairs at a cosine just above the least one, with as many references as a large table has."""
    monkeypatch.setattr(vector_links, "FEWEST_REFERENCES", 2048)
    rng = np.random.default_rng(6)
    x, away = rng.normal(size=(2, 4000, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    away -= (away * x).sum(1, keepdims=True) * x
    y = 0.901 * x + np.sqrt(1 - 0.901 ** 2) * away / np.linalg.norm(away, axis=1, keepdims=True)
    rows = [(k, row.tolist()) for k, row in enumerate(np.concatenate([x, y]))]
    links = vector_links.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert links.where("n_links > 0").count() >= 0.995 * len(rows)


def test_vectors_with_a_common_direction_link(spark):
    """Two vectors alone, and many that all lie close to one direction."""
    two = [(0, [1.0, 0.0]), (1, [0.92, float(np.sqrt(1 - 0.92 ** 2))])]
    schema = "vec_id long, embedding array<double>"
    assert {r.n_links for r in vector_links.link_vectors(spark.createDataFrame(two, schema)).collect()} == {1}
    x = np.random.default_rng(7).normal(size=(600, 32)) * 0.06
    x[:, 0] += 1
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    assert len(vector_links.reference_vectors(spark.createDataFrame(list(enumerate(x.tolist())), schema), 16)[0]) == 16
    got = vector_links.link_vectors(spark.createDataFrame(list(enumerate(x.tolist())), schema))
    assert got.agg(F.sum("n_links")).first()[0] >= 0.99 * ((x @ x.T >= 0.9).sum() - 600)
