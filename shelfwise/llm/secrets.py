r"""Credentials in documents, by known forms and by a battery of randomness tests.

Known forms are assignments to a password-like name, cloud access keys and long hexadecimal
strings. Besides these, every long unbroken string is tested for being random:

* its encoding is inferred from the characters it uses, which gives the alphabet;
* three tests ask whether a random source over that alphabet could have written it:
  chi-squared uniformity of the characters, the number of runs above and below the
  alphabet's middle, and the correlation of neighbouring characters;
* strings that fail are not random. So that long and short strings are judged alike and the
  number of strings does not matter, failures are decided per length class with
  Benjamini-Hochberg control of the false discovery rate over the whole corpus.

What no test rejects looks like a key and is reported. Everything runs in Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ASSIGNMENT = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
              r"""([A-Za-z0-9+/_.=-]+)""")
ACCESS_KEY = r"AKIA[A-Z0-9]+"
HEX_STRING = r"[0-9a-f]{32,}+"
LONG_STRING = r"[A-Za-z0-9+/_=-]{20,}+"
#: Kinds in the order in which spans that start together are listed.
KINDS = ["assign", "access", "hex", "random"]
#: Inferred encodings: pattern of the whole string, and the alphabet it draws from.
ENCODINGS = [
    (r"^[0-9a-f]+$", "0123456789abcdef"),
    (r"^[0-9A-F]+$", "0123456789ABCDEF"),
    (r"^[A-Z2-7]+=*$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    (r"^[0-9A-Z]+$", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    (r"^[0-9A-Za-z]+$", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"),
    (r"^[0-9A-Za-z_-]+=*$", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_"),
    (r"^[0-9A-Za-z+/]+=*$", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
]
#: A key mixes letters and digits; strings of one sort of character are words or numbers.
MIXED = r"(?=.*[0-9])(?=.*[A-Za-z])"
LENGTH_CLASSES = [32, 64, 128]
FALSE_DISCOVERY_RATE = 0.05
#: p-values are compared in steps of a tenth of a power of ten, down to 10^-30.
STEPS, DEEPEST = 10, 300

_SPAN = "struct<start:int,end:int,text:string>"
#: Appending copies an array, so long lists are built in blocks of this many items.
BLOCK = 48
#: Texts are cut at every so many characters to reach any part of them quickly.
PIECE = 1000


def _gather(items: Column, kind: str, item, reach) -> Column:
    """An array of ``item(at, x)`` for every ``x`` of ``items``, in time linear in their number.

    ``at`` is 0 at first and then ``reach(at, x)`` of the item before; null items are left out.
    """
    def add(acc, x):
        new, full = item(acc["at"], x).cast(kind), F.size(acc["block"]) >= BLOCK
        return F.struct(
            reach(acc["at"], x).cast("int").alias("at"),
            F.when(full, F.array_append(acc["done"], acc["block"])).otherwise(acc["done"]).alias("done"),
            F.when(full, F.array(new)).otherwise(F.array_append(acc["block"], new)).alias("block"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{kind}>>").alias("done"),
                     F.array().cast(f"array<{kind}>").alias("block"))
    return F.aggregate(items, start, add, lambda acc: F.array_compact(F.concat(F.flatten(acc["done"]), acc["block"])))


def find_all(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches with code point positions: ``(start, end, text)``."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    matches = F.arrays_zip(found.alias("found"), F.slice(between, 1, F.size(found)).alias("between"))
    end = lambda at, m: at + F.length(m["between"]) + F.length(m["found"])
    spans = _gather(matches, _SPAN, lambda at, m: F.struct(
        (at + F.length(m["between"])).alias("start"), end(at, m).alias("end"), m["found"].alias("text")), end)
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(f"array<{_SPAN}>"))


def known_secrets(text: Column) -> Column:
    """Spans ``(start, kind, end)`` of the known forms; ``kind`` is a position in KINDS."""
    def spans(kind, pattern, keep):
        return F.transform(F.filter(find_all(text, pattern), keep), lambda m: F.struct(
            m["start"].alias("start"), F.lit(kind).alias("kind"), m["end"].alias("end")))

    return F.concat(
        spans(0, ASSIGNMENT, lambda m: F.length(F.regexp_extract(m["text"], ASSIGNMENT, 2)) >= 8),
        spans(1, ACCESS_KEY, lambda m: F.length(m["text"]) >= 16),
        spans(2, HEX_STRING, lambda m: F.length(m["text"]) >= 32))


def _two_sided(z: Column) -> Column:
    """Chance of a normal deviate at least as far from 0 as ``z`` (logistic approximation)."""
    x = F.least(F.abs(z), F.lit(12.0))
    return 2 / (1 + F.exp(1.5976 * x + 0.070566 * x * x * x))


def randomness_p(text: Column) -> Column:
    """How likely a random source over the string's alphabet is to fail the tests this badly."""
    alphabet = F.coalesce(*[F.when(text.rlike(p), F.lit(a)) for p, a in ENCODINGS], F.lit(ENCODINGS[-1][1]))
    body = F.rtrim(text, F.lit("="))
    values = F.transform(F.split(body, ""), lambda c: F.instr(alphabet, c) - 1)
    given = F.struct(F.filter(values, lambda v: v >= 0).alias("v"), F.length(alphabet).cast("double").alias("a"))

    def p_value(s):
        v, a = s["v"], s["a"]
        n = F.size(v).cast("double")
        same = F.aggregate(F.array_distinct(v), F.lit(0.0), lambda acc, x: acc + F.pow(
            F.size(F.filter(v, lambda y: y == x)).cast("double"), F.lit(2.0)))
        free = a - 1
        uniform = (F.cbrt((a / n * same - n) / free) - (1 - 2 / (9 * free))) / F.sqrt(2 / (9 * free))
        pairs = F.arrays_zip(F.slice(v, 1, F.size(v) - 1).alias("x"), F.slice(v, 2, F.size(v) - 1).alias("y"))
        turns = F.size(F.filter(pairs, lambda q: (q["x"] >= a / 2) != (q["y"] >= a / 2))).cast("double")
        runs = (turns - (n - 1) / 2) / F.sqrt((n - 1) / 4)
        spread = (a * a - 1) / 12
        serial = F.aggregate(pairs, F.lit(0.0), lambda acc, q: acc + (q["x"] - (a - 1) / 2) * (
            q["y"] - (a - 1) / 2)) / (spread * F.sqrt(n - 1))
        one_sided = F.when(uniform > 0, _two_sided(uniform) / 2).otherwise(F.lit(1.0))
        return F.least(F.lit(1.0), 3 * F.least(one_sided, _two_sided(runs), _two_sided(serial)))

    return F.element_at(F.transform(F.array(given), p_value), 1)


def _tested(text: Column) -> Column:
    """Every long mixed string of a text with its length class and its p-value's step."""
    def tested(m):
        size = F.length(m["text"])
        step = F.least(F.floor(-F.log10(randomness_p(m["text"])) * STEPS), F.lit(DEEPEST)).cast("int")
        return F.struct(m["start"].alias("start"), m["end"].alias("end"),
                        sum((size >= n).cast("int") for n in LENGTH_CLASSES).alias("length_class"),
                        step.alias("step"))

    return F.transform(F.filter(find_all(text, LONG_STRING), lambda m: m["text"].rlike(MIXED)), tested)


def rejection_steps(tested: DataFrame) -> dict[int, int]:
    """Per length class, the step from which on a string counts as not random.

    ``tested`` has the array column ``tests``. Strings are counted per class and step, at
    most 301 rows a class, whatever the corpus; the driver gets one number a class.
    """
    steps = (tested.select(F.explode("tests").alias("t")).groupBy("t.length_class", "t.step")
             .agg(F.count("*").alias("n")))
    totals = steps.groupBy("length_class").agg(F.sum("n").alias("m"))
    deeper = steps.select("length_class", F.col("step").alias("other"), F.col("n").alias("k"))
    ranks = (steps.select("length_class", "step").join(deeper, "length_class").where("other >= step")
             .groupBy("length_class", "step").agg(F.sum("k").alias("rank")).join(totals, "length_class"))
    passed = ranks.where(F.pow(F.lit(10.0), -F.col("step") / STEPS)
                         <= FALSE_DISCOVERY_RATE * F.col("rank") / F.col("m"))
    return {r["length_class"]: r["step"] for r in
            passed.groupBy("length_class").agg(F.min("step").alias("step")).collect()}


def _secret_spans(documents: DataFrame) -> Column:
    """All spans of ``text`` in order, judged against the strings of all ``documents``."""
    text = F.coalesce(F.col("text"), F.lit(""))
    limits = rejection_steps(documents.select(_tested(text).alias("tests")))

    def limit_of(t):
        cases = [F.when(t["length_class"] == c, F.lit(s)) for c, s in limits.items()]
        return F.coalesce(*cases, F.lit(DEEPEST + 1))

    random = F.transform(F.filter(_tested(text), lambda t: t["step"] < limit_of(t)), lambda t: F.struct(
        t["start"].alias("start"), F.lit(3).alias("kind"), t["end"].alias("end")))
    return F.sort_array(F.concat(known_secrets(text), random))


def find_secrets(documents: DataFrame) -> DataFrame:
    """``documents`` with ``secrets``: spans ``(start, kind, end)`` in order, in code points.

    ``kind`` is a position in KINDS; ``end`` is exclusive. Spans of different kinds may
    overlap. A null or empty text has no spans, an empty table stays empty. Rows are judged one
    by one, so repeated rows stay; all columns are kept, and a column named ``secrets`` is
    replaced. Time grows with the length of a text, however many secrets it holds.
    """
    return documents.withColumn("secrets", _secret_spans(documents))


def redact(documents: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """``documents`` with every found secret in ``text`` replaced by ``mark``.

    Overlapping spans are replaced once. Texts without secrets, null included, stay as they are.
    """
    spans = "spans"
    while spans in documents.columns:
        spans += "_"
    pieces = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0))
    given = F.struct(pieces.alias("pieces"), F.col(spans).alias("spans"), F.length("text").alias("n"))

    def part(pieces, start, end):
        first, last = F.floor(start / PIECE).cast("int"), F.floor((end - 1) / PIECE).cast("int")
        joined = F.array_join(F.slice(pieces, first + 1, last - first + 1), "")
        return F.when(end > start, F.substring(joined, start - first * PIECE + 1, end - start)).otherwise(F.lit(""))

    def cut(g):
        kept = _gather(g["spans"], "struct<text:string,at:int>", lambda at, s: F.when(s["end"] > at, F.struct(
            F.when(s["start"] < at, F.lit("")).otherwise(F.concat(part(g["pieces"], at, s["start"]), F.lit(mark))).alias("text"),
            s["end"].alias("at"))), lambda at, s: F.greatest(at, s["end"]))
        rest = F.element_at(F.transform(F.array(kept), lambda k: F.concat(
            F.array_join(k["text"], ""), part(g["pieces"], F.element_at(k, -1)["at"], g["n"]))), 1)
        return rest

    clean = F.element_at(F.transform(F.array(given), cut), 1)
    found = documents.withColumn(spans, _secret_spans(documents))
    return found.withColumn("text", F.when(F.size(spans) > 0, clean).otherwise(F.col("text"))).drop(spans)


def secret_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document of ``root``: how many known secrets it has, and where all secrets are."""
    found = find_secrets(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))

    def listed(spans):
        names = F.array(*[F.lit(k) for k in KINDS])
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"] < 3)), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"))
