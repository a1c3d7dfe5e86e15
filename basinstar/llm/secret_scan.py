"""Secret scans with Spark expressions only.

Fixed patterns find assigned credentials, access keys and long hexadecimal runs.
Other long tokens are judged by two Markov models of characters, one of random
strings and one of ordinary identifiers: a token whose transitions are far more
likely under the first is reported too. Both models are counted from labelled strings.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGNED = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{14,}"
HEXADECIMAL = r"[0-9a-f]{16,}"
TOKEN_CHARS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
TOKEN = r"[A-Za-z0-9+/_=-]{20,}"
LEAST_ASSIGNED = 12
# Log of how much likelier a token must be as a random string: about one token in 20,000 is a secret.
LEAST_RATIO = 10.0
# Documents whose words serve as samples of ordinary identifiers.
SAMPLE_DOCS = 1000
KINDS = ("assign", "access", "hex", "random")
MASK = "[SECRET]"
BLOCK = 256


def labelled_strings(docs: DataFrame, most_docs: int = SAMPLE_DOCS) -> DataFrame:
    """Sample strings ``string, is_random`` from at most ``most_docs`` documents.

    Ordinary ones are the documents' words, alone and joined to identifiers, without what
    the fixed patterns match. Random ones are digests of the same texts in usual notations.
    """
    picked = docs.select("doc_id").where(F.col("text").isNotNull()).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_docs)
    texts = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
    digest = F.sha2("text", 256)
    coded = F.base64(F.unhex(digest))
    random = F.array(digest, coded, F.upper(coded))
    plain = F.regexp_replace("text", f"{ASSIGNED}|{ACCESS_KEY}|{HEXADECIMAL}", " ")
    words = F.filter(F.split(plain, f"[^{TOKEN_CHARS}]+"), lambda w: F.length(w) >= 3)
    later = F.slice(words, 2, F.greatest(F.size(words), F.lit(1)))
    joined = F.zip_with(words, later, lambda a, b: F.when(F.length(a) % 2 == 0, F.concat(a, F.lit("_"), b)).otherwise(F.concat(a, F.initcap(b))))
    ordinary = F.filter(joined, lambda w: w.isNotNull())
    strings = [texts.select(F.explode(column).alias("string"), F.lit(label).alias("is_random")) for column, label in ((random, True), (ordinary, False))]
    return strings[0].unionByName(strings[1])


def train(strings: DataFrame) -> list[float]:
    """Log-likelihood ratio of every transition between two of ``TOKEN_CHARS``, row by row.

    Positive means likelier in random strings. The counts are aggregated by Spark; their number
    is bounded by the square of the alphabet. Transitions not seen count half.
    """
    pairs = F.transform(F.sequence(F.lit(1), F.length("string") - 1), lambda i: F.substring(F.col("string"), i, 2))
    counted = strings.where(F.length("string") > 1).select("is_random", F.explode(pairs).alias("pair")).groupBy("is_random", "pair").count()
    n = len(TOKEN_CHARS)
    counts: dict[bool, defaultdict] = {True: defaultdict(lambda: 0.5), False: defaultdict(lambda: 0.5)}
    for row in counted.where(F.col("pair").rlike(f"^[{TOKEN_CHARS}]{{2}}$")).collect():
        counts[row["is_random"]][row["pair"]] += row["count"]
    leaving = {label: {a: sum(of[a + b] for b in TOKEN_CHARS) for a in TOKEN_CHARS} for label, of in counts.items()}
    ratios = [
        math.log(counts[True][a + b] / leaving[True][a]) - math.log(counts[False][a + b] / leaving[False][a])
        for a in TOKEN_CHARS for b in TOKEN_CHARS
    ]
    assert len(ratios) == n * n
    return ratios


def randomness(token: Column, ratios: list[float]) -> Column:
    """Log-likelihood ratio of a token of ``TOKEN_CHARS``: random string against ordinary identifier."""
    table = F.split(F.lit(",".join(f"{r:.4f}" for r in ratios)), ",").cast("array<double>")
    numbers = F.transform(F.split(token, ""), lambda c: F.instr(F.lit(TOKEN_CHARS), c))
    later = F.slice(numbers, 2, F.length(token))
    steps = F.zip_with(numbers, later, lambda a, b: F.coalesce(F.get(table, (a - 1) * len(TOKEN_CHARS) + b - 1), F.lit(0.0)))
    return F.aggregate(steps, F.lit(0.0), lambda total, step: total + step)


def _once(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, even where ``use`` reads it for every element of an array."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _blocks(spans: Column) -> Column:
    """A filled array cut into arrays of ``BLOCK`` elements, so that work on very many spans doesn't grow with their square."""
    return _once(spans, lambda array: F.transform(F.sequence(F.lit(1), F.size(array), F.lit(BLOCK)), lambda i: F.slice(array, i, BLOCK)))


def _outside(spans: Column, base: Column) -> Column:
    """The ``spans`` that don't lie within one of ``base``, which are sorted. Only blocks that reach around a span are searched."""
    within = lambda span, b: (b.start <= span.start) & (span.end <= b.end)
    reach = F.transform(_blocks(base), lambda block: F.struct(
        F.get(block, F.lit(0)).start.alias("start"), F.array_max(F.transform(block, lambda b: b.end)).alias("end"), block.alias("spans")
    ))
    kept = _once(reach, lambda blocks: F.filter(spans, lambda span: ~F.exists(blocks, lambda r: within(span, r) & F.exists(r.spans, lambda b: within(span, b)))))
    return F.when((F.size(spans) > 0) & (F.size(base) > 0), kept).otherwise(spans)


def _spans(text: Column, kind: str, pattern: str, keep=None) -> Column:
    """Leftmost non-overlapping matches as an array of ``start, rank, end``; ``keep`` tells which stay.

    The lengths of the matches and of the texts between them add up to the positions,
    first within blocks of matches, then over the blocks.
    """
    between = F.transform(F.split(text, pattern, -1), lambda part: F.length(part))
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    kept = F.transform(matches, lambda m: F.lit(True)) if keep is None else keep(matches)
    rank = F.lit(KINDS.index(kind))
    nothing = F.array().cast("array<struct<start:int,rank:int,end:int>>")
    start = F.struct(F.lit(0).alias("at"), nothing.alias("spans"))

    def span(begin: Column, end: Column) -> Column:
        return F.struct(begin.alias("start"), rank.alias("rank"), end.alias("end"))

    def add(done: Column, x: Column) -> Column:
        begin = done.at + x.gap
        end = begin + x.size
        return F.struct(end.alias("at"), F.when(x.kept, F.concat(done.spans, F.array(span(begin, end)))).otherwise(done.spans).alias("spans"))

    def append(done: Column, block: Column) -> Column:
        moved = F.transform(block.spans, lambda s: span(done.at + s.start, done.at + s.end))
        return F.struct((done.at + block.at).alias("at"), F.concat(done.spans, moved).alias("spans"))

    rows = F.arrays_zip(F.slice(between, 1, F.size(matches)).alias("gap"), F.transform(matches, lambda m: F.length(m)).alias("size"), kept.alias("kept"))
    placed = F.transform(_blocks(rows), lambda block: F.aggregate(block, start, add))
    return F.when(text.rlike(pattern), F.aggregate(placed, start, append, lambda done: done.spans)).otherwise(nothing)


def find_secrets(docs: DataFrame, ratios: list[float]) -> DataFrame:
    """``docs`` with ``base_spans`` and ``random_spans``: arrays of ``start, rank, end`` in code points.

    ``rank`` indexes ``KINDS``; the end is exclusive. A null text counts as empty. Random tokens
    that lie within a base span are left out. Columns of ``docs`` with these names are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    long_enough = lambda matches: F.transform(F.regexp_extract_all(text, F.lit(ASSIGNED), F.lit(2)), lambda value: F.length(value) >= LEAST_ASSIGNED)
    unlikely = lambda matches: F.transform(matches, lambda token: randomness(token, ratios) >= LEAST_RATIO)
    base = F.concat(_spans(text, "assign", ASSIGNED, long_enough), _spans(text, "access", ACCESS_KEY), _spans(text, "hex", HEXADECIMAL))
    found = docs.withColumns({"base_spans": F.array_sort(base), "random_spans": _spans(text, "random", TOKEN, unlikely)})
    return found.withColumn("random_spans", _outside(F.col("random_spans"), F.col("base_spans")))


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end`` joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s.start, s.end)), ",")


def mask_secrets(docs: DataFrame, ratios: list[float]) -> DataFrame:
    """``docs`` with every span of a secret in ``text`` replaced by ``MASK``; overlapping spans get one."""
    found = find_secrets(docs.select(F.struct("*").alias("row"), "text"), ratios).withColumn("base_spans", F.array_sort(F.concat("base_spans", "random_spans")))
    text = F.col("text")
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def add(done: Column, span: Column) -> Column:
        part = F.concat(F.substr(text, done.at + 1, span.start - done.at), F.lit(MASK))
        parts = F.when(span.start >= done.at, F.concat(done.parts, F.array(part))).otherwise(done.parts)
        return F.struct(F.greatest(done.at, span.end).alias("at"), parts.alias("parts"))

    finish = lambda done: F.concat(F.array_join(done.parts, ""), F.substr(text, done.at + 1, F.length(text)))
    masked = F.when(F.size("base_spans") == 0, text).otherwise(F.aggregate("base_spans", start, add, finish))
    return found.select(*(masked.alias("text") if name == "text" else F.col("row")[name].alias(name) for name in docs.columns))
