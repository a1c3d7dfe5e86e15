"""Hard negatives, fill-in-the-middle texts and benchmark passages against plain versions of themselves."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from basinstar.llm import decontamination, fill_in_middle, hard_negatives, jobs, vector_search


def test_hard_negatives_match_brute_force(spark):
    random = np.random.default_rng(4)
    vectors = [random.normal(0.2, 1, 6).tolist() for _ in range(700)] + [[0.5] * 6] * 300 + [[0.0] * 6] * 5
    vectors[7], vectors[8], vectors[9] = None, [float("nan")] * 6, [1.0, None]
    labels = [None if i == 10 else i % 3 if i < 990 else 9 for i in range(len(vectors))]
    rows = spark.createDataFrame(list(zip(range(len(vectors)), labels, vectors)), "vec_id long, label int, embedding array<double>")
    rows = rows.select("vec_id", "label", vector_search.whole_vector(F.col("embedding"), 256).alias("vector"), F.lit("x").alias("shard"))
    got = hard_negatives.hard_negatives(rows, rows.where("vec_id % 50 = 0"), shard_rows=400).collect()
    known = {i: np.floor(np.array(v) * 256).astype(int) for i, v in enumerate(vectors) if i not in (7, 8, 9, 10)}
    expected = []
    for a in range(0, len(vectors), 50):
        ranked = sorted((-int(known[a] @ v), i) for i, v in known.items() if i != a)
        for p, positive in [(-s, i) for s, i in ranked if labels[i] == labels[a]][:5]:
            fitting = [(i, -s) for s, i in ranked if labels[i] != labels[a] and 30 * p <= -100 * s <= 90 * p][:10]
            expected += [(a, positive, n, i, p, s) for n, (i, s) in enumerate(fitting, 1)]
    assert len(expected) > 500 and sorted(map(tuple, got)) == sorted(expected)
    assert hard_negatives.hard_negatives(rows.limit(0), rows.limit(0)).count() == 0


def test_score_bounds_hold():
    random = np.random.default_rng(6)
    vectors = random.integers(-300, 300, (500, 8))
    vectors[:50] = vectors[50] * 2  # parallel vectors, where rounding weighs most
    table = hard_negatives.AngleTable(np.arange(500), np.zeros(500), vectors)
    for vector in (vectors[3], -vectors[3], vectors[200], np.zeros(8, np.int64)):
        least, most = table.bounds(vector, np.arange(500))
        assert ((least <= vectors @ vector) & (vectors @ vector <= most)).all()


TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def plain_fill_in_middle(key, text):
    digits = hashlib.sha256(f"42:{key}".encode()).hexdigest()
    h = [int(digits[i : i + 8], 16) for i in range(0, 32, 8)]
    tokens = TOKEN.findall(text)
    n = len(tokens)
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return n, "plain", None, None, text
    first, second = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(tokens[:first]), "".join(tokens[first:second]), "".join(tokens[second:])
    if h[3] % 100 < 80:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_fill_in_middle_matches_plain_version(spark):
    # Made up for the test: blanks of all kinds, characters outside the basic plane, broken marks and real ones.
    texts = [None, "", " ", "\n\t x", "one", "a <P", "<M>", "S><S", "é 🙂🙂  \x0b wörter\x1c\x85 end \r\n", "long words " * 30_000] * 12
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = docs.select("doc_id", fill_in_middle.fill_in_middle(F.col("text"), F.col("doc_id")).alias("a")).collect()
    assert {r.a.form for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        text = texts[r.doc_id] or ""
        expected = plain_fill_in_middle(r.doc_id, text)
        assert tuple(r.a)[:5] == expected
        assert r.a.output_sha256 == hashlib.sha256(expected[-1].encode()).hexdigest()
        assert r.a.restored_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert docs.limit(0).select(fill_in_middle.fill_in_middle(F.col("text"), F.col("doc_id"))).count() == 0


def test_piece_table_cuts_across_spans():
    table = fill_in_middle.PieceTable([("abcd", 1, 3), ("xyz", 0, 3), ("", 0, 0)])
    assert [part.text() for part in table.cut([0, 1, 4, 4])] == ["", "b", "cxy", "", "z"]


WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain_passages(text, items):
    own, hit, found = plain_words(text), set(), set()
    for item, item_text in items:
        words = plain_words(item_text)
        size = min(10, len(words))
        windows = {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else ()
        for i in range(len(own) - size + 1):
            if tuple(own[i : i + size]) in windows:
                hit.update(range(i, i + size))
                found.add("" if item is None else str(item))
    return len(own), hit, sorted(found)


@pytest.mark.parametrize("block_bytes", [decontamination.BLOCK_BYTES, 3_000])
def test_benchmark_passages_match_plain_search(spark, block_bytes):
    # Made up for the test: a small vocabulary, so that passages repeat, overlap and share their ends.
    random = np.random.default_rng(8)
    draw = lambda size: " ".join(f"W{n}" for n in random.integers(0, 4, size))
    items = [(i, draw(random.integers(1, 30))) for i in range(60)] + [(3, "again and Again"), (None, "É été: 42"), (70, None), (71, ""), (72, "?!"), (5, draw(12))]
    texts = [draw(size) for size in random.integers(1, 60, 80)]
    texts += [items[i][1].replace(" ", " -\n") + " x " + items[i + 1][1] for i in range(40)]
    texts += [None, "", "...", "É été 42", "é été 42", "K again, and\tagain 🙂", "w1 " * 40_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_passages(F.col("text"), benchmark, block_bytes=block_bytes)
    for r in docs.select("doc_id", found.alias("f"), decontamination.hit_words(F.col("f")).alias("n_hit")).collect():
        n_words, hit, of = plain_passages(texts[r.doc_id], items)
        assert (r.f.n_words, r.n_hit, r.f["items"]) == (n_words, len(hit), of)
        assert {w for s in r.f.spans for w in range(s.start, s.end)} == hit
        for s in r.f.spans:
            assert plain_words(texts[r.doc_id][s.char_start : s.char_end]) == plain_words(texts[r.doc_id])[s.start : s.end]
    nothing = decontamination.find_passages(F.col("text"), benchmark.limit(0))
    assert docs.where(F.size(nothing["items"]) > 0).count() == 0


def test_passages_are_removed(spark):
    passage = " ".join(f"p{i}" for i in range(12))
    benchmark = spark.createDataFrame([(1, passage), (2, "three word item")], "item_id long, text string")
    texts = [f"🙂 before it, {passage}! After it " + "more words " * 9, passage, "a three word item stays " * 2 + "among many other words of this text", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = docs.withColumn("found", decontamination.find_passages(F.col("text"), benchmark))
    cleaned = dict(found.select("doc_id", decontamination.remove_passages(F.col("text"), F.col("found"))).collect())
    assert cleaned == {0: texts[0].replace(passage, " "), 1: None, 2: texts[2], 3: None}


def test_jobs_return_a_row_for_every_document(spark, tiny):
    docs = spark.read.parquet(f"{tiny}/documents.parquet")
    benchmark = [tuple(r) for r in spark.read.parquet(f"{tiny}/benchmark.parquet").select("item_id", "text").collect()]
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    cut = jobs.rearrange_documents(spark, tiny)
    assert cut.columns == ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"]
    assert {r.doc_id: r.restored_sha256 for r in cut.collect()} == {i: hashlib.sha256(t.encode()).hexdigest() for i, t in texts.items()}
    passages = jobs.find_benchmark_passages(spark, tiny)
    assert passages.columns == ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"]
    for r in passages.collect():
        n_words, hit, of = plain_passages(texts[r.doc_id], benchmark)
        assert tuple(r)[1:] == (n_words, len(hit), len(of), hashlib.sha256(",".join(of).encode()).hexdigest(), bool(hit))
    assert jobs.mine_hard_negatives(spark, tiny).columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
