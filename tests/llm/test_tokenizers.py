"""Token counts and piece encoding agree with the libraries they stand for."""

from __future__ import annotations

import os
import re
from array import array

import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from basinstar.llm import piece_encoding
from basinstar.llm.piece_encoding import PieceCodec, encode_pieces
from basinstar.llm.token_counts import UnigramCounter, count_tokens, read_unigram_pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
# Made up for the test: spaces in odd places, control strings, rare and combining characters.
ODD_TEXTS = [
    "", " ", "  ", " a", "a ", "a  b   c", "▁", "▁a▁", "\n\n", "a\tb\r\n", "<s> </s> <unk> <0x0A>", "naïve ﬁ é", "中文字符没有空格",
    "🙂👩‍👩‍👧", "\x00\x01", "aaaaaaaaaaaaaaaaaaaaaaaa", "x" * 3000, "        indented", "İstanbul ΌΣΟΣ", "don't 1234567890", " ",
]


def unigram_tokenizer(pieces, byte_fallback):
    made = tokenizers.Tokenizer(tokenizers.models.Unigram(pieces, unk_id=0, byte_fallback=byte_fallback))
    made.pre_tokenizer = tokenizers.pre_tokenizers.Metaspace()
    return made


@pytest.fixture(scope="module")
def public_pieces():
    return read_unigram_pieces(MODEL)


def test_counts_agree_on_public_pieces(public_pieces):
    library, own = unigram_tokenizer(public_pieces, True), UnigramCounter(public_pieces)
    for text in ODD_TEXTS:
        assert own.count(text) == len(library.encode(text).ids), repr(text)


@settings(max_examples=300, deadline=None)
@given(
    st.dictionaries(st.text("ab▁é", min_size=1, max_size=4), st.integers(-4, -1).map(float), min_size=1, max_size=12),
    st.text("ab éz", max_size=14),
)
def test_counts_keep_tie_rules(vocabulary, text):
    """Few distinct scores make ties common; z is never a piece."""
    pieces = [("<unk>", 0.0), *vocabulary.items()]
    assert UnigramCounter(pieces, False).count(text) == len(unigram_tokenizer(pieces, False).encode(text).ids)


def test_counts_of_rows(spark, public_pieces):
    rows = spark.createDataFrame([(1, "one two"), (2, None), (3, "")], "doc_id long, text string")
    got = {r.doc_id: r.n for r in rows.select("doc_id", count_tokens(F.col("text"), public_pieces).alias("n")).collect()}
    assert got[1] >= 2 and got[2] == got[3] == 0


@pytest.fixture(scope="module")
def codecs():
    return PieceCodec(MODEL), sentencepiece.SentencePieceProcessor(model_file=MODEL)


def check_text(codecs, text):
    own, library = codecs
    ids = library.encode(text, add_bos=True, add_eos=True)
    assert array("I", own.encode(text)).tolist() == ids
    assert own.decode(own.encode(text)) == library.decode(ids)


def test_encoding_of_odd_texts(codecs):
    for text in ODD_TEXTS:
        check_text(codecs, text)


@settings(max_examples=400, deadline=None)
@given(st.text(st.sampled_from("aeinrst  hlo\n.é中🙂▁"), max_size=40) | st.text(st.characters(exclude_categories=["Cs"]), max_size=30))
def test_encoding_of_random_texts(codecs, text):
    check_text(codecs, text)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 700) | st.integers(0, 31999), max_size=12))
def test_decoding_of_random_ids(codecs, ids):
    own, library = codecs
    assert own.decode(array("I", ids).tobytes()) == library.decode(ids)


def test_encoding_of_documents(spark, codecs, tiny):
    docs = spark.read.parquet(f"{tiny}/documents.parquet").select("text").limit(60)
    odd = spark.createDataFrame([(None,), ("",)], "text string")
    for row in docs.union(odd).select("text", encode_pieces(F.col("text"), MODEL).alias("encoded")).collect():
        assert array("I", row.encoded.ids).tolist() == codecs[1].encode(row.text or "", add_bos=True, add_eos=True)
        assert row.encoded.decoded == (row.text or "")
    assert docs.limit(0).select(encode_pieces(F.col("text"), MODEL)).count() == 0


def test_pieces_that_join_letters_and_marks(monkeypatch, codecs):
    """Such a vocabulary is cut at spaces only."""
    assert codecs[0].split("a.b c") == ["a", ".", "b", " c"]
    monkeypatch.setattr(piece_encoding, "_LETTERS_APART", re.compile("[a-z ]+"))
    own = PieceCodec(MODEL)
    assert own.split(" a.b c") == [" a.b", " c"]
    for text in ODD_TEXTS:
        check_text((own, codecs[1]), text)
