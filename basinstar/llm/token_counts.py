"""Token counts of a unigram tokenizer without building the tokens.

A unigram tokenizer cuts each word into the vocabulary pieces with the highest
summed log-probability. Only the number of pieces is wanted here, so the
Viterbi pass keeps two numbers per position: the best score of a cut that ends
there and its number of pieces. An Aho-Corasick automaton lists the pieces that
end at each position, longest first.

Ties follow the reference implementation of the ``tokenizers`` library: pieces
are tried by growing start position and a later one must score strictly higher,
so among equal cuts the longest last piece wins. A character that is no piece
of its own costs ``UNKNOWN_PENALTY`` below the lowest score; with byte fallback
it counts one token per UTF-8 byte, otherwise a run of them counts one.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

from basinstar.llm.words import WordMemory

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
# Zipf-Mandelbrot offset that turns a frequency rank into a probability.
RANK_OFFSET = 2.7


def read_unigram_pieces(model_file: str) -> list[tuple[str, float]]:
    """Pieces and log-probabilities of a SentencePiece model file, in id order.

    A merge-type file holds merge ranks instead of log-probabilities (its n-th
    merge scores -n); a piece's rank then gives its log-probability by Zipf's law.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = range(model.vocab_size())
    scores = [model.get_score(i) for i in ids]
    ordinary = [not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i)) for i in ids]
    merges = [s for s, keep in zip(scores, ordinary) if keep]
    if merges == [-float(n) for n in range(len(merges))]:
        lowest = -math.log(len(merges) + RANK_OFFSET)
        scores = [-math.log(RANK_OFFSET - s) if keep else lowest for s, keep in zip(scores, ordinary)]
    return [(model.id_to_piece(i), s) for i, s in zip(ids, scores)]


class UnigramCounter:
    """Counts the tokens of texts; words are separated by spaces and start with the space mark."""

    def __init__(self, pieces: Sequence[tuple[str, float]], byte_fallback: bool = True):
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            if piece:
                self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY
        self.byte_fallback = byte_fallback
        self.memory = WordMemory(self.count_word)

    def count_word(self, word: str) -> int:
        word = SPACE + word
        ending = [[] for _ in range(len(word) + 1)]
        for last, match in self.automaton.iter(word):
            ending[last + 1].append(match)
        scores, counts, unknown_last = [0.0], [0], False
        for end in range(1, len(word) + 1):
            best, count, size = -math.inf, 0, 0
            for size, score in ending[end]:
                total = scores[end - size] + score
                if total > best:
                    best, count = total, counts[end - size] + 1
            is_unknown = False
            if size != 1 and scores[end - 1] + self.unknown > best:
                best, is_unknown = scores[end - 1] + self.unknown, True
                added = len(word[end - 1].encode("utf-8")) if self.byte_fallback else int(not unknown_last)
                count = counts[end - 1] + added
            scores.append(best)
            counts.append(count)
            unknown_last = is_unknown
        return counts[-1]

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        text = text.replace(SPACE, " ")
        return sum(map(self.memory.__getitem__, text.removeprefix(" ").split(" ")))


@lru_cache(maxsize=1)
def counter(pieces: tuple[tuple[str, float], ...], byte_fallback: bool) -> UnigramCounter:
    """One counter per Python worker, kept between its tasks."""
    return UnigramCounter(pieces, byte_fallback)


def count_tokens(text: Column, pieces: Iterable[tuple[str, float]], byte_fallback: bool = True) -> Column:
    """Number of tokens of each whole text as a long; null and empty texts have none."""
    pieces = tuple(pieces)

    @F.arrow_udf("long")
    def counted(texts: pa.Array) -> pa.Array:
        return pa.array(map(counter(pieces, byte_fallback).count, texts.to_pylist()), pa.int64())

    return counted(text)
