"""Documents rearranged so that a model learns to fill in their middle.

A text is a piece table: a list of spans over buffers that never change, here
the text itself and the marks that announce its parts. Cutting splits spans,
rearranging permutes them, and no text is copied until the result is written.
A rearranged text is restored the same way: its spans are cut at the marks, put
back by the inverse permutation, and the marks are left out. Digests are fed
span by span.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Marks before the prefix, the middle and the suffix.
MARKS = ("<P>", "<M>", "<S>")
# Which part (0 prefix, 1 middle, 2 suffix) comes first, second and third.
ORDERS = {"psm": (0, 2, 1), "spm": (2, 0, 1)}
ARRANGED = "n long, form string, prefix_chars long, middle_chars long, output string, output_sha256 string, restored_sha256 string"


class PieceTable:
    """Spans ``(buffer, start, end)`` that read as one text."""

    def __init__(self, spans: Sequence[tuple[str, int, int]]):
        self.spans = list(spans)

    @classmethod
    def of(cls, text: str) -> PieceTable:
        return cls([(text, 0, len(text))])

    def cut(self, places: Sequence[int]) -> list[PieceTable]:
        """The parts between growing ``places``, counted in characters of the whole."""
        parts, left, at = [], self.spans[::-1], 0
        for place in places:
            part = []
            while at < place:
                buffer, start, end = left.pop()
                taken = min(end, start + place - at)
                part.append((buffer, start, taken))
                at += taken - start
                if taken < end:
                    left.append((buffer, taken, end))
            parts.append(PieceTable(part))
        return [*parts, PieceTable(left[::-1])]

    @classmethod
    def join(cls, parts: Sequence[PieceTable]) -> PieceTable:
        return cls([span for part in parts for span in part.spans])

    def text(self) -> str:
        return "".join(buffer[start:end] for buffer, start, end in self.spans)

    def sha256(self) -> str:
        """Lowercase hex digest of the text in UTF-8."""
        digest = hashlib.sha256()
        for buffer, start, end in self.spans:
            digest.update(buffer[start:end].encode())
        return digest.hexdigest()


def token_ends(text: str) -> np.ndarray:
    """Where each token ends: a word with the blanks before it, or the blanks that end the text."""
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
    blank = (codes == 32) | ((codes >= 9) & (codes <= 13))
    return np.flatnonzero(np.append(~blank[:-1] & blank[1:], True)) + 1 if len(codes) else np.zeros(0, np.int64)


def arrange(text: str, prefix_end: int, middle_end: int, form: str) -> PieceTable:
    """The text's three parts in the order of ``form``, each after its mark."""
    parts = PieceTable.of(text).cut([prefix_end, middle_end])
    return PieceTable.join([table for part in ORDERS[form] for table in (PieceTable.of(MARKS[part]), parts[part])])


def restore(output: str, form: str) -> PieceTable:
    """The text that :func:`arrange` turned into ``output``; a text of form ``plain`` is its own output."""
    if form not in ORDERS:
        return PieceTable.of(output)
    places, at = [], 0
    for part in ORDERS[form]:
        at = output.index(MARKS[part], at)
        places += [at, at + len(MARKS[part])]
        at = places[-1]
    after_marks = PieceTable.of(output).cut(places)[2::2]
    return PieceTable.join([after_marks[ORDERS[form].index(part)] for part in range(3)])


def _arranged(text: str, key: str, seed: int, rate: int, suffix_first: int) -> tuple:
    ends = token_ends(text)
    draws = np.frombuffer(hashlib.sha256(f"{seed}:{key}".encode()).digest()[:16], ">u4").tolist()
    if not text or draws[2] % 100 >= rate or any(mark in text for mark in MARKS):
        form, sizes, table = "plain", (None, None), PieceTable.of(text)
    else:
        form = "spm" if draws[3] % 100 < suffix_first else "psm"
        first, second = (int(ends[k - 1]) if k else 0 for k in sorted(draw % (len(ends) + 1) for draw in draws[:2]))
        sizes, table = (first, second - first), arrange(text, first, second, form)
    output = table.text()
    return len(ends), form, *sizes, output, table.sha256(), restore(output, form).sha256()


def fill_in_middle(text: Column, key: Column, seed: int = 42, rate: int = 50, suffix_first: int = 80) -> Column:
    """Each whole text rearranged for fill-in-the-middle training, as a struct of :data:`ARRANGED`.

    ``rate`` percent of the texts are cut in three at two random token ends; of
    these, ``suffix_first`` percent become ``<S>suffix<P>prefix<M>middle``
    (``spm``), the others ``<P>prefix<S>suffix<M>middle`` (``psm``). The rest stay
    as they are (``plain``), as do empty texts and texts that hold a mark. All
    draws depend on ``seed`` and ``key`` alone. ``n`` counts the tokens; the
    sizes of prefix and middle are null for ``plain``. ``restored_sha256`` is the
    digest of the text rebuilt from ``output`` and ``form``, to check against the
    source. A null text counts as empty, a null key as an empty one.
    """

    @F.arrow_udf(ARRANGED)
    def arranged(texts: pa.Array, keys: pa.Array) -> pa.Array:
        rows = [_arranged(t or "", k or "", seed, rate, suffix_first) for t, k in zip(texts.to_pylist(), keys.to_pylist())]
        names = [field.split()[0] for field in ARRANGED.split(", ")]
        types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()]
        columns = zip(*rows) if rows else [()] * len(names)
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    return arranged(text, key.cast("string"))
