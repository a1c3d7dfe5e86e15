"""SentencePiece encoding and decoding for merge-type (BPE) models.

Merging always joins the adjacent pair whose joined string has the best score,
so a cut of a word into pieces is its encoding exactly when every two
neighbouring pieces survive merging on their own. The encoder therefore never
merges the whole word. It takes the longest piece that matches at a position
and checks it against the piece before by re-merging just those two; if they
don't fit it tries the next shorter one, and if none fits it steps back. A
bitfield marks positions from which no cut worked, so each is tried once. The
pair checks are remembered, and so are whole words. Where no piece joins letters
with other characters, words are cut between these first: merging never joins
what no piece holds, and a word then counts once, whatever mark follows it.

The model must treat text as it is (identity normalisation), mark spaces,
prefix the text with a space and fall back to bytes; other models are refused.
"""

from __future__ import annotations

import codecs
import re
from array import array
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

from basinstar.llm.words import WordMemory

SPACE = "▁"
UNKNOWN_TEXT = " ⁇ "
_SPACED = re.compile(" +[^ ]*")
# Letters or other characters (raised digits are no letters), with the spaces before them.
_LETTERS_APART = re.compile(r" *(?:[^\W\d_¹²³]+|(?:[^\w ]|[\d_¹²³])+)| +")
# Words a Python worker remembers, some 250 bytes each.
REMEMBERED_WORDS = 800_000
ENCODED = "ids binary, decoded string"
# A sample that any normalisation would change: a ligature, a combining accent, doubled and outer spaces.
_PROBE = " ﬁ  é\t"

codecs.register_error("each_byte", lambda e: ("�" * (e.end - e.start), e.end))


class PieceCodec:
    """Encodes texts to ids and decodes ids to texts like the ``sentencepiece`` library."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = model.vocab_size()
        if model.decode(model.encode(_PROBE)) != _PROBE:
            raise ValueError(f"{model_file}: only models that keep texts as they are can be encoded here")
        self.begin, self.end = model.bos_id(), model.eos_id()
        self.scores, self.ids, self.texts = {}, {}, []
        self.spaced = set()  # ordinary pieces whose leading space is the one put before every text
        self.byte_ids = [0] * 256
        for i in range(size):
            piece = model.id_to_piece(i)
            if model.is_control(i):
                self.texts.append(b"")
            elif model.is_unknown(i):
                self.texts.append(UNKNOWN_TEXT.encode())
            elif model.is_byte(i):
                self.texts.append(bytes([int(piece[3:5], 16)]))
                self.byte_ids[self.texts[i][0]] = i
            else:
                self.texts.append(piece.replace(SPACE, " ").encode())
                self.scores[piece], self.ids[piece] = model.get_score(i), i
                if piece.startswith(SPACE):
                    self.spaced.add(i)
        if any(SPACE in piece.lstrip(SPACE) for piece in self.ids):
            raise ValueError(f"{model_file}: pieces that run over a space can't be encoded word by word")
        apart = all(_LETTERS_APART.fullmatch(piece.replace(SPACE, " ")) for piece in self.ids)
        self.split = (_LETTERS_APART if apart else _SPACED).findall
        self.automaton = ahocorasick.Automaton()
        for piece in {*self.ids, *"".join(self.ids)}:
            if len(piece) == 1 or self.merge(piece) == [piece]:
                self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        self.pairs: dict[tuple[str, str], bool] = {}
        self.words = WordMemory(self.encode_word, REMEMBERED_WORDS)

    def merge(self, text: str) -> list[str]:
        """Plain merging of a short string: join the best-scored adjacent pair, the leftmost if equal."""
        parts = list(text)
        while True:
            best, at = None, -1
            for i in range(len(parts) - 1):
                score = self.scores.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if best is None:
                return parts
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def fits(self, left: str, right: str) -> bool:
        """Whether the two pieces stay apart when their joined text is merged anew."""
        known = self.pairs.get((left, right))
        if known is None:
            if len(self.pairs) >= 1_000_000:
                self.pairs.clear()
            known = self.pairs[left, right] = self.merge(left + right) == [left, right]
        return known

    def cut(self, word: str) -> list[str]:
        """The pieces of a word; a character in no piece stands for itself."""
        starting: list[list[str]] = [[] for _ in word]
        for last, piece in self.automaton.iter(word):
            starting[last + 1 - len(piece)].append(piece)
        failed = bytearray(len(word) // 8 + 1)
        chosen: list[str] = []
        at = 0
        while at < len(word):
            options = starting[at]
            found = None
            if not options and word[at] not in self.automaton:
                found = word[at]
            while options:
                piece = options.pop()  # the longest not tried yet
                then = at + len(piece)
                if not failed[then >> 3] >> (then & 7) & 1 and (not chosen or self.fits(chosen[-1], piece)):
                    found = piece
                    break
            if found is None:
                failed[at >> 3] |= 1 << (at & 7)
                at -= len(chosen.pop())
            else:
                chosen.append(found)
                at += len(found)
        return chosen

    def encode_word(self, word: str) -> bytes:
        ids = array("I")
        for piece in self.cut(word.replace(" ", SPACE)):
            if piece in self.ids:
                ids.append(self.ids[piece])
            else:
                ids.extend(self.byte_ids[b] for b in piece.encode("utf-8"))
        return ids.tobytes()

    def encode(self, text: str | None) -> bytes:
        """Ids with begin and end id, as little-endian unsigned 32-bit integers."""
        words = self.split(" " + text.replace(SPACE, " ")) if text else []
        return b"".join([array("I", [self.begin]).tobytes(), *map(self.words.__getitem__, words), array("I", [self.end]).tobytes()])

    def decode(self, ids: bytes | None) -> str:
        """Text of the ids; bytes that form no character become replacement characters."""
        ids = array("I", ids or b"")
        text = b"".join(map(self.texts.__getitem__, ids))
        first = next((i for i in ids if self.texts[i]), None)
        if first in self.spaced:
            text = text[1:]
        return text.decode("utf-8", "each_byte")


@lru_cache(maxsize=1)
def codec(model_file: str) -> PieceCodec:
    """One codec per Python worker, kept between its tasks."""
    return PieceCodec(model_file)


def encode_pieces(text: Column, model_file: str) -> Column:
    """Each whole text's token ids and the text decoded from them, as a struct of :data:`ENCODED`.

    ``ids`` holds begin and end id and takes four little-endian bytes per id. A null
    or empty text has just these two ids, and decodes to an empty text. Both come
    from one function, as Spark may run a function again for each use of its result.
    """

    @F.arrow_udf(ENCODED)
    def encoded(texts: pa.Array) -> pa.Array:
        own = codec(model_file)
        ids = [own.encode(text) for text in texts.to_pylist()]
        return pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(map(own.decode, ids), pa.string())], names=["ids", "decoded"])

    return encoded(text)
