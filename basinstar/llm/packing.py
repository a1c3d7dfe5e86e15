"""Packing documents into training sequences together with related ones.

1. The documents are tokenized once and stored. How many of them have a term, and their
   mean length, are counted over all of them.
2. They are put in the order of their heaviest terms, the commonest of these first, and
   cut into shards. Documents on the same subject lie side by side wherever they came from. A
   subject too large for one shard is cut by its next terms, and copies by their ids.
3. Each task builds a BM25 inverted index over its shard. A window starts with one
   document; the index returns its closest unused neighbours, which fill the window in order
   of their score. The one that no longer fits is cut, and its rest starts the next window.
   Full windows of long documents are sequences of their own; the rest of such a document finds
   neighbours, and is found, by the whole text. At the end of the shard an unfinished window is cut
   into sequences whose lengths are powers of two, so nothing needs padding.

A corpus of one shard is searched whole. In a larger one, a neighbour that shares few of the
heaviest terms can lie in another shard and is then not found.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basinstar.llm.words import LONGEST_KEPT
from basinstar.sources.sinks import ensure_checkpoint_dir

WINDOW = 4096
END_ID = 2
# Mean size of a shard. One index holds at most twice as much.
SHARD_TOKENS = 4_000_000
# Heaviest terms that decide where a document goes.
SUBJECT_TERMS = 16
# Words whose ids a Python worker remembers.
REMEMBERED_WORDS = 600_000
# BM25 saturation and length normalisation; least number of neighbours asked for at once.
K1, B = 1.2, 0.75
NEIGHBOURS = 16
# Terms in more than this share of a shard's documents have a column of weights instead of a list.
COMMON = 1 / 4
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
# Text tokenized at once, in bytes.
SLICE_BYTES = 12_000_000
# Texts with control tokens, which count only as they are written, or combining marks, which compose with some small letters only.
_KEEPS_CAPITALS = r"<\||\pM"
# A token never goes on from a letter to one of these characters. The bar stays, as control tokens have it.
_LETTER_THEN_MARK = r"([A-Za-zß-öø-ÿ])([!-@\[-`{}~])"
_PLAIN = re.compile(r"[a-zß-öø-ÿ]+|[!-/:-@\[-`{-~]+")
_COLUMNS = pa.schema([(n, pa.binary() if n == "ids" else pa.int64()) for n in ("doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset")])


def id_type(tokenizer_file: str) -> str:
    """The smallest type that holds all token ids, for storing them."""
    ids = tokenizers.Tokenizer.from_file(tokenizer_file).get_vocab().values()
    return "<u2" if max(ids, default=0) < 1 << 16 else "<u4"


def _as_binary(ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Consecutive runs of ``ids`` as bytes, one run for each length."""
    ends = np.concatenate([[0], np.cumsum(lengths)]) * ids.itemsize
    return pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(ids)])


class Tokens:
    """Token ids of texts by a tokenizer that drops spaces, never joins words across them and marks the last token of each.

    Texts are cut at spaces and between letters and marks. Each distinct word is tokenized
    once and remembered; words and their ids lie in arrays, some 30 bytes each.
    """

    def __init__(self, tokenizer_file: str):
        self.stored_as = id_type(tokenizer_file)
        self.tokenizer = tokenizers.Tokenizer.from_file(tokenizer_file)
        # Small Latin letters, or marks, make one word as they are. Without looking for its parts that takes half the time.
        self.plain = tokenizers.Tokenizer.from_file(tokenizer_file)
        self.plain.normalizer = tokenizers.normalizers.Sequence([])
        whole_words = [tokenizers.pre_tokenizers.WhitespaceSplit(), tokenizers.pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        self.plain.pre_tokenizer = tokenizers.pre_tokenizers.Sequence(whole_words)
        vocabulary, suffix = self.tokenizer.get_vocab(), self.tokenizer.model.end_of_word_suffix
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[number for token, number in vocabulary.items() if token.endswith(suffix)]] = True
        marks = [".", ","]
        self.first_words = pa.array(["\n", *marks])  # no word but the end of a text is a line break
        self.first_ids = pa.concat_arrays([_as_binary(np.array([END_ID], self.stored_as), np.array([1])), self._encode(marks)])
        self.words, self.ids = self.first_words, self.first_ids

    @staticmethod
    def _parts(words: list[str]) -> Iterator[list[str]]:
        """The tokenizer's results take much more room than the ids, so it gets a few words at a time."""
        return (words[start : start + 128] for start in range(0, len(words), 128))

    def _encode(self, words: list[str]) -> pa.Array:
        """Ids of each word, as bytes."""
        is_plain = np.fromiter((_PLAIN.fullmatch(word) is not None for word in words), bool, len(words))
        plain = [word for word, own in zip(words, is_plain.tolist()) if own]
        other = [word for word, own in zip(words, is_plain.tolist()) if not own]
        own_ids = [e.ids for part in self._parts(other) for e in self.tokenizer.encode_batch_fast(part, add_special_tokens=False)]
        joined = (self.plain.encode_batch_fast([" ".join(part)], add_special_tokens=False)[0].ids for part in self._parts(plain))
        ids = np.fromiter(chain.from_iterable(joined), self.stored_as)
        lengths = [np.array([len(own) for own in own_ids], np.int64), np.diff(np.flatnonzero(self.ends_word[ids]), prepend=-1)]
        encoded = _as_binary(np.concatenate([np.fromiter(chain.from_iterable(own_ids), self.stored_as), ids]), np.concatenate(lengths))
        return encoded.take(pa.array(np.argsort(np.argsort(is_plain, kind="stable"))))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Ids of each text and ``END_ID``, as bytes of the type ``stored_as``. A null text is empty."""
        texts = pc.replace_substring(pc.fill_null(texts, ""), "\n", " ")
        texts = pc.if_else(pc.match_substring_regex(texts, _KEEPS_CAPITALS), texts, pc.ascii_lower(texts))
        texts = pc.replace_substring_regex(texts, _LETTER_THEN_MARK, r"\1 \2")
        split = pc.split_pattern(pc.binary_join_element_wise(texts, "\n", " "), " ")
        words = split.flatten().dictionary_encode()
        places = pc.index_in(words.dictionary, self.words)
        new = words.dictionary.filter(places.is_null())
        new_ids = self._encode(new.to_numpy(zero_copy_only=False).tolist())
        places = pc.replace_with_mask(places, places.is_null(), pa.array(np.arange(len(new), dtype=np.int32) + len(self.words)))
        placed = pa.concat_arrays([self.ids, new_ids]).take(places.take(words.indices))
        self._remember(new, new_ids)
        bounds = np.frombuffer(placed.buffers()[1], np.int32)[: len(placed) + 1]
        ends = np.concatenate([[0], np.cumsum(pc.list_value_length(split).to_numpy())])
        return pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(bounds[ends]), placed.buffers()[2]])

    def _remember(self, words: pa.Array, ids: pa.Array) -> None:
        short = pc.less_equal(pc.binary_length(words), LONGEST_KEPT)
        if len(self.words) + len(words) > REMEMBERED_WORDS:
            self.words, self.ids = self.first_words, self.first_ids
        self.words, self.ids = pa.concat_arrays([self.words, words.filter(short)]), pa.concat_arrays([self.ids, ids.filter(short)])


@lru_cache(maxsize=1)
def tokens(tokenizer_file: str) -> Tokens:
    """One tokenizer per Python worker, kept between its tasks. Spark fills the cores, so it starts no threads."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Tokens(tokenizer_file)


def term_counts(documents: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Position of the document, term and number of times, for each distinct term of each document in this order."""
    owners = np.repeat(np.arange(len(documents)), [len(ids) for ids in documents])
    keys, counts = np.unique(owners << 32 | np.concatenate(documents), return_counts=True)
    return keys >> 32, keys & 0xFFFFFFFF, counts


@dataclass(frozen=True)
class TermWeights:
    """BM25 weights by the rarity of each term and the mean length of all documents."""

    rarity: np.ndarray
    mean_length: float

    def of(self, documents: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Position of the document, term and weight, in the order of :func:`term_counts`. Counting takes much room, so it goes part by part."""
        parts = []
        for start in range(0, len(documents), 256):
            part = documents[start : start + 256]
            owners, terms, counts = term_counts(part)
            lengths = np.array([len(ids) for ids in part]) / self.mean_length
            weights = self.rarity[terms] * counts * (K1 + 1) / (counts + K1 * (1 - B + B * lengths[owners]))
            parts.append(((owners + start).astype(np.int32), terms.astype(np.int32), weights))
        owners, terms, weights = map(np.concatenate, zip(*parts))
        return owners, terms, weights


class Neighbours:
    """BM25 inverted index over the token ids of a shard's documents."""

    def __init__(self, documents: list[np.ndarray], term_weights: TermWeights):
        n = len(documents)
        owners, terms, weights = term_weights.of(documents)
        self.n, self.terms = n, terms
        self.own = np.searchsorted(owners, np.arange(n + 1, dtype=owners.dtype))
        frequency = np.bincount(terms)
        common = np.flatnonzero(frequency > n * COMMON)
        self.column = np.full(len(frequency), -1)
        self.column[common] = np.arange(len(common))
        self.table = np.zeros((n, len(common)), np.float32)
        columns = self.column[terms]
        self.table[owners[columns >= 0], columns[columns >= 0]] = weights[columns >= 0]
        by_term = np.argsort(terms, kind="stable")
        self.owners, self.posted = owners[by_term].astype(np.intp), weights[by_term]
        self.lists = np.concatenate([[0], np.cumsum(frequency)])

    def closest(self, document: int, unused: np.ndarray, most: int = NEIGHBOURS) -> list[int]:
        """Up to ``most`` unused documents by falling score for all terms of the document, then by position."""
        terms = self.terms[self.own[document] : self.own[document + 1]]
        columns = self.column[terms]
        asked = np.zeros(self.table.shape[1], np.float32)
        asked[columns[columns >= 0]] = 1
        scores = (self.table @ asked).astype(float)
        spans = [slice(self.lists[t], self.lists[t + 1]) for t in terms[columns < 0].tolist()]
        if spans:
            scores += np.bincount(np.concatenate([self.owners[s] for s in spans]), np.concatenate([self.posted[s] for s in spans]), self.n)
        found = np.flatnonzero((scores > 0) & unused)
        if len(found) > most:
            found = found[np.argpartition(-scores[found], most)[:most]]
        return found[np.lexsort((found, -scores[found]))].tolist()


class Packer:
    """Fills windows with pieces ``(doc_id, start, ids, doc_tokens)`` and numbers the sequences."""

    def __init__(self, first_sequence: int, term_weights: TermWeights):
        self.term_weights = term_weights
        self.sequence, self.window, self.filled = first_sequence, [], 0
        self.rows: list[tuple] = []

    def emit(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, doc_tokens in pieces:
            self.rows.append((doc_id, start, len(ids), ids.astype("<u4").tobytes(), doc_tokens, self.sequence, offset))
            offset += len(ids)
        self.sequence += 1

    def add(self, piece: tuple) -> bool:
        """Put a piece into the open window; True if that filled it. What no longer fits starts the next one."""
        doc_id, start, ids, doc_tokens = piece
        room = WINDOW - self.filled
        self.window.append((doc_id, start, ids[:room], doc_tokens))
        self.filled += min(room, len(ids))
        if self.filled < WINDOW:
            return False
        self.emit(self.window)
        self.window, self.filled = [], 0
        if len(ids) > room:
            self.add((doc_id, start + room, ids[room:], doc_tokens))
        return True

    def pack(self, doc_ids: list[int], documents: list[np.ndarray]) -> None:
        """Pack documents; the last window may stay open."""
        pool, texts = [], []
        for doc_id, ids in zip(doc_ids, documents):
            whole = len(ids) // WINDOW * WINDOW
            for start in range(0, whole, WINDOW):
                self.emit([(doc_id, start, ids[start : start + WINDOW], len(ids))])
            if whole < len(ids):
                pool.append((doc_id, whole, ids[whole:], len(ids)))
                texts.append(ids)
        if not pool:
            return
        index, unused = Neighbours(texts, self.term_weights), np.ones(len(pool), bool)
        last, waiting, next_unused = None, [], 0
        most = max(NEIGHBOURS, WINDOW * len(pool) // sum(len(ids) for _, _, ids, _ in pool))  # short documents: enough for a window
        for _ in range(len(pool)):
            if not waiting and last is not None:
                waiting = index.closest(last, unused, most)[::-1]
            if waiting:
                last = waiting.pop()
            else:
                while not unused[next_unused]:
                    next_unused += 1
                last = next_unused
            unused[last] = False
            if self.add(pool[last]):
                waiting = []
                if not self.filled:
                    last = None

    def close(self) -> None:
        """Cut the open window into sequences whose lengths are powers of two, longest first."""
        pieces = self.window[::-1]
        for size in (1 << bit for bit in reversed(range(WINDOW.bit_length())) if self.filled >> bit & 1):
            own = []
            while size:
                doc_id, start, ids, doc_tokens = pieces.pop()
                own.append((doc_id, start, ids[:size], doc_tokens))
                if len(ids) > size:
                    pieces.append((doc_id, start + size, ids[size:], doc_tokens))
                size -= len(own[-1][2])
            self.emit(own)
        self.window, self.filled = [], 0

    def take_rows(self) -> pa.RecordBatch:
        rows, self.rows = self.rows, []
        return pa.RecordBatch.from_arrays([pa.array(column, f.type) for column, f in zip(zip(*rows), _COLUMNS)], schema=_COLUMNS)


def slices(batch: pa.RecordBatch, column: str, most_bytes: int) -> Iterator[pa.RecordBatch]:
    """The batch in slices with up to so many bytes in a column; a larger value has a slice of its own."""
    ends, start = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(), dtype=np.int64), 0
    while start < len(batch):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most_bytes, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def tokenize(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id`` and the token ``ids`` of each text as numbers of the type :func:`id_type`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                ids = tokens(tokenizer_file).encode(part["text"])
                yield pa.RecordBatch.from_arrays([part["doc_id"].cast(pa.int64()), ids], names=["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids binary")


def weigh_terms(tokenized: DataFrame, stored_as: str) -> tuple[TermWeights, int]:
    """Term weights over all documents, and the number of their tokens. The driver gets one row per term."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequency = np.zeros(0, np.int64)
        for batch in batches:
            for start in range(0, len(batch), 256):
                _, terms, _ = term_counts([np.frombuffer(ids, stored_as) for ids in batch["ids"][start : start + 256].to_pylist()])
                more = np.bincount(terms, minlength=len(frequency))
                more[: len(frequency)] += frequency
                frequency = more
        found = np.flatnonzero(frequency)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(frequency[found])], names=["term", "documents"])

    size = np.dtype(stored_as).itemsize
    n, held = tokenized.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("ids")), F.lit(0))).first()
    counted = tokenized.select("ids").mapInArrow(run, "term long, documents long").groupBy("term").agg(F.sum("documents")).collect()
    frequency = np.zeros(max((term for term, _ in counted), default=0) + 1)
    for term, documents in counted:
        frequency[term] = documents
    return TermWeights(np.log1p((n - frequency + 0.5) / (frequency + 0.5)), held / size / max(n, 1)), held // size


def subject(ids: Column, stored_as: str, term_weights: TermWeights, ranks: np.ndarray) -> Column:
    """Ranks of a document's ``SUBJECT_TERMS`` heaviest terms, in rising order."""

    @F.arrow_udf("array<int>")
    def computed(column: pa.Array) -> pa.Array:
        subjects = []
        for start in range(0, len(column), 256):
            documents = [np.frombuffer(x, stored_as) for x in column[start : start + 256].to_pylist()]
            owners, terms, weights = term_weights.of(documents)
            own = np.searchsorted(owners, np.arange(1, len(documents)))
            least = [np.partition(w, -SUBJECT_TERMS)[-SUBJECT_TERMS] if len(w) > SUBJECT_TERMS else -np.inf for w in np.split(weights, own)]
            heavy = weights >= np.array(least)[owners]  # only these need sorting
            owners, terms, weights = owners[heavy], terms[heavy], weights[heavy]
            terms = terms[np.lexsort((terms, -weights, owners))]
            first = np.searchsorted(owners, np.arange(len(documents)))
            heaviest = np.arange(len(terms)) - first[owners] < SUBJECT_TERMS
            owners, found = owners[heaviest], ranks[terms[heaviest]]
            found = found[np.lexsort((found, owners))]
            subjects += np.split(found, np.searchsorted(owners, np.arange(1, len(documents))))
        return pa.array(subjects, pa.list_(pa.int32()))

    return computed(ids)


def shard_by_subject(tokenized: DataFrame, stored_as: str, term_weights: TermWeights, shards: int) -> DataFrame:
    """The documents with related ones in the same partition, as far as ``shards`` partitions of like size allow."""
    by_number = np.arange(len(term_weights.rarity), dtype=np.int32)
    heaviest = tokenized.select(F.explode(subject(F.col("ids"), stored_as, term_weights, by_number)).alias("term"))
    common = np.zeros(len(by_number), np.int64)
    for term, documents in heaviest.groupBy("term").count().collect():
        common[term] = documents
    ranks = np.empty_like(by_number)
    ranks[np.argsort(-common, kind="stable")] = by_number
    order = ["subject", "doc_id"]
    placed = tokenized.withColumn("subject", subject(F.col("ids"), stored_as, term_weights, ranks))
    return placed.repartitionByRange(shards, *order).sortWithinPartitions(*order).select("doc_id", "ids")


def pack_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Pieces of all documents, each with its place in a sequence of at most ``WINDOW`` tokens.

    ``docs`` has ``doc_id`` and ``text``; a null text counts as empty and gives the end id alone. ``ids`` are
    little-endian unsigned 32-bit integers. ``start`` and ``doc_tokens`` count in the whole document.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    stored_as = id_type(tokenizer_file)
    tokenized = tokenize(docs, tokenizer_file).checkpoint()
    term_weights, total = weigh_terms(tokenized, stored_as)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(TaskContext.get().partitionId() << 40, term_weights)
        doc_ids, documents, held = [], [], 0
        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), batch["ids"].to_pylist()):
                doc_ids.append(doc_id)
                documents.append(np.frombuffer(ids, stored_as))
                held += len(documents[-1])
                if held >= 2 * SHARD_TOKENS:
                    packer.pack(doc_ids, documents)
                    doc_ids, documents, held = [], [], 0
                    if packer.rows:
                        yield packer.take_rows()
        packer.pack(doc_ids, documents)
        packer.close()
        if packer.rows:
            yield packer.take_rows()

    shards = max(1, round(total / SHARD_TOKENS))
    return shard_by_subject(tokenized, stored_as, term_weights, shards).mapInArrow(run, PIECES)
