"""Packing documents into training sequences along a space-filling curve.

A document's token counts, hashed to a fixed number of places, are projected to a few
dimensions; the point's place on a Hilbert curve is its sort key, so documents with
similar words lie next to each other and share sequences.  Spark range-partitions by the
key, ties by id, and each partition fills its sequences in that order.

Documents are cut where a sequence is full, so only a partition's last sequence can fall
short.  What is left there is cut into sequences whose lengths are powers of two, which
need no padding.  Ids depend on the partition alone, so a repeated task gives the same.

NULL and empty texts are one end token long.  Equal documents and repeated rows are
packed one after the other.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from tokenizers import Tokenizer

from casework.llm.arrow import in_batches
from casework.session import staged

SEQUENCE = 4096
HASHED = 1024
DIMENSIONS = 4
BITS = 12
#: Bytes of token ids that one task packs, about.
TASK_BYTES = 1 << 26
#: Words remembered by a task before it starts afresh.
REMEMBERED = 800_000


def hilbert_key(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place on the Hilbert curve of points with integer coordinates of ``bits`` bits, one point a row."""
    x = points.T.astype(np.int64).copy()
    for bit in (1 << level for level in reversed(range(1, bits))):
        for axis in range(len(x)):
            high = x[axis] & bit > 0
            swap = np.where(high, 0, (x[0] ^ x[axis]) & (bit - 1))
            x[0] ^= np.where(high, bit - 1, swap)
            x[axis] ^= swap
    for axis in range(1, len(x)):
        x[axis] ^= x[axis - 1]
    flip = np.zeros_like(x[0])
    for bit in (1 << level for level in reversed(range(1, bits))):
        flip ^= np.where(x[-1] & bit > 0, bit - 1, 0)
    x ^= flip
    key = np.zeros_like(x[0])
    for level in reversed(range(bits)):
        for axis in range(len(x)):
            key = key << 1 | x[axis] >> level & 1
    return key


def curve_key(vectors: np.ndarray, seed: int = 11) -> np.ndarray:
    """Curve places of hashed count vectors: damped, scaled to length 1 and projected at random."""
    damped = np.sqrt(vectors)
    damped /= np.maximum(1e-9, np.linalg.norm(damped, axis=1, keepdims=True))
    points = damped @ np.random.default_rng(seed).normal(size=(vectors.shape[1], DIMENSIONS))
    return hilbert_key(((1 << BITS) / (1 + np.exp(-1.702 * points))).astype(np.int64).clip(0, (1 << BITS) - 1))


class WordTokenizer:
    """Token ids by a ``tokenizers`` file whose tokens never cross white space, encoding each new word once.

    Words of plain Latin letters skip the library's normaliser, which leaves them as lower-casing does.
    """

    PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
    PLAIN = re.compile("[!-~¡-¬®-įı-ž]+")

    def __init__(self, definition: str):
        self.definition = definition
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
        hidden = [b for b in range(256) if b not in shown]
        self.letters = dict(zip(shown + hidden, map(chr, shown + [256 + n for n in range(len(hidden))])))
        self.width = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.words: dict[bytes, bytes] = {}
        self.parts: dict[str, list[int]] = {}

    def __reduce__(self):
        return WordTokenizer, (self.definition,)

    def part_ids(self, part: str) -> list[int]:
        if part not in self.parts:
            model_text = "".join(map(self.letters.__getitem__, part.encode()))
            self.parts[part] = [token.id for token in self.tokenizer.model.tokenize(model_text)]
        return self.parts[part]

    def word_ids(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "surrogatepass")
        if self.PLAIN.fullmatch(text):
            ids = [id for part in self.PARTS.findall(text.lower()) for id in self.part_ids(part)]
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, self.width).tobytes()

    def encode(self, text: str | None) -> bytes:
        """The ids of a text as little-endian integers of ``width``."""
        words = (text or "").encode("utf-8", "surrogatepass").split()
        if len(self.words) > REMEMBERED:
            self.words.clear()
            self.parts.clear()
        for word in words:
            if word not in self.words:
                self.words[word] = self.word_ids(word)
        return b"".join(map(self.words.__getitem__, words))


def tokenized(docs: DataFrame, tokenizer: WordTokenizer, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """(id, ids, curve, size) of each document; the ids end with ``end_id`` and take ``size`` bytes."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    kind = docs.schema[id_col].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = shared.value
        end = np.array([end_id], words.width).tobytes()
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                ids = [words.encode(text) + end for text in part.column(1).to_pylist()]
                counts = np.stack([np.bincount(np.frombuffer(x, words.width) % HASHED, minlength=HASHED) for x in ids])
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary()), pa.array(curve_key(counts)),
                                                  pa.array(map(len, ids), pa.int64())], ["id", "ids", "curve", "size"])

    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(encode, f"id {kind}, ids binary, curve bigint, size bigint"))


def cut_into_sequences(documents: Iterator[tuple], width: np.dtype, partition: int) -> Iterator[tuple]:
    """Pieces (id, start, length, ids, doc_tokens, sequence_id, offset) of (id, ids), in order."""
    sequence, room, last = partition << 32, SEQUENCE, []
    for name, raw in documents:
        ids = np.frombuffer(raw, width).astype("<u4")
        start = 0
        while start < len(ids):
            piece = ids[start:start + room]
            last.append((name, start, piece, len(ids)))
            start, room = start + len(piece), room - len(piece)
            if not room:
                yield from laid_out(last, sequence)
                sequence, room, last = sequence + 1, SEQUENCE, []
    filled = SEQUENCE - room
    for size in (1 << bit for bit in reversed(range(filled.bit_length())) if filled >> bit & 1):
        taken, rest, left = [], [], size
        for name, start, piece, total in last:
            if left:
                taken.append((name, start, piece[:left], total))
            if len(piece) > left:
                rest.append((name, start + left, piece[left:], total))
            left = max(0, left - len(piece))
        yield from laid_out(taken, sequence)
        sequence, last = sequence + 1, rest


def laid_out(pieces: list[tuple], sequence: int) -> Iterator[tuple]:
    """The pieces of one sequence with their offsets."""
    offset = 0
    for name, start, piece, total in pieces:
        yield name, start, len(piece), piece.tobytes(), total, sequence, offset
        offset += len(piece)


def task_count(tokens: DataFrame) -> int:
    """How many tasks pack ``tokens``: the session's shuffle partitions, or more where these would grow too large."""
    total = tokens.agg(F.sum("size")).first()[0] or 0
    return max(int(tokens.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // TASK_BYTES))


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of documents in sequences: (id, start, length, ids, doc_tokens, sequence_id, offset).

    ``ids`` are little-endian unsigned 32-bit integers; each document ends with ``end_id``.
    """
    with open(tokenizer_path, encoding="utf-8") as definition:
        tokenizer = WordTokenizer(definition.read())
    width = tokenizer.width
    tokens = staged(tokenized(docs, tokenizer, end_id, id_col, text_col), "tokens")
    kind = docs.schema[id_col].dataType

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = (row for batch in batches for row in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
        shape = pa.schema([("id", to_arrow_type(kind)), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                           ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])
        return in_batches(cut_into_sequences(documents, width, TaskContext.get().partitionId()), shape)

    return (tokens.repartitionByRange(task_count(tokens), "curve", "id").sortWithinPartitions("curve", "id").select("id", "ids")
            .mapInArrow(pack, f"id {kind.simpleString()}, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint")
            .withColumnRenamed("id", id_col))
