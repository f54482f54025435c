"""Byte-level BPE: texts to token ids and back, with a given vocabulary of ranks.

A text is split by a pattern; each piece is encoded on its own by merging its lowest
ranked pair, the leftmost of equals, until no pair has a rank.  A segment tree over the
piece's byte positions holds the smallest (rank, position) of each range, so its root
names the next merge, and a merge changes three leaves: its own, the swallowed one, and
that of the live neighbour before it, each in logarithmic time.  Many short pieces are
merged side by side in numpy, long ones alone.

The vocabulary is shipped to the tasks, its size being fixed.  A NULL text is empty and
has no tokens.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casework.llm.arrow import in_batches

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes from which a piece is merged alone, and cells of the trees merged side by side.
LONG = 2048
CELLS = 1 << 17
#: Pieces remembered by a task before it starts afresh.
REMEMBERED = 800_000
NONE = np.iinfo(np.int64).max


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a file of base64 tokens and numbers."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class ByteBPE:
    """Encoder and decoder for one vocabulary; a token's id is its rank."""

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT):
        self.ranks, self.split = ranks, regex.compile(split)
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.size = max(self.tokens) + 2
        self.bytes = np.array([ranks[bytes([value])] for value in range(256)])
        pairs = {ranks[token[:cut]] * self.size + ranks[token[cut:]]: rank for token, rank in ranks.items()
                 for cut in range(1, len(token)) if token[:cut] in ranks and token[cut:] in ranks}
        self.pairs = pairs
        self.keys = np.array(sorted(pairs))
        self.merged = np.array([pairs[key] for key in self.keys.tolist()])
        self.known: dict[str, bytes] = {}

    def __reduce__(self):
        return ByteBPE, (self.ranks, self.split.pattern)

    def leaves(self, left: np.ndarray, right: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
        """Tree entries, rank * width + position, of pairs of tokens; NONE where no merge exists."""
        keys = left * self.size + right
        place = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[place] == keys, self.merged[place] * width + at, NONE)

    def merge_together(self, pieces: list[bytes], width: int) -> list[bytes]:
        """Ids of pieces of at most ``width`` bytes, a power of two, as little-endian 32-bit integers."""
        count, empty = len(pieces), self.size - 1
        raw = np.frombuffer(b"".join(piece.ljust(width, b"\0") for piece in pieces), np.uint8).reshape(count, width)
        lengths = np.fromiter(map(len, pieces), np.int64, count)
        places = np.arange(width + 1)
        tokens = np.full((count, width + 1), empty)
        tokens[:, :width] = np.where(places[:width] < lengths[:, None], self.bytes[raw], empty)
        following, before = np.tile(places + 1, (count, 1)), np.tile(places - 1, (count, 1))
        tree = np.full((count, 2 * width), NONE)
        tree[:, width:] = self.leaves(tokens[:, :-1], tokens[:, 1:], places[:width], width)
        for start in (1 << level for level in reversed(range(width.bit_length() - 1))):
            below = tree[:, 2 * start:4 * start]
            tree[:, start:2 * start] = np.minimum(below[:, ::2], below[:, 1::2])

        def put(rows: np.ndarray, at: np.ndarray, values: np.ndarray | int) -> None:
            node = at + width
            tree[rows, node] = values
            while node[0] > 1:
                node = node >> 1
                tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])

        rows = np.flatnonzero(tree[:, 1] < NONE)
        while len(rows):
            rank, at = np.divmod(tree[rows, 1], width)
            swallowed = following[rows, at]
            after = np.minimum(following[rows, swallowed], width)
            tokens[rows, at], tokens[rows, swallowed] = rank, empty
            following[rows, at], before[rows, after] = after, at
            put(rows, swallowed, NONE)
            put(rows, at, self.leaves(rank, tokens[rows, after], at, width))
            left = before[rows, at]
            inner = np.flatnonzero(left >= 0)
            if len(inner):
                some, left = rows[inner], left[inner]
                put(some, left, self.leaves(tokens[some, left], rank[inner], left, width))
            rows = rows[tree[rows, 1] < NONE]
        live = tokens != empty
        flat, ends = tokens[live].astype("<i4").tobytes(), (4 * np.cumsum(live.sum(1))).tolist()
        return [flat[start:end] for start, end in zip([0, *ends], ends)]

    def merge_alone(self, piece: bytes) -> bytes:
        """Like :meth:`merge_together` for one long piece."""
        width = 1 << (len(piece) - 1).bit_length()
        tokens = [*self.bytes[np.frombuffer(piece, np.uint8)].tolist(), None]
        following, before = list(range(1, len(piece) + 2)), list(range(-1, len(piece)))
        entry = lambda at, right: (self.pairs.get(tokens[at] * self.size + tokens[right], NONE) * width + at
                                   if tokens[right] is not None else NONE * width)
        tree = [NONE * width] * width + [entry(at, at + 1) for at in range(len(piece))]
        tree += [NONE * width] * (2 * width - len(tree))
        for node in reversed(range(1, width)):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

        def put(at: int, value: int) -> None:
            node = at + width
            tree[node] = value
            while node > 1:
                node >>= 1
                value = min(tree[2 * node], tree[2 * node + 1])
                if tree[node] == value:
                    return
                tree[node] = value

        while tree[1] < NONE * width:
            rank, at = divmod(tree[1], width)
            swallowed = following[at]
            after = following[swallowed]
            tokens[at], tokens[swallowed] = rank, None
            following[at], before[after] = after, at
            put(swallowed, NONE * width)
            put(at, entry(at, after))
            if before[at] >= 0:
                put(before[at], entry(before[at], at))
        return np.array([token for token in tokens if token is not None], "<i4").tobytes()

    def encode_pieces(self, pieces: list[str]) -> Iterator[tuple[str, bytes]]:
        """Each piece with its ids; a piece that is a token itself needs no merge."""
        by_width: dict[int, list[tuple[str, bytes]]] = {}
        for piece in pieces:
            raw = piece.encode("utf-8", "surrogatepass")
            if raw in self.ranks:
                yield piece, self.ranks[raw].to_bytes(4, "little")
            elif len(raw) >= LONG:
                yield piece, self.merge_alone(raw)
            else:
                by_width.setdefault(1 << (len(raw) - 1).bit_length(), []).append((piece, raw))
        for width, group in by_width.items():
            step = max(1, CELLS // width)
            for start in range(0, len(group), step):
                names, raws = zip(*group[start:start + step])
                yield from zip(names, self.merge_together(list(raws), width))

    def encode(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """Token ids of each text."""
        split = [self.split.findall(text or "") for text in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = {piece for pieces in split for piece in pieces if piece not in self.known}
        self.known.update(self.encode_pieces(list(new)))
        for pieces in split:
            yield np.frombuffer(b"".join(map(self.known.__getitem__, pieces)), "<i4")

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that token ids stand for."""
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


def runs(texts: list[str | None], characters: int = 1 << 20) -> Iterator[slice]:
    """Slices of ``texts`` of about ``characters`` characters."""
    start = size = 0
    for end, text in enumerate(texts, 1):
        size += len(text or "")
        if size >= characters or end == len(texts):
            yield slice(start, end)
            start, size = end, 0


def encode_documents(docs: DataFrame, bpe: ByteBPE, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: its id, ``ids`` array<int>, and ``decoded``, the bytes those ids decode to."""
    shared = docs.sparkSession.sparkContext.broadcast(bpe)
    kind = docs.schema[id_col].dataType.simpleString()

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            shape = pa.schema([batch.schema.field(0), ("ids", pa.list_(pa.int32())), ("decoded", pa.binary())])
            for part in runs(texts):
                yield from in_batches(((name, ids, shared.value.decode(ids)) for name, ids
                                       in zip(names[part], shared.value.encode(texts[part]))), shape)

    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(encoded, f"id {kind}, ids array<int>, decoded binary").withColumnRenamed("id", id_col))
