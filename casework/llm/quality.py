"""Quality rules for texts: word statistics and compression ratios.

Repetitive text compresses far better than prose of its length, random or encoded
text far worse.  How well prose compresses rises smoothly with its length and depends on
its script.  One curve is fitted to the ratios of all texts, copies counted once; outliers
hardly move it.  A text fails if its ratio lies too far from the curve, measured by how far
ordinary texts lie from it.  While there are few texts, that distance is mostly a wide
initial guess, which weighs less with every text.  Fixed limits hold besides.  The whole
text is judged, and fixed chunks of a longer text too, so a repetitive or random stretch in
an ordinary text counts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casework.session import staged

#: (bytes below, least ratio, largest ratio) of plain size to zstandard size for any text.
#: The least ratios lie above those of base64 text, which are 1.2 at 500 bytes and 1.36 from 4096.
BANDS = ((64, 0.0, 2.0), (128, 0.8, 2.2), (256, 1.0, 2.4), (512, 1.22, 2.7), (1024, 1.32, 3.0), (4096, 1.37, 3.5), (float("inf"), 1.4, 5.0))
#: A text fails beyond this many times the ordinary distance from the curve.
REACH = 7.0
#: Initial guess of the ordinary distance between the logarithms, and how many texts it weighs as much as.
DISTANCE, GUESSED = 0.03, 20
#: Rounds of fitting the curve with less weight on outliers.
ROUNDS = 6
#: Ratios are told apart up to this one, in steps of a hundredth, and lengths in eighths of a power of two.
LARGEST = 10.0
#: Bytes of a chunk; a shorter remainder is judged with the chunk before it.
CHUNK = 16384
#: Share of a text's chunks that may lie outside their limits.
BAD_CHUNKS = 0.25
LEVEL = 3

SPACE = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"


def repeated_words(words: list[bytes]) -> int:
    """Words covered by a three-word window that occurs at least twice in ``words``."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts, covered, end = Counter(windows), 0, 0
    for start, window in enumerate(windows):
        if counts[window] > 1:
            covered += start + 3 - max(start, end)
            end = start + 3
    return covered


def repeated_lines(raw: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in raw.split(b"\n") if line.strip(SPACE)]
    return len(lines) - len(set(lines))


def compression(raw: bytes, characters: int, compressor: zstandard.ZstdCompressor, chunk: int = CHUNK) -> tuple[int, list[int], list[float]]:
    """Bytes a character, and sizes and ratios of the whole text and, if there is more than one, of its chunks."""
    if not raw:
        return 1, [], []
    cuts = [*range(0, max(1, len(raw) - chunk + 1), chunk), len(raw)]
    parts = [raw, *(raw[start:end] for start, end in zip(cuts, cuts[1:]) if len(cuts) > 2)]
    return min(3, round(len(raw) / characters)), [len(part) for part in parts], [len(part) / len(compressor.compress(part)) for part in parts]


def measured(text: str | None, compressor: zstandard.ZstdCompressor) -> tuple:
    """The statistics of one text, in the order of :data:`MEASURED`."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()
    spaces = len(raw) - len(raw.translate(None, SPACE))
    symbols = len(raw) - len(raw.translate(None, SYMBOLS))
    repeats = repeated_words(words)
    failed = len(words) < 50 or 100 * repeats > 50 * len(words)
    return (len(words), len(text or "") - spaces, symbols, repeated_lines(raw), repeats, failed,
            *compression(raw, len(text or ""), compressor))


@dataclass
class Curve:
    """The logarithm of the ratio expected of a text, by the binary logarithm of its size and its bytes a character."""

    weights: list[float]
    reach: float

    def outside(self, size: Column, width: Column, ratio: Column) -> Column:
        """Whether a piece of text is repetitive or random."""
        scaled = (F.log2(size) - 11) / 4
        terms = [F.lit(1.0), scaled, scaled * scaled, (width == 2).cast("double"), (width == 3).cast("double")]
        expected = reduce(Column.__add__, (term * weight for term, weight in zip(terms, self.weights)))
        return (F.abs(F.ln(ratio) - expected) > self.reach) | ~within_bands(size, ratio)


def within_bands(size: Column, ratio: Column) -> Column:
    """Whether a ratio keeps to the fixed limits of its size."""
    fits = F.lit(False)
    for below, low, high in reversed(BANDS):
        fits = F.when(size < below, ratio.between(low, high)).otherwise(fits)
    return fits


def fitted(lengths: np.ndarray, widths: np.ndarray, ratios: np.ndarray, texts: np.ndarray) -> Curve:
    """The curve through ``ratios``, each of which so many ``texts`` have."""
    scaled = (lengths - 11) / 4
    terms = np.stack([np.ones(len(scaled)), scaled, scaled * scaled, widths == 2, widths == 3], 1).astype(float)
    values, trust, distance = np.log(ratios), np.ones(len(ratios)), DISTANCE
    weights = np.zeros(terms.shape[1])
    for _ in range(ROUNDS):
        weighted = terms * (texts * trust)[:, None]
        weights = np.linalg.solve(weighted.T @ terms + 0.01 * np.eye(len(weights)), weighted.T @ values)
        off = np.abs(values - terms @ weights)
        distance = (DISTANCE * GUESSED + (texts * trust * off).sum()) / (GUESSED + (texts * trust).sum())
        trust = np.minimum(1, 2 * distance / np.maximum(off, 1e-9)) ** 2
    return Curve(weights.tolist(), REACH * distance)


def ratio_curve(texts: DataFrame) -> Curve:
    """The curve of all ``texts``, which have text_hash, width, sizes and ratios."""
    pieces = (texts.select("text_hash", "width", "sizes", "ratios").dropDuplicates(["text_hash"])
              .select("width", F.explode(F.arrays_zip("sizes", "ratios")).alias("piece"))
              .filter(within_bands(F.col("piece.sizes"), F.col("piece.ratios"))))
    steps = {"length": F.round(F.log2("piece.sizes") * 8) / 8, "width": F.col("width"), "ratio": F.round(F.least("piece.ratios", F.lit(LARGEST)), 2)}
    # No more rows than there are steps of length, width and ratio, whatever the number of texts.
    counts = pieces.groupBy(*(step.alias(name) for name, step in steps.items())).agg(F.count("*").alias("texts")).toPandas()
    return fitted(*(counts[name].to_numpy(float) for name in (*steps, "texts")))


MEASURED = ("n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
            "base_failed boolean, width int, sizes array<bigint>, ratios array<double>")


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: its id, word statistics, compression figures and verdict.

    Words are separated by ASCII white space.  A text fails at once with fewer than 50
    words or when more than half of its words lie in repeated three-word windows; a
    NULL text is empty and fails.  The other texts are kept when their compression
    ratio is that of ordinary text of their length, and so are those of most chunks.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        compressor = zstandard.ZstdCompressor(level=LEVEL)
        names = [column.split()[0] for column in MEASURED.split(", ")]
        for batch in batches:
            result = pd.DataFrame([measured(text, compressor) for text in batch["text"]], columns=names)
            result.insert(0, "id", batch["id"].to_numpy())
            result.insert(1, "text_hash", batch["text_hash"].to_numpy())
            yield result

    texts = staged(docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text"))
                   .mapInPandas(measure, f"id {kind}, text_hash bigint, {MEASURED}"), "quality")
    curve = ratio_curve(texts)
    outside = F.transform(F.arrays_zip("sizes", "ratios"), lambda piece: curve.outside(piece["sizes"], F.col("width"), piece["ratios"]).cast("int"))
    chunks = F.when(F.size("outside") > 1, F.slice("outside", 2, F.size("outside") - 1)).otherwise(F.col("outside"))
    bad = F.aggregate(chunks, F.lit(0), lambda total, one: total + one) / F.greatest(F.size(chunks), F.lit(1))
    return (texts.withColumn("outside", outside).withColumn("bad_chunks", bad)
            .select(F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    (~F.col("base_failed") & (F.get("outside", F.lit(0)) == 0) & (F.col("bad_chunks") <= BAD_CHUNKS)).alias("kept"),
                    F.coalesce(F.get("ratios", F.lit(0)), F.lit(1.0)).alias("compression_ratio"), "bad_chunks"))
