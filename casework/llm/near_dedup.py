"""Near-duplicate documents: MinHash signatures, a multi-index Hamming join, exact confirmation.

A document is the set of its distinct shingles of ``words`` words, five unless told otherwise.  Its signature has
``CHUNKS * VALUES`` MinHash values of 14 bits; two documents differ in each value with
the probability of their Jaccard distance.  If two signatures differ in at most
``DISTANCE`` values, then by the pigeonhole principle some chunk differs in at most one.
So every chunk is indexed once for each value that may be wrong, with that value left
out, and all pairs within the distance meet under some key.  At a similarity of 0.8,
fewer than 3 in 100,000 pairs lie beyond that distance.

Documents with equal sets are one class and only its representative is compared.  A
large group of near copies would give a number of pairs that grows with its square, so
classes under one key are first compared with one of them, a different one for each
chunk, and joined into components; only classes that share a key and still lie in different
components are compared after that, and of these only pairs that share a rare shingle.  A parity sketch first rules out pairs
that cannot be similar: every shingle flips one of ``PARITY`` bits, so two sketches
never differ in more bits than the sets differ in shingles.  Every comparison uses the
full sets.

Words are separated by ASCII white space and compared with A-Z lower-cased.  A text with
fewer words than a shingle is one shingle.  A NULL text or one without words is linked with
nothing.  Rows with a NULL id follow their class.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from casework.llm.arrow import in_batches
from casework.operators.components import connected_components
from casework.llm.skew import with_group_facts
from casework.session import staged

#: Words of a shingle.
WORDS = 5
#: Linked documents share at least this many percent of their shingles.
SIMILARITY = 80
CHUNKS, VALUES = 10, 4
DISTANCE = 2 * CHUNKS - 1
PARITY = 1024
#: Columns of a signature and of a parity sketch.
VALUES_AT = [f"s{chunk}" for chunk in range(CHUNKS)]
PARITY_AT = [f"p{part}" for part in range(PARITY // 64)]
SKETCH = VALUES_AT + PARITY_AT

FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)
MULTIPLIERS = np.random.default_rng(5).integers(1, 1 << 63, CHUNKS * VALUES, np.uint64) * np.uint64(2) + np.uint64(1)
SPACE = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))
#: The bits of each value in its chunk.
LANE = [0xFFFF << 16 * value for value in range(VALUES)]


def signed(value: int) -> int:
    """The 64-bit pattern ``value`` as Spark's signed number."""
    return value - (1 << 64) if value >> 63 else value


def mixed(values: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit numbers."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


class Shingler:
    """Hashes shingles of whole texts in numpy; keeps the powers that texts so far have needed."""

    def __init__(self):
        self.powers = self.inverses = np.ones(1, np.uint64)

    def hashes(self, text: str | None, words: int = WORDS) -> np.ndarray:
        """Sorted distinct hashes of the text's shingles."""
        codes = np.frombuffer((text or "").encode("utf-8", "surrogatepass").lower(), np.uint8)
        if len(codes) >= len(self.powers):
            size = 2 * len(codes) + 1
            self.powers, self.inverses = (np.cumprod(np.r_[1, np.full(size, x, np.uint64)].astype(np.uint64)) for x in (FACTOR, INVERSE))
        edges = np.flatnonzero(np.diff(np.r_[True, SPACE[codes], True].astype(np.int8)))
        starts, ends = edges[::2], edges[1::2]
        sums = np.r_[np.uint64(0), np.cumsum((codes + np.uint64(1)) * self.powers[:len(codes)])]
        hashed = mixed((sums[ends] - sums[starts]) * self.inverses[starts])
        if not len(hashed):
            return hashed
        width = min(words, len(hashed))
        count = len(hashed) - width + 1
        return np.unique(mixed(reduce(np.add, (hashed[at:at + count] * np.uint64(pow(FACTOR, at + 1, 1 << 64)) for at in range(width))) + np.uint64(width)))


def signature(hashes: np.ndarray) -> np.ndarray:
    """MinHash values of a set, four 14-bit values to each of ``CHUNKS`` numbers, 16 bits apart."""
    lowest = np.full(CHUNKS * VALUES, np.iinfo(np.uint64).max)
    for start in range(0, len(hashes), 4096):
        lowest = np.minimum(lowest, (hashes[start:start + 4096, None] * MULTIPLIERS).min(0))
    return (mixed(lowest) >> np.uint64(50)).astype("<u2").view("<i8")


def parity(hashes: np.ndarray) -> np.ndarray:
    """Which of ``PARITY`` places an odd number of a set's shingles fall on, 64 places to a number."""
    odd = np.bincount((hashes % np.uint64(PARITY)).astype(np.int64), minlength=PARITY) & 1
    return np.packbits(odd.astype(np.uint8)).view("<i8")


def sketched(docs: DataFrame, id_col: str, text_col: str, words: int) -> DataFrame:
    """(id, text_hash, set_id, n_shingles) and the sketch columns of each document; no set_id without shingles."""
    kind = docs.schema[id_col].dataType
    shape = pa.schema([("id", to_arrow_type(kind)), ("text_hash", pa.int64()), ("set_id", pa.string()), ("n_shingles", pa.int64()),
                       *((name, pa.int64()) for name in SKETCH)])

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler()

        def row(name: object, text_hash: int, text: str | None) -> tuple:
            hashes = shingler.hashes(text, words)
            if not len(hashes):
                return name, text_hash, None, 0, *[None] * len(SKETCH)
            return name, text_hash, hashlib.blake2b(hashes, digest_size=16).hexdigest(), len(hashes), *signature(hashes).tolist(), *parity(hashes).tolist()

        return in_batches((row(*values) for batch in batches for values in zip(*(c.to_pylist() for c in batch.columns))), shape)

    sketch_columns = ", ".join(f"{name} bigint" for name in SKETCH)
    return (docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col), F.col(text_col))
            .mapInArrow(sketch, f"id {kind.simpleString()}, text_hash bigint, set_id string, n_shingles bigint, {sketch_columns}"))


def index_keys(classes: DataFrame) -> DataFrame:
    """(key, chunk, node) for each chunk and each of its values left out."""
    keys = [F.struct(F.xxhash64(F.lit(chunk * VALUES + value), F.col(f"s{chunk}").bitwiseAND(F.lit(signed(~LANE[value] % (1 << 64))))).alias("key"),
                     F.lit(chunk).alias("chunk")) for chunk in range(CHUNKS) for value in range(VALUES)]
    return classes.select("node", F.explode(F.array(*keys)).alias("k")).select("k.*", "node")


def differing_values(left: str, right: str) -> list[Column]:
    """In how many values two signatures differ, for each chunk."""
    counts = []
    for name in VALUES_AT:
        carried = F.col(f"{left}.{name}").bitwiseXOR(F.col(f"{right}.{name}")) + F.lit(0x3FFF3FFF3FFF3FFF)
        counts.append(F.bit_count(carried.bitwiseAND(F.lit(0x4000400040004000))))  # a carry for each value that differs
    return counts


def may_be_linked(left: str, right: str) -> Column:
    """Whether two classes' signatures lie within the distance and their parity sketches allow enough similarity."""
    odd = [F.bit_count(F.col(f"{left}.{name}").bitwiseXOR(F.col(f"{right}.{name}"))) for name in PARITY_AT]
    total = lambda parts: reduce(lambda sum_so_far, part: sum_so_far + part, parts)
    sizes = F.col(f"{left}.n_shingles") + F.col(f"{right}.n_shingles")
    return (total(odd) * (100 + SIMILARITY) <= (100 - SIMILARITY) * sizes) & (total(differing_values(left, right)) <= DISTANCE)


def confirmed(pairs: DataFrame, texts: DataFrame, words: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, last, first = Shingler(), None, np.zeros(0, np.uint64)
        for batch in batches:
            keep = []
            for a, text, other in zip(batch.column("a").to_pylist(), batch.column("text").to_pylist(), batch.column("other").to_pylist()):
                if a != last:
                    last, first = a, shingler.hashes(text, words)
                second = shingler.hashes(other, words)
                both = np.sort(np.concatenate([first, second]), kind="stable")
                common = int((both[1:] == both[:-1]).sum())
                keep.append(100 * common >= SIMILARITY * (len(both) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return (pairs.join(texts.select(F.col("node").alias("b"), F.col("text").alias("other")), "b")
            .join(texts.withColumnRenamed("node", "a"), "a").select("a", "b", "text", "other")
            .mapInArrow(compare, "a bigint, b bigint"))


def near(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """The distinct pairs that may be linked."""
    return (pairs.distinct().join(classes.alias("x"), F.col("a") == F.col("x.node")).join(classes.alias("y"), F.col("b") == F.col("y.node"))
            .filter(may_be_linked("x", "y")).select("a", "b"))


def sharing_rare_shingles(texts: DataFrame, classes: DataFrame, words: int) -> DataFrame:
    """Pairs (a, b) of ``texts`` (node, component, text) of different components that may be linked.

    Two similar sets always share one of the rarest shingles of each: of a set of n, the rarest
    n * (100 - SIMILARITY) / 100 and one more.  Texts that only have a frequent passage in common never meet.
    """
    def shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler()
        for batch in batches:
            for node, component, text in zip(*(batch.column(name).to_pylist() for name in ("node", "component", "text"))):
                hashes = shingler.hashes(text, words).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(hashes), value)) for value in (node, component, len(hashes))] + [pa.array(hashes)],
                                                 names=["node", "component", "size", "shingle"])

    shingles = staged(texts.mapInArrow(shingled, "node bigint, component bigint, size bigint, shingle bigint"), "shingles")
    # Of the components that share a shingle, the commonest one's members are not compared with each other.
    uses = shingles.groupBy("shingle").agg(F.count("*").alias("uses"), F.mode("component").alias("main"), F.min("component").alias("low"), F.max("component").alias("high"))
    rarest = Window.partitionBy("node").orderBy("uses", "shingle")
    rare = staged(shingles.join(uses, "shingle").withColumn("place", F.row_number().over(rarest))
                  .filter((100 * (F.col("place") - 1) <= (100 - SIMILARITY) * F.col("size")) & (F.col("low") != F.col("high")))
                  .select("node", "component", "shingle", "main").join(classes.select("node", "n_shingles", *SKETCH), "node"), "rare")
    return (rare.filter("component <> main").alias("x").join(rare.alias("y"), (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.component") != F.col("y.component"))
                                                             & ((F.col("y.component") == F.col("y.main")) | (F.col("x.node") < F.col("y.node"))) & may_be_linked("x", "y"))
            .select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct())


def linked_classes(docs: DataFrame, classes: DataFrame, id_col: str, text_col: str, words: int) -> DataFrame:
    """(node, component) of the classes that are linked with another."""
    keys = index_keys(classes)
    hubs = staged(keys.groupBy("key").agg(F.min_by("node", F.xxhash64("node", "chunk")).alias("hub"), F.count("*").alias("n"))
                  .filter("n > 1").select("key", "hub"), "hubs")
    shared = staged(keys.join(hubs, "key").select("key", "node", "hub"), "shared")
    sought = shared.select("node").distinct().join(classes, "node").select("node", "id", "text_hash")
    texts = staged(docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text"))
                   .alias("d").join(sought.alias("s"), F.col("d.id").eqNullSafe(F.col("s.id")) & (F.col("d.text_hash") == F.col("s.text_hash")))
                   .select("node", "text").dropDuplicates(["node"]), "texts")
    stars = shared.filter("node <> hub").select(F.col("hub").alias("a"), F.col("node").alias("b"))
    links = staged(confirmed(near(stars, classes), texts, words), "links")
    found = connected_components(links)

    placed = shared.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    unsettled = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low <> high").select("key")
    unsettled_nodes = staged(placed.join(unsettled, "key").select("node", "component").distinct(), "unsettled")
    across = sharing_rare_shingles(texts.join(unsettled_nodes, "node"), classes, words)
    more = staged(confirmed(across, texts, words), "links")
    return connected_components(links.union(more)) if more.take(1) else found


def with_groups(docs: DataFrame, id_col: str, text_col: str, words: int) -> DataFrame:
    """(id, text_hash, n_shingles, component_id) of each row."""
    sketches = staged(sketched(docs, id_col, text_col, words), "sketches")
    same = [F.max(name).alias(name) for name in ("n_shingles", *SKETCH)]
    classes = staged(
        sketches.filter("set_id is not null").groupBy("set_id")
        .agg(F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "text_hash")).alias("first"), F.count("*").alias("copies"), *same)
        .select("set_id", "copies", F.xxhash64("set_id").alias("node"), "first.id", "first.text_hash", "n_shingles", *SKETCH), "classes")
    found = linked_classes(docs, classes, id_col, text_col, words)
    members = classes.select("set_id", "copies", "id", "node").join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = members.groupBy("component").agg(F.min("id").alias("component_id"))
    groups = staged(members.join(smallest, "component").select("set_id", "copies", "component_id"), "groups")
    component = F.when(F.col("set_id").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return (with_group_facts(sketches.select("id", "text_hash", "set_id", "n_shingles"), groups, "set_id", "copies")
            .select("id", "text_hash", "n_shingles", component.alias("component_id")))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = WORDS) -> DataFrame:
    """One row per input row: (id, n_shingles, component_id, kept).

    ``component_id`` is the smallest id among the documents reachable over links; the
    document with that id is kept.
    """
    return with_groups(docs, id_col, text_col, words).select(
        F.col("id").alias(id_col), "n_shingles", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = WORDS) -> DataFrame:
    """``docs`` with one document of each near-duplicate group; rows with a NULL id stay."""
    dropped = with_groups(docs, id_col, text_col, words).filter("id <> component_id").select("id", "text_hash")
    rows = docs.select(F.struct("*").alias("doc"))
    same = (F.col(f"doc.`{id_col}`") == F.col("id")) & (F.xxhash64(F.col(f"doc.`{text_col}`")) == F.col("text_hash"))
    return rows.join(dropped, same, "left_anti").select(*(F.col(f"doc.`{name}`") for name in docs.columns))
