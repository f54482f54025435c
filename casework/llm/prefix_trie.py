"""The prefix trie of a set of conversations, with totals over every subtree.

Training on conversations repeats the turns they have in common.  Each distinct sequence of
first turns is a node of a trie; a node's members are the conversations that begin with it,
down from the root, with which all begin.  What the members of a node share need only be
computed once, so the trie tells how much a prefix cache would save, and where.

A sequence of turns is known by the sum of a 128-bit hash of each turn and its place.  Sums
can be taken in slices, so a conversation of any length is spread over many tasks.

Totals over subtrees come from a centroid decomposition of the forest that the parent edges
form.  A component's centroid is its lowest node that still has half of the component's
weight below it.  The total of what hangs below the centroid is added to every node on the
path from there to the component's top; then the centroid is taken out, which splits the
component into parts of at most half its weight, and these are treated alike.  The path is
found without walking it: it is the course of any member conversation.  Weight is the number
of turns that members have from a node on, which is known beforehand.  Components of up to
``SMALL`` nodes are finished inside a task, in the same way.

Turns are ordered by their number, NULL first, then by role and a hash of the text.  NULL
roles and texts are empty.  Rows without a conversation take no part, repeated rows are turns
of their own, and without conversations there are no nodes, not even a root.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casework.llm.skew import with_group_facts
from casework.session import staged

#: Nodes of a component that one task finishes.
SMALL = 4096


def placed(turns: DataFrame, *order: str) -> DataFrame:
    """``turns`` with their ``place`` in the conversation, from 1, and its ``length``, in slices that keep the order."""
    slices = staged(turns.repartitionByRange("conv_id", *order).sortWithinPartitions("conv_id", *order)
                    .withColumn("slice", F.spark_partition_id()).withColumn("row", F.monotonically_increasing_id()), "turns")
    whole = Window.partitionBy("conv_id")
    before = F.sum("n").over(whole.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1))
    starts = (slices.groupBy("conv_id", "slice").agg(F.count("*").alias("n"), F.min("row").alias("first"))
              .select("conv_id", "slice", (F.coalesce(before, F.lit(0)) - F.col("first") + 1).alias("shift"), F.sum("n").over(whole).alias("length")))
    return slices.join(starts, ["conv_id", "slice"]).withColumn("place", F.col("row") + F.col("shift")).drop("shift")


def node_id(depth: Column, *sums: Column) -> Column:
    """The name of the node that a sequence of turns leads to."""
    return F.md5(F.concat_ws(" ", depth, *sums))


def prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """(conv_id, depth, length, node, above, bytes): every node that each conversation passes, the root included."""
    text = F.coalesce("text", F.lit(""))
    role = F.coalesce("role", F.lit(""))
    hashed = turns.filter("conv_id is not null").select(
        "conv_id", "turn", role.alias("role"), F.xxhash64(role, text).alias("text"), F.xxhash64(F.lit(1), text, role).alias("again"),
        F.octet_length(text).cast("bigint").alias("bytes"))
    both = {"a": F.xxhash64("place", "text", "again"), "b": F.xxhash64("again", "place", "text")}
    coded = staged(placed(hashed, "turn", "role", "text", "again").select(
        "conv_id", "slice", "row", "place", "length", "bytes", *(code.cast("decimal(38,0)").alias(name) for name, code in both.items())), "coded")
    earlier = Window.partitionBy("conv_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = (coded.groupBy("conv_id", "slice").agg(*(F.sum(name).alias(name) for name in both))
              .select("conv_id", "slice", *(F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(f"{name}_before") for name in both)))
    so_far = Window.partitionBy("conv_id", "slice").orderBy("row").rowsBetween(Window.unboundedPreceding, 0)
    summed = coded.select("*", *(F.sum(name).over(so_far).alias(f"{name}_here") for name in both)).join(slices, ["conv_id", "slice"])
    here = [(F.col(f"{name}_here") + F.col(f"{name}_before")).cast("decimal(38,0)") for name in both]
    above = [(total - F.col(name)).cast("decimal(38,0)") for name, total in zip(both, here)]
    steps = summed.select("conv_id", F.col("place").alias("depth"), "length", node_id(F.col("place"), *here).alias("node"),
                          node_id(F.col("place") - 1, *above).alias("above"), "bytes")
    none = F.lit(0).cast("bigint")
    lengths = coded.filter("place = 1").select("conv_id", "length")
    starts = (conversations.filter("conv_id is not null").select("conv_id").distinct().join(lengths, "conv_id", "full")
              .select("conv_id", none.alias("depth"), F.coalesce("length", none).alias("length"), node_id(none, none, none).alias("node"),
                      F.lit(None).cast("string").alias("above"), none.alias("bytes")))
    return staged(steps.unionByName(starts), "prefixes")


def split(parts: DataFrame, steps: DataFrame, large: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The parts left when each of the ``large`` components loses its centroid, and the centroids with their totals."""
    centroids = staged(
        parts.join(large, "part").filter("2 * weight >= whole").groupBy("part")
        .agg(F.min_by(F.struct("node", "conv_id", "depth", "weight"), "weight").alias("c"))
        .select("part", F.col("c.node").alias("centroid"), F.col("c.conv_id").alias("guide"), F.col("c.depth").alias("level"), F.col("c.weight").alias("cut")), "centroids")
    beyond = (steps.join(centroids, F.col("above") == F.col("centroid"))
              .select("part", "conv_id", F.col("node").alias("branch")))
    course = (steps.join(centroids, (F.col("conv_id") == F.col("guide")) & (F.col("depth") <= F.col("level")))
              .select("part", "node", F.lit(True).alias("on_path")))
    labelled = staged(
        parts.join(centroids, "part").join(beyond, ["part", "conv_id"], "left").join(course, ["part", "node"], "left")
        .withColumn("branch", F.when(F.col("depth") > F.col("level"), F.col("branch"))), "labelled")
    below = (labelled.filter("branch is not null or node = centroid").groupBy("part")
             .agg(F.sum("leaf").alias("more_leaves"), F.sum("saved").alias("more_saved")))
    added = labelled.join(below, "part")
    path = F.col("on_path").isNotNull()
    added = (added.withColumn("leaves", F.col("leaves") + F.when(path, F.col("more_leaves")).otherwise(0))
             .withColumn("saving", F.col("saving") + F.when(path, F.col("more_saved")).otherwise(0))
             .withColumn("weight", F.col("weight") - F.when(path, F.col("cut")).otherwise(0))
             .withColumn("part", F.coalesce("branch", "part")))
    done = F.col("node") == F.col("centroid")
    return added.filter(~done).select(parts.columns), added.filter(done).select("node", "leaves", "saving")


def subtree_sums(above: list[int], values: list[tuple[int, int]]) -> list[list[int]]:
    """Sums of both values over the subtree of each node of a forest; ``above`` has each node's parent, or -1."""
    children, sums = defaultdict(set), [[0, 0] for _ in above]
    for node, parent in enumerate(above):
        children[parent].add(node)
    tops = list(children.pop(-1, ()))
    while tops:
        top = tops.pop()
        order = [top]
        for node in order:
            order.extend(children[node])
        sizes = dict.fromkeys(order, 1)
        for node in reversed(order[1:]):
            sizes[above[node]] += sizes[node]
        centroid = min((node for node in order if 2 * sizes[node] >= len(order)), key=sizes.get)
        below = [centroid]
        for node in below:
            below.extend(children[node])
        total = [sum(values[node][at] for node in below) for at in (0, 1)]
        node = centroid
        while True:
            sums[node][0] += total[0]
            sums[node][1] += total[1]
            if node == top:
                break
            node = above[node]
        tops.extend(children.pop(centroid, ()))
        if centroid != top:
            children[above[centroid]].discard(centroid)
            tops.append(top)
    return sums


def subtree_totals(nodes: DataFrame, steps: DataFrame) -> DataFrame:
    """(node, n_leaves, saved_tokens): sums of ``leaf`` and ``saved`` over each node's subtree."""
    zero = F.lit(0).cast("bigint")
    parts = nodes.select("node", "above", "conv_id", "depth", "weight", "leaf", "saved", F.lit("").alias("part"), zero.alias("leaves"), zero.alias("saving"))
    finished = []
    while True:
        sizes = parts.groupBy("part").agg(F.count("*").alias("n"), F.max("weight").alias("whole"))
        large = staged(sizes.filter(F.col("n") > SMALL).select("part", "whole"), "large")
        if not large.take(1):
            break
        rest, centroids = split(parts.join(large, "part", "left_semi"), steps, large)
        finished.append(centroids)
        parts = staged(parts.join(large, "part", "left_anti").select(parts.columns).unionByName(rest), "parts")

    def finish(table: pa.Table) -> pa.Table:
        names = table["node"].to_pylist()
        places = {name: at for at, name in enumerate(names)}
        above = [places.get(name, -1) for name in table["above"].to_pylist()]
        sums = subtree_sums(above, list(zip(table["leaf"].to_pylist(), table["saved"].to_pylist())))
        known = zip(sums, table["leaves"].to_pylist(), table["saving"].to_pylist())
        leaves, saving = zip(*((total[0] + a, total[1] + b) for total, a, b in known))
        return pa.table({"node": names, "leaves": pa.array(leaves, pa.int64()), "saving": pa.array(saving, pa.int64())})

    bundles = F.lit(-(-max(parts.count(), 1) // SMALL))  # whole components, about SMALL nodes to a bundle
    totals = (parts.select("node", "above", "leaf", "saved", "leaves", "saving", F.pmod(F.xxhash64("part"), bundles).alias("bundle"))
              .groupBy("bundle").applyInArrow(finish, "node string, leaves bigint, saving bigint"))
    for centroids in finished:
        totals = totals.unionByName(centroids)
    return totals.select("node", F.col("leaves").alias("n_leaves"), F.col("saving").alias("saved_tokens"))


def listed_ends(steps: DataFrame) -> DataFrame:
    """(node, ends_sha256): SHA-256 of the ids of the conversations that end in a node, ascending, joined by commas.

    Ids are sorted and joined piece by piece in many tasks; only the pieces of text of a node meet in one.
    """
    def join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held: dict[str, list[int]] = {}
            for node, name in zip(batch["node"].to_pylist(), batch["conv_id"].to_pylist()):
                held.setdefault(node, []).append(name)
            yield pa.RecordBatch.from_pydict({"node": list(held), "first": [names[0] for names in held.values()],
                                              "ids": [",".join(map(str, names)) for names in held.values()]})

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, running = None, hashlib.sha256()
        for batch in batches:
            done = []
            for node, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist()):
                if node != last:
                    if last is not None:
                        done.append((last, running.hexdigest()))
                    last, running = node, hashlib.sha256(ids.encode())
                else:
                    running.update(b"," + ids.encode())
            yield pa.RecordBatch.from_pydict({"node": [x for x, _ in done], "ends_sha256": [x for _, x in done]},
                                             pa.schema([("node", pa.string()), ("ends_sha256", pa.string())]))
        if last is not None:
            yield pa.RecordBatch.from_pydict({"node": [last], "ends_sha256": [running.hexdigest()]})

    ends = steps.filter("depth = length").select("node", "conv_id").repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
    pieces = ends.mapInArrow(join_ids, "node string, first bigint, ids string")
    return pieces.repartition("node").sortWithinPartitions("node", "first").mapInArrow(digest, "node string, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie of ``turns`` (conv_id, turn, role, text).

    ``conv_id`` is the smallest member, ``depth`` the number of turns, ``parent_conv_id`` the
    parent's smallest member, ``n_convs`` and ``n_children`` count members and children,
    ``n_leaves`` the childless nodes of the subtree.  ``saved_tokens`` adds up, over the subtree,
    the bytes of each node's last text for all members but one.  ``ends_sha256`` is the digest of
    the members that have no further turn.  ``conversations`` may name more conversations
    (conv_id), which count even without turns.
    """
    steps = prefixes(turns, turns if conversations is None else conversations)
    nodes = staged(
        steps.groupBy("node").agg(
            F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("above").alias("above"), F.count("*").alias("n_convs"),
            F.sum(F.col("length") - F.col("depth") + 1).alias("weight"), F.count_if(F.col("depth") == F.col("length")).alias("ends"), F.max("bytes").alias("bytes"))
        .withColumn("leaf", (F.col("ends") == F.col("n_convs")).cast("bigint"))
        .withColumn("saved", (F.col("n_convs") - 1) * F.col("bytes")), "nodes")
    families = nodes.filter("above is not null").groupBy("above").agg(F.count("*").alias("n_children"))
    parents = staged(nodes.join(families.withColumnRenamed("above", "node"), "node")
                     .select(F.col("node").alias("above"), F.col("conv_id").alias("parent_conv_id"), "n_children"), "parents")
    related = with_group_facts(nodes.select("node", "above", "conv_id", "depth", "n_convs"), parents, "above", "n_children").drop("n_children")
    return (related.join(parents.select(F.col("above").alias("node"), "n_children"), "node", "left")
            .join(subtree_totals(nodes, steps), "node").join(listed_ends(steps), "node", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).cast("bigint").alias("n_children"),
                    "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
