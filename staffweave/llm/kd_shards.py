"""Shards of equal size that keep similar documents together: a k-d tree over their metadata.

A node of the tree is a set of documents that still has to fill ``k`` shards.  It is cut along
its widest metadata dimension at the weighted quantile that leaves ``k // 2`` shards' worth of
bytes on one side, until every leaf is one shard.

All nodes of a level are cut together.  A cut is searched by histograms of fixed size (one map-
side combined aggregation each), so what reaches Spark's driver depends on the number of shards
and never on the number of documents.  Below each dimension's value lies a hash of the row, so a
value that a third of all rows share can be cut anywhere.

Null metadata sorts first, NaN counts as the least number, a null text has no bytes, repeated rows are separate rows, and an
empty table gives an empty result.  Columns of the input other than the named ones are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staffweave import session
from staffweave.llm.staging import stage
from staffweave.operators.ordering import global_rank

ROW_OVERHEAD = 16
BINS = 1024
#: A cut may miss its quantile by this share of one shard.
TOLERANCE = 0.0005


@dataclass
class Node:
    """A set of documents that fills ``shards`` shards, the first of which is ``first``."""

    first: int
    shards: int
    dimension: str = ""
    low: int = 0
    high: int = 0
    before: int = 0
    total: int = 0
    cut: int | None = None
    left: Node | None = None
    right: Node | None = None


def _with_coordinates(docs: DataFrame, dimensions: tuple[str, ...], key: str) -> DataFrame:
    """Add a coordinate ``_d0``, ``_d1``, ... for each dimension: 31 bits for its value, 31 for the row.

    Numbers are scaled to the range that they span, other values are first replaced by their rank
    among the distinct ones.
    """
    kinds = {field.name: field.dataType for field in docs.schema}
    values = {}
    for i, name in enumerate(dimensions):
        values[f"_v{i}"] = F.col(name).cast("double")
        if not isinstance(kinds[name], T.NumericType):
            distinct = docs.select(F.col(name).alias(f"_k{i}")).where(f"_k{i} is not null").distinct()
            ranks = stage(global_rank(distinct, [f"_k{i}"], f"_r{i}"), "kd-ranks")
            docs = docs.join(ranks, F.col(name) == F.col(f"_k{i}"), "left").drop(f"_k{i}")
            values[f"_v{i}"] = F.col(f"_r{i}").cast("double")
    rows = stage(docs.withColumns(values).drop(*[f"_r{i}" for i in range(len(dimensions))]), "kd-values")
    finite = lambda v: F.when(F.abs(v) < float("inf"), F.col(v))
    ends = rows.agg(*[f(finite(v)) for v in values for f in (F.min, F.max)]).first()
    tie = F.shiftright(F.xxhash64(F.col(key), F.monotonically_increasing_id()), 32).bitwiseAND(F.lit(0x7FFFFFFF))
    coordinates = {}
    for i, v in enumerate(values):
        low, high = ends[2 * i] or 0.0, ends[2 * i + 1] or 0.0
        inside = F.least(F.greatest(F.nanvl(v, F.lit(low)), F.lit(low)), F.lit(high))
        place = (inside / 2 - low / 2) / ((high / 2 - low / 2) or 1.0) * (2**31 - 2) + 1
        coordinates[f"_d{i}"] = F.shiftleft(F.when(F.col(v).isNull(), 0).otherwise(place).cast("long"), 31) + tie
    return stage(rows.select("*", *[c.alias(name) for name, c in coordinates.items()]).drop(*values), "kd-rows")


def _choose(node: Node, value: Column | str, pick) -> Column:
    """An expression that walks down the tree and gives ``pick(leaf)`` for the leaf a row is in."""
    if node.left is None:
        return pick(node)
    return F.when(F.col(node.dimension) < node.cut, _choose(node.left, value, pick)).otherwise(_choose(node.right, value, pick))


def _leaves(node: Node) -> list[Node]:
    return [node] if node.left is None else _leaves(node.left) + _leaves(node.right)


def _search_cuts(rows: DataFrame, root: Node, open_nodes: list[Node], shard_bytes: float) -> None:
    """Narrow every open node's interval until its cut is close enough to the wanted quantile."""
    todo = open_nodes
    while todo:
        ids = {id(node): i for i, node in enumerate(todo)}

        def bin_of(node: Node) -> Column:
            if id(node) not in ids:
                return F.lit(None).cast("struct<node:int,bin:long>")
            width = max(1, -(-(node.high - node.low) // BINS))
            key = F.col(node.dimension)
            inside = (key >= node.low) & (key < node.high)
            return F.when(inside, F.struct(F.lit(ids[id(node)]).alias("node"), F.floor((key - node.low) / width).alias("bin")))

        found = (
            rows.select(_choose(root, "", bin_of).alias("at"), "size")
            .where("at is not null")
            .groupBy("at.node", "at.bin")
            .agg(F.sum("size").alias("size"))
            .collect()
        )
        bins: dict[int, list[tuple[int, int]]] = {}
        for node, number, size in found:
            bins.setdefault(node, []).append((number, size))
        left = []
        for node in todo:
            width = max(1, -(-(node.high - node.low) // BINS))
            wanted = node.total * (node.shards // 2) / node.shards
            low, below = node.low, node.before
            for number, size in sorted(bins.get(ids[id(node)], [])):
                if below + size > wanted:
                    low = node.low + number * width
                    break
                below += size
            else:
                number, size, low = 0, 0, node.high
            nearer_end = below + size - wanted < wanted - below
            if size <= TOLERANCE * shard_bytes or width == 1:
                node.cut = min(low + width, node.high) if nearer_end else low
            else:
                node.low, node.high, node.before = low, min(low + width, node.high), below
                left.append(node)
        todo = left


def assign_shards(docs: DataFrame, shards: int, dimensions: tuple[str, ...], size: str, key: str) -> DataFrame:
    """Add the columns ``shard`` (0 to ``shards`` - 1) and ``slot`` (its rows counted from 0).

    ``docs`` should be a stored table: it is read once for every level of the tree.
    ``size`` names a positive long column, ``dimensions`` the metadata, ``key`` the order of slots.
    """
    rows = _with_coordinates(docs, dimensions, key)
    names = [f"_d{i}" for i in range(len(dimensions))]
    spans = rows.agg(F.sum(size), *[f(name) for name in names for f in (F.min, F.max)]).first()
    root = Node(0, shards, total=spans[0] or 0)
    widths = {name: max(1, spans[2 + 2 * i] - spans[1 + 2 * i]) for i, name in enumerate(names)} if spans[0] else {}
    sized = rows.withColumnRenamed(size, "size") if size != "size" else rows
    while open_nodes := [node for node in _leaves(root) if node.shards > 1 and root.total]:
        ids = {id(node): i for i, node in enumerate(_leaves(root))}
        ranges = (
            sized.groupBy(_choose(root, "", lambda node: F.lit(ids[id(node)])).alias("node"))
            .agg(F.sum("size"), *[f(name) for name in names for f in (F.min, F.max)])
            .collect()
        )
        known = {row[0]: row for row in ranges}
        for node in open_nodes:
            row = known.get(ids[id(node)])
            if row is None:
                node.dimension, node.cut = next(iter(names)), 0
                continue
            extent = {name: (row[2 + 2 * i], row[3 + 2 * i] + 1) for i, name in enumerate(names)}
            node.dimension = max(names, key=lambda name: (extent[name][1] - extent[name][0]) / widths[name])
            node.low, node.high = extent[node.dimension]
            node.before, node.total = 0, row[1]
        _search_cuts(sized, root, [node for node in open_nodes if node.cut is None], root.total / shards)
        for node in open_nodes:
            half = node.shards // 2
            node.left, node.right = Node(node.first, half), Node(node.first + half, node.shards - half)
    placed = rows.withColumn("shard", _choose(root, "", lambda node: F.lit(node.first))).drop(*names)
    return _number_slots(placed, shards, key)


def _number_slots(placed: DataFrame, shards: int, key: str) -> DataFrame:
    """Count the rows of each shard from 0 without bringing a shard into one task.

    Rows are range-partitioned by shard and key.  A row's slot is its position among the rows of
    its shard in its own partition, plus that shard's rows in the partitions before.
    """
    parts = max(shards, int(placed.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    index = F.monotonically_increasing_id()
    located = stage(
        placed.repartitionByRange(parts, "shard", key)
        .sortWithinPartitions("shard", key)
        .withColumn("_part", F.shiftright(index, 33))
        .withColumn("_index", index),
        "kd-slots",
    )
    runs = located.groupBy("shard", "_part").agg(F.min("_index").alias("_start"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    # One row per partition and shard that meet, at most partitions + shards of them.
    return (
        located.join(F.broadcast(runs), ["shard", "_part"])
        .withColumn("slot", F.col("_index") - F.col("_start") + F.col("_before"))
        .drop("_part", "_index", "_start", "_before")
    )


def shard_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes."""
    session.prepare(spark)
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select(
        "doc_id",
        "source",
        "lang",
        "n_chars",
        (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    placed = assign_shards(docs, 40, ("source", "lang", "n_chars"), "size", "doc_id")
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        F.col("shard").cast("int"),
        F.col("slot").cast("long"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
