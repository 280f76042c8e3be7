"""Groups of near-duplicate texts by an inverted index over MinHash signatures.

1.  Each text becomes a set of word shingles and a signature of ``COORDINATES`` minima.  Texts with
    equal sets form one class, so exact copies cost one row from here on.
2.  A class is posted under the first ``POSTED`` pairs of coordinate and value.  Similar classes
    share each of them with a probability equal to their similarity.  Posting lists longer than
    ``LONG_LIST`` are compared block by block.  Those of more than ``MANY_BLOCKS`` blocks, as left by
    passages that very many texts share, are first posted again under further coordinates.
3.  Within a list, the equal coordinates of two signatures are counted, and classes with at least
    ``MIN_MATCHES`` are linked.  Classes that are connected already are skipped, so a list gives
    fewer links than it has members.
4.  The classes of each component found that way meet once more with their full sets, and only links
    that hold there remain.  Large components are compared block by block, too.

A pair at the threshold is missed with a probability of about one in a million.

Texts that are null or without words have an empty set and are linked with nothing.  Repeated rows
are members of one class.  Rows without a key have no component.  Without documents the result is
empty.  Keys are longs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffweave import session
from staffweave.llm.components import components
from staffweave.llm.shingles import ShingleHasher, groups
from staffweave.llm.staging import stage

MIN_SIMILARITY = 80
COORDINATES = 128
POSTED = 8
KEPT_VALUES = 32
LONG_LIST = 4096
MANY_BLOCKS = 16
#: Bytes of shingles that are compared in one task.
BLOCK_BYTES = 64 << 20

_FACTORS = (np.random.default_rng(20240229).integers(1, 1 << 31, COORDINATES, np.uint32) * np.uint32(2) + np.uint32(1))[:, None]


def min_matches(min_similarity: int) -> int:
    """Equal coordinates that a pair at the threshold has but for one in a million cases."""
    share = min_similarity / 100
    return int(COORDINATES * share - 5.2 * (COORDINATES * share * (1 - share)) ** 0.5)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The minimum of the shingles under each of ``COORDINATES`` hash functions."""
    low, high = shingles.astype(np.uint32), (shingles >> np.uint64(32)).astype(np.uint32)
    minima = np.full(COORDINATES, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(low), 4096):
        minima = np.minimum(minima, (low[i : i + 4096] * _FACTORS + high[i : i + 4096]).min(axis=1))
    return minima


def sketches(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Per document: size and fingerprint of its set, the first minima, and one byte of each minimum."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = ShingleHasher()
        for batch in batches:
            rows = []
            for one, words in zip(batch.column(0), batch.column(1)):
                found = hasher.distinct(words.as_py() or b"")
                minima = signature(found)
                mixed = found * np.uint64(0x9E3779B97F4A7C15)
                prints = np.array([found.sum(), (mixed ^ (mixed >> np.uint64(31))).sum()], np.uint64).view(np.int64)
                rows.append(
                    {
                        "id": one.as_py(),
                        "n_shingles": len(found),
                        "print1": int(prints[0]),
                        "print2": int(prints[1]),
                        "minima": minima[:KEPT_VALUES].view(np.int32),
                        "signature": (minima ^ (minima >> np.uint32(13))).astype(np.uint8).tobytes(),
                    }
                )
            yield pa.RecordBatch.from_pylist(rows, kinds)

    kinds = pa.schema([("id", pa.int64()), ("n_shingles", pa.int64()), ("print1", pa.int64()), ("print2", pa.int64()), ("minima", pa.list_(pa.int32())), ("signature", pa.binary())])
    columns = docs.select(F.col(f"`{key}`").cast("long"), F.col(f"`{text}`").cast("string").cast("binary"))
    return columns.mapInArrow(run, "id long, n_shingles long, print1 long, print2 long, minima array<int>, signature binary")


def connect(n: int, similar: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links that connect each of ``n`` members with the first of its component.

    ``similar(i, others)`` tells which of ``others`` are similar to ``i``.  Members are only
    compared with those that no component has taken yet.
    """
    left = np.arange(n)
    while len(left) > 1:
        first, left = int(left[0]), left[1:]
        queue = [first]
        while queue and len(left):
            found = similar(queue.pop(), left)
            if found.any():
                taken = left[found].tolist()
                left = left[~found]
                queue += taken
                yield from ((first, other) for other in taken)


def _by_group(rows: DataFrame, n_keys: int, link: Callable[[pa.Table], Callable[[int, np.ndarray, int], np.ndarray]]) -> DataFrame:
    """Links within groups of rows that agree in ``group``; ``rows`` also has ``id``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, ranges in groups(batches):
            ids, similar = table.column("id").to_numpy(), link(table)
            found = [
                (ids[begin + a], ids[begin + b])
                for begin, end in ranges
                if end - begin > 1
                for a, b in connect(end - begin, lambda i, others, begin=begin: similar(begin + i, begin + others))
            ]
            pairs = np.array(found, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    dealt = rows.repartition(n_keys, "group").sortWithinPartitions("group", "id")
    return dealt.mapInArrow(run, "a long, b long")


def _in_blocks(rows: DataFrame, group: str, n_blocks: str) -> DataFrame:
    """Add ``group``; a group of several blocks becomes one group for each pair of its blocks."""
    return (
        rows.withColumn("_n", F.expr(n_blocks).cast("int"))
        .withColumn("_own", F.expr("pmod(xxhash64(id), _n)").cast("int"))
        .withColumn("_other", F.explode(F.expr("if(_n = 1, array(0), filter(sequence(0, _n - 1), b -> b != _own))")))
        .withColumn("group", F.expr(f"if(_n = 1, {group}, xxhash64({group}, least(_own, _other), greatest(_own, _other)))"))
        .drop("_n", "_own", "_other")
    )


def posting_lists(classes: DataFrame, longest: int) -> DataFrame:
    """The postings of ``classes`` in lists of two or more: ``list``, its length ``n``, and the class."""
    rows = classes.select("id", "minima", "signature", F.expr(f"explode(transform(slice(minima, 1, {POSTED}), (v, i) -> xxhash64(i, v)))").alias("list"))
    parts = []
    for used in range(POSTED, KEPT_VALUES + 1, POSTED):
        lengths = stage(rows.groupBy("list").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "list-lengths")
        last = used == KEPT_VALUES or lengths.where(f"n > {longest}").isEmpty()
        short = lengths if last else lengths.where(f"n <= {longest}")
        parts.append(rows.join(short.hint("merge"), "list").select("list", "n", "id", "signature"))
        if last:
            break
        further = f"explode(transform(slice(minima, {used + 1}, {POSTED}), (v, i) -> xxhash64(list, i, v)))"
        rows = stage(rows.join(lengths.where(f"n > {longest}"), "list").select("id", "minima", "signature", F.expr(further).alias("list")), "long-lists")
    lists = parts[0]
    for part in parts[1:]:
        lists = lists.unionByName(part)
    return lists


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", min_similarity: int = MIN_SIMILARITY, long_list: int = LONG_LIST, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Per document ``key``, ``n_shingles`` and ``component_id``, the smallest key it is linked with.

    Two texts are linked if their sets share at least ``min_similarity`` percent of their union.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    members = stage(sketches(docs, key, text), "sketches")
    same_set = ["print1", "print2", "n_shingles"]
    smallest = stage(members.where("n_shingles > 0").groupBy(*same_set).agg(F.min("id").alias("class")), "classes")
    classes = members.join(smallest.select(F.col("class").alias("id")).hint("merge"), "id", "left_semi").dropDuplicates(["id"])

    threshold = min_matches(min_similarity)

    def by_signature(table: pa.Table):
        signatures = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint8).reshape(-1, COORDINATES)
        return lambda i, others: np.count_nonzero(signatures[others] == signatures[i], axis=1) >= threshold

    lists = _in_blocks(posting_lists(stage(classes, "class-sketches"), MANY_BLOCKS * long_list), "list", f"ceil(n / {long_list})")
    candidates = components(_by_group(lists.select("group", "id", "signature"), partitions, by_signature))

    def with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = ShingleHasher()
        for batch in batches:
            sets = [hasher.distinct(words.as_py() or b"").tobytes() for words in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(sets, pa.binary())], ["component", "id", "set"])

    def by_set(table: pa.Table):
        sets = [np.frombuffer(s, np.uint64) for s in table.column("set").to_pylist()]
        sizes = np.array([len(s) for s in sets])

        def similar(i: int, others: np.ndarray) -> np.ndarray:
            common = np.zeros(len(others), np.int64)
            near = np.flatnonzero(100 * np.minimum(sizes[others], sizes[i]) >= min_similarity * np.maximum(sizes[others], sizes[i]))
            if len(near):
                joined = np.concatenate([sets[j] for j in others[near]])
                at = np.minimum(np.searchsorted(sets[i], joined), sizes[i] - 1)
                common[near] = np.add.reduceat(sets[i][at] == joined, np.cumsum([0, *sizes[others[near]][:-1]]), dtype=np.int64)
            return 100 * common >= min_similarity * (sizes[others] + sizes[i] - common)

        return similar

    grouped = stage(candidates.unionByName(candidates.select(F.col("component").alias("node"), "component").distinct()), "candidates")
    texts = docs.select(F.col(f"`{key}`").cast("long").alias("node"), F.col(f"`{text}`").cast("string").cast("binary").alias("text"))
    sets = stage(
        texts.join(grouped.hint("merge"), "node").select("component", F.col("node").alias("id"), "text").mapInArrow(with_sets, "component long, id long, set binary"),
        "candidate-sets",
    )
    amounts = stage(sets.groupBy("component").agg(F.sum(F.octet_length("set")).alias("bytes")), "candidate-bytes")
    blocks = _in_blocks(sets.join(amounts, "component"), "component", f"ceil((bytes + 1) / {block_bytes})")
    found = components(_by_group(blocks.select("group", "id", "set"), partitions, by_set))

    rooted = smallest.join(found, F.col("class") == F.col("node"), "left").select(*same_set, F.coalesce("component", "class").alias("component_id"))
    return members.join(stage(rooted, "class-components"), same_set, "left").select(
        F.col("id").cast(docs.schema[key].dataType).alias(key), "n_shingles", F.coalesce("component_id", "id").alias("component_id")
    )


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's group of texts that are 85 percent alike; the smallest id of each is kept."""
    session.prepare(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return near_duplicates(docs, min_similarity=85).withColumn("kept", F.col("doc_id") == F.col("component_id"))
