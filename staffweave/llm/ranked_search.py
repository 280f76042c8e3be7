"""Rank all documents for each of many queries at once, sharing the work on common terms.

Queries from one collection have many terms in common.  Terms that the same queries hold become one
node; then, round by round, neighbouring nodes that two or more queries share are joined into a
further node.  The result is a graph without cycles in which every query is the sum of a few nodes.
For each block of documents a node's scores are added up once and used by all queries above it.

Queries are taken in blocks of bounded size, each with a pass over all documents, so neither the
driver nor a task holds more than one block of queries.

Rows with the same query id make up one query.  Queries and documents without terms appear nowhere.
Repeated documents are ranked each for itself.  A null document id comes after all others of its
score.  Documents without any term don't count in the statistics, and other columns don't matter.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffweave import session
from staffweave.llm.staging import stage

#: Terms of the queries that are ranked in one pass, on average.
TERMS_AT_ONCE = 50_000
#: Scores held at once in a task.
CELLS = 1 << 23
_NO_ID = (1 << 63) - 1
#: ASCII letters in lower case; all of ASCII but letters and digits separates terms.
_FOLDED = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b > 127 else 32 for b in range(256))


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text: runs of ASCII letters, digits and all other characters beyond ASCII."""
    return (text or b"").translate(_FOLDED).split()


@dataclass
class SharedSums:
    """How queries add up from shared nodes.

    Nodes 0 to ``n_leaves`` - 1 are sets of terms; ``leaf`` gives that of each term.  ``joins`` lists
    the two parts of each further node, and ``queries`` the nodes that make up each query.
    """

    leaf: np.ndarray
    n_leaves: int
    joins: list[tuple[int, int]]
    queries: list[list[int]]


def share_terms(queries: list[set[int]], n_terms: int) -> SharedSums:
    """Find sets of terms that several queries share."""
    holders = defaultdict(list)
    for number, own in enumerate(queries):
        for term in own:
            holders[term].append(number)
    leaves = defaultdict(list)
    for term, numbers in sorted(holders.items()):
        leaves[tuple(numbers)].append(term)
    leaf, rest = np.zeros(n_terms, np.int64), [[] for _ in queries]
    # The most common nodes come first in every query, so that common ones are neighbours.
    for node, numbers in enumerate(sorted(leaves, key=lambda numbers: (-len(numbers), numbers))):
        leaf[leaves[numbers]] = node
        for number in numbers:
            rest[number].append(node)
    joins: list[tuple[int, int]] = []
    while True:
        pairs = Counter(pair for nodes in rest for pair in zip(nodes, nodes[1:]))
        shared = {pair for pair, n in pairs.items() if n > 1}
        made: dict[tuple[int, int], int] = {}
        for number, nodes in enumerate(rest):
            left = []
            for node in nodes:
                if left and (left[-1], node) in shared:
                    pair = (left.pop(), node)
                    node = made.setdefault(pair, len(leaves) + len(joins) + len(made))
                left.append(node)
            rest[number] = left
        if not made:
            return SharedSums(leaf, len(leaves), joins, rest)
        joins += made


def _find_terms(vocabulary: dict[bytes, int]):
    """Each document's length in terms, and which terms of the vocabulary it holds how often."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, found, times = [], [], []
            for text in batch.column(1):
                own = terms(text.as_py())
                counts = Counter(map(vocabulary.get, own))
                counts.pop(None, None)
                lengths.append(len(own))
                found.append(list(counts))
                times.append(list(counts.values()))
            kind = pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lengths, pa.int64()), pa.array(found, kind), pa.array(times, kind)], ["id", "n", "terms", "times"])

    return run


class Best:
    """The ``top`` best documents of each query so far."""

    def __init__(self, n_queries: int, top: int):
        self._top = top
        self._least = np.ones(n_queries, np.int64)
        self.rows = np.empty((0, 3), np.int64)  # query, score, document

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take a row of scores per query, with a column per document."""
        query, place = np.nonzero(scores >= self._least[:, None])
        rows = np.concatenate([self.rows, np.stack([query, scores[query, place], ids[place]], axis=1)])
        rows = rows[np.lexsort((rows[:, 2], -rows[:, 1], rows[:, 0]))]
        rank = np.arange(len(rows)) - np.searchsorted(rows[:, 0], rows[:, 0])
        self.rows = rows[rank < self._top]
        last = rows[rank == self._top - 1]
        self._least[last[:, 0]] = last[:, 1]


def _rank(sums: SharedSums, weights: np.ndarray, n_docs: int, n_terms: int, top: int):
    """The best documents of a partition for each query."""
    size = sums.n_leaves + len(sums.joins)
    width = max(1, CELLS // (size + len(sums.queries) + 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(sums.queries), top)
        for batch in batches:
            for begin in range(0, batch.num_rows, width):
                part = batch.slice(begin, width)
                ids, lengths = part.column(0).to_numpy(), part.column(1).to_pylist()
                damping = np.array([50 + 50 * n * n_docs // n_terms for n in lengths])
                found, times = part.column(2).flatten().to_numpy(), part.column(3).flatten().to_numpy().astype(np.int64)
                place = np.repeat(np.arange(len(ids)), part.column(2).value_lengths().to_numpy())
                nodes = np.zeros((size, len(ids)), np.int64)
                np.add.at(nodes, (sums.leaf[found], place), weights[found] * (1_000_000_000 * times // (1000 * times + 20 * damping[place])))
                for number, (a, b) in enumerate(sums.joins, sums.n_leaves):
                    np.add(nodes[a], nodes[b], out=nodes[number])
                best.add(np.stack([nodes[own].sum(axis=0) for own in sums.queries]), ids)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in best.rows.T], ["query", "score", "id"])

    return run


def _rank_block(docs: DataFrame, queries: DataFrame, query_id: str, top: int) -> DataFrame:
    """The best documents for the queries of one block, given as rows of a query id and a term."""
    spark = docs.sparkSession
    held = queries.collect()
    names = list(dict.fromkeys(row[0] for row in held))
    number, vocabulary, own = {name: i for i, name in enumerate(names)}, {}, [set() for _ in names]
    for name, term in held:
        own[number[name]].add(vocabulary.setdefault(bytes(term), len(vocabulary)))
    found = stage(docs.mapInArrow(_find_terms(vocabulary), "id long, n long, terms array<int>, times array<int>"), "terms").where("n > 0")
    n_docs, n_terms = found.agg(F.count("n"), F.coalesce(F.sum("n"), F.lit(1))).first()
    weights = np.full(len(vocabulary), 0, np.int64)
    for term, holders in found.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders + 1)))
    sums = share_terms(own, len(vocabulary))
    best = found.where("size(terms) > 0").mapInArrow(_rank(sums, weights, n_docs, n_terms, top), "query long, score long, id long")
    # A part of the tasks is ranked first, so that no query's rows of all tasks meet in one place.
    best = best.withColumn("part", F.spark_partition_id() % 64)
    for keys in (["query", "part"], ["query"]):
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
        best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    query_names = spark.createDataFrame(list(enumerate(names)), f"query long, `{query_id}` {queries.schema[0].dataType.simpleString()}")
    return best.join(F.broadcast(query_names), "query").select(f"`{query_id}`", "rank", F.expr(f"nullif(id, {_NO_ID}L)").alias("doc_id"), "score")


def best_documents(docs: DataFrame, queries: DataFrame, query_id: str = "item_id", top: int = 50) -> DataFrame:
    """The ``top`` documents with the highest scores above 0 for each query, ties by ascending id.

    ``docs`` has the columns ``doc_id``, a whole number, and ``text``; ``queries`` has ``query_id``
    and ``text``.  A term's weight falls with the number of documents that hold it, and its part in a
    score levels off with its occurrences, later in longer documents.
    """

    @F.arrow_udf("array<binary>")
    def split(texts: pa.Array) -> pa.Array:
        return pa.array([list(dict.fromkeys(terms(t))) for t in texts.to_pylist()], pa.list_(pa.binary()))

    binary = F.col("text").cast("string").cast("binary")
    held = stage(queries.select(F.col(f"`{query_id}`"), F.explode(split(binary)).alias("term")).distinct(), "query-terms")
    n_blocks = -(-held.count() // TERMS_AT_ONCE) or 1
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("id"), binary.alias("text"))
    block = F.pmod(F.xxhash64(F.col(f"`{query_id}`")), F.lit(n_blocks))
    ranked = [stage(_rank_block(docs, held.where(block == i), query_id, top), "ranked") for i in range(n_blocks)]
    return reduce(DataFrame.unionByName, ranked)


def ranked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 50 best documents for every benchmark item."""
    session.prepare(spark)
    return best_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
