"""Find benchmark items in documents, allowing for edits.

An item of ``m`` characters may differ by ``m // CHARS_PER_EDIT`` edits.  It is split into one piece
more than that, so at least one piece must stand in the text unchanged.  One automaton finds all
pieces of all items in a single pass over a text, and where a piece is found, Myers' bit-parallel
algorithm computes the smallest edit distance of the whole item around that place.

Letter case and white space don't count: both sides are lower-cased and their words joined by one
space.  Documents are scanned where they lie, without a shuffle.  Items go to the executors in
blocks of at most ``BLOCK_CHARS`` characters, so a large benchmark takes more passes over a text
but no more memory.

Null or empty texts and items match nothing.  Repeated documents and repeated items are reported
each time.  Without items or documents the result is empty.  Columns of the documents are kept.
"""

from __future__ import annotations

from collections import defaultdict

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

CHARS_PER_EDIT = 16
BLOCK_CHARS = 1_000_000


def normalized(text: str) -> str:
    return " ".join(text.lower().split())


def best_match(item: str, text: str) -> tuple[int, int]:
    """The smallest edit distance of ``item`` to any part of ``text``, and where that part ends.

    Bit i of the vectors tells whether the distance grows or falls from row i to row i + 1 of the
    alignment table; one step handles a whole column.
    """
    same: dict[str, int] = defaultdict(int)
    for i, character in enumerate(item):
        same[character] |= 1 << i
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    grows, falls, distance = full, 0, len(item)
    best = (distance, 0)
    for end, character in enumerate(text, 1):
        equal = same.get(character, 0)
        vertical = equal | falls
        diagonal = (((equal & grows) + grows) ^ grows) | equal
        right_grows = falls | (full & ~(diagonal | grows))
        right_falls = grows & diagonal
        distance += bool(right_grows & top) - bool(right_falls & top)
        right_grows, right_falls = (right_grows << 1) & full, (right_falls << 1) & full
        grows = right_falls | (full & ~(vertical | right_grows))
        falls = right_grows & vertical
        if distance < best[0]:
            best = (distance, end)
    return best


class ItemIndex:
    """The pieces of a block of items, ready to be searched for."""

    def __init__(self, items: list[tuple[object, str]]):
        self.items = [(key, text) for key, text in ((key, normalized(text or "")) for key, text in items) if text]
        places = defaultdict(list)
        for number, (_, text) in enumerate(self.items):
            n = len(text) // CHARS_PER_EDIT + 1
            cuts = [len(text) * i // n for i in range(n + 1)]
            for begin, end in zip(cuts, cuts[1:]):
                places[text[begin:end]].append((number, end))
        self.automaton = ahocorasick.Automaton()
        for piece, found in places.items():
            self.automaton.add_word(piece, found)
        if places:
            self.automaton.make_automaton()

    def find(self, text: str) -> list[dict]:
        """The items that ``text`` holds within their budget of edits, each at its best place."""
        if not self.items:
            return []
        text = normalized(text)
        begins = defaultdict(set)
        for last, found in self.automaton.iter(text):
            for number, end in found:
                begins[number].add(last + 1 - end)
        leaks = []
        for number, candidates in begins.items():
            key, item = self.items[number]
            budget = len(item) // CHARS_PER_EDIT
            best, checked = (budget + 1, 0), None
            for begin in sorted(candidates):
                if checked is not None and begin <= checked:
                    continue  # the window of the last check covers this place, too
                low = max(0, begin - budget)
                window = text[low : begin + len(item) + 2 * budget]
                distance, end = best_match(item, window)
                best, checked = min(best, (distance, low + end)), begin + budget
            if best[0] <= budget:
                leaks.append({"item": key, "distance": best[0], "passage": text[max(0, best[1] - len(item)) : best[1]]})
        return leaks


def _finder(items: list[tuple[object, str]], key_type: T.DataType):
    kind = T.ArrayType(T.StructType([T.StructField("item", key_type), T.StructField("distance", T.IntegerType()), T.StructField("passage", T.StringType())]))
    ready: list[ItemIndex] = []

    @F.arrow_udf(kind)
    def find(texts: pa.Array) -> pa.Array:
        if not ready:
            ready.append(ItemIndex(items))
        return pa.array([ready[0].find(text.as_py() or "") for text in texts], to_arrow_type(kind))

    return find.asNondeterministic()


def with_leaks(docs: DataFrame, items: DataFrame, text: str = "text", item_key: str = "item_id", item_text: str = "text", leaks: str = "leaks") -> DataFrame:
    """Add the array column ``leaks``: each item found, its edit distance and the passage, normalised."""
    rows = items.select(F.col(f"`{item_key}`").alias("key"), F.col(f"`{item_text}`").cast("string").alias("text")).where("text is not null")
    chars = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    n = -(-chars // BLOCK_CHARS) or 1
    found = []
    for block in range(n):
        part = rows.where(F.pmod(F.xxhash64("text"), F.lit(n)) == block).collect()
        found.append(_finder([tuple(row) for row in part], rows.schema["key"].dataType)(F.col(f"`{text}`").cast("string")))
    return docs.withColumn(leaks, F.concat(*found))


def leaked_benchmark_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each benchmark item found in a document, with its edit distance and the passage."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = with_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select(
        "doc_id", F.col("leak.item").alias("item_id"), "leak.distance", "leak.passage"
    )
