"""Token counts of documents in flat token files that have no index.

Such a file is one run of fixed-width ids in which a separator id ends each document.  The files
are read in blocks that know nothing of documents.  Each block is searched on its own with one
vectorised comparison; a prefix scan over the blocks of a file then carries what lies before a
block (ids, documents, the last separator) into it, so that documents cut by a block's edge get
their whole length.

Ids after a file's last separator form a document that is marked as not terminated.  Two
separators in a row give a document without tokens.  Null or empty blocks hold no ids, an empty
table gives an empty result, and further columns of a block are passed on to the documents that
end in it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

SEPARATOR = 50256
BLOCK_IDS = 1 << 20

_FOUND = T.StructType([T.StructField("n", T.LongType()), T.StructField("at", T.ArrayType(T.LongType()))])


def _search(separator: int, width: int):
    @F.arrow_udf(_FOUND)
    def search(blocks: pa.Array) -> pa.Array:
        rows = []
        for block in blocks:
            ids = np.frombuffer(block.as_buffer() or b"", f"<u{width}")
            rows.append({"n": len(ids), "at": np.flatnonzero(ids == separator)})
        return pa.array(rows, pa.struct([("n", pa.int64()), ("at", pa.list_(pa.int64()))]))

    return search.asNondeterministic()


def read_token_files(spark: SparkSession, path: str, width: int = 2, block_ids: int = BLOCK_IDS) -> DataFrame:
    """The blocks of all files under ``path``: columns ``file``, ``block`` and ``ids``.

    Spark hands out each file as one value, so files should be shards well below 2 GB.
    """
    size = width * block_ids
    return (
        spark.read.format("binaryFile")
        .load(path)
        .where("length > 0")
        .select("path", "content", F.explode(F.expr(f"sequence(0L, (length - 1) div {size})")).alias("block"))
        .select(F.col("path").alias("file"), "block", F.expr(f"substring(content, int(block * {size} + 1), {size})").alias("ids"))
    )


def count_tokens(blocks: DataFrame, separator: int = SEPARATOR, width: int = 2) -> DataFrame:
    """One row per document: ``file``, its ``ordinal`` there, ``start``, ``n_tokens`` and ``terminated``.

    ``blocks`` has the columns ``file``, ``block`` (ascending within a file) and ``ids``
    (little-endian, ``width`` bytes each).  ``start`` counts ids from the file's begin and
    ``n_tokens`` leaves out the separator.  ``place`` is the document's rank in the block it ends in.
    """
    further = [F.col(f"`{c}`") for c in blocks.columns if c not in ("file", "block", "ids")]
    found = blocks.select("file", "block", *further, _search(separator, width)("ids").alias("_found"))
    file = Window.partitionBy("file").orderBy("block")
    before = file.rowsBetween(Window.unboundedPreceding, -1)
    n, at = F.col("_found.n"), F.col("_found.at")
    placed = (
        found.withColumn("_begin", F.coalesce(F.sum(n).over(before), F.lit(0)))
        .withColumn("_documents", F.coalesce(F.sum(F.size(at)).over(before), F.lit(0)))
        .withColumn("_after", F.when(F.size(at) > 0, F.col("_begin") + F.element_at(at, -1) + 1))
        .withColumn("_open", F.coalesce(F.last("_after", ignorenulls=True).over(before), F.lit(0)))
        .withColumn("_is_last", F.lead(F.lit(1)).over(file).isNull())
    )
    tail = F.col("_is_last") & (F.coalesce("_after", "_open") < F.col("_begin") + n)
    ends = F.when(tail, F.concat(at, F.array(n))).otherwise(at)
    return (
        placed.select("*", F.posexplode(ends).alias("place", "_end"))
        .withColumn("start", F.when(F.col("place") == 0, F.col("_open")).otherwise(F.expr("_begin + _found.at[place - 1] + 1")))
        .select(
            "file",
            (F.col("_documents") + F.col("place")).alias("ordinal"),
            "start",
            (F.col("_begin") + F.col("_end") - F.col("start")).alias("n_tokens"),
            (F.col("place") < F.size(at)).alias("terminated"),
            "block",
            "place",
            *further,
        )
    )
