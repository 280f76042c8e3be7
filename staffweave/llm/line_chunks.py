"""Remove passages of several lines that other documents hold as well.

1.  Every text is cut into chunks of lines.  A rolling hash over the hashes of the last two lines
    chooses where a chunk begins, so that a shared passage is cut alike whatever stands around it.
    A chunk of two lines or more that stood somewhere before is repeated.
2.  Chunks miss the ends of a passage, and short passages altogether.  So what they leave is looked
    up once more by overlapping chunks of two lines, one from every line on.
3.  Repeated chunks that overlap grow together into runs.  A run goes if it has ``MIN_WORDS`` words,
    so common pairs, such as a heading and a blank line, stay.

The first occurrence stays: that in the document with the smallest key, and the topmost there.  The
first occurrence of a line is never part of a repeated chunk, so each line that is removed stays
somewhere.  As every pair of lines in a repeated chunk is repeated too, the result is the same
wherever the cuts fall: they only spare the second step most of its work.

Chunks are told apart by SHA-256 digests of their bytes.  Everything is DataFrame operations.
Finding repeats moves only digests, a chunk that many documents share is combined before the
shuffle, and joins on it can be split because their sides are stored tables.

Defined results: a null text stays null and an empty one empty; no row is dropped, and a text that
loses all its lines becomes empty.  Repeated rows and rows that share a key count as one document.
A null key comes after all others.  Other columns are kept, also one called ``removed_lines``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffweave import session
from staffweave.llm.staging import stage

#: One in this many lines begins a chunk.
CHUNK_LINES = 4
MIN_WORDS = 20
_WORD = "[^ \t-\r]+"


def _held(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is computed once, even if higher-order functions look into it for each element."""
    return df.select("*", F.explode(F.array(value)).alias(name))


def _identified(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``docs`` as one struct column, with its key, its text and two hashes that tell rows apart."""
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    k, t = F.col("row").getField(key), F.col("row").getField(text)
    return row.select("row", k.alias("key"), t.alias("text"), F.xxhash64(k, t).alias("id1"), F.hash(t, k).alias("id2"))


def _chunks(docs: DataFrame) -> DataFrame:
    """One row per chunk: its first line, its number of lines, its digest, and those of the pairs that begin in it."""
    lined = _held(docs, "lines", F.split("text", "\n", -1))
    hashed = _held(lined, "hashes", F.expr("transform(lines, x -> xxhash64(x))"))
    rolling = f"pmod(xxhash64(get(hashes, i - 1), get(hashes, i)), {CHUNK_LINES})"
    cut = _held(hashed, "cuts", F.expr(f"filter(sequence(0, size(lines) - 1), i -> i = 0 or {rolling} = 0)")).drop("hashes")
    pairs = "transform(slice(lines, 2, size(lines)), (x, i) -> unhex(sha2(concat(get(lines, i), '\n', x), 256)))"
    spans = "transform(cuts, (first, i) -> struct(first, coalesce(get(cuts, i + 1), size(lines)) - first as n))"
    paired = _held(_held(cut, "pairs", F.expr(pairs)), "spans", F.expr(spans))
    digest = "unhex(sha2(array_join(slice(lines, s.first + 1, s.n), '\n'), 256))"
    chunks = F.expr(f"transform(spans, s -> struct(s.first, s.n, {digest} as digest, slice(pairs, s.first + 1, s.n) as pairs))")
    return paired.select("key", "id1", "id2", F.explode(chunks).alias("c")).select("key", "id1", "id2", "c.*")


def _place() -> Column:
    return F.struct(F.col("key").isNull().alias("last"), "key", "first")


def _origins(pieces: DataFrame, label: str) -> DataFrame:
    """The first place of every digest that has several."""
    places = pieces.groupBy("digest").agg(F.min(_place()).alias("origin"), F.max(_place()).alias("latest"))
    return stage(places.where("not origin <=> latest").drop("latest"), label)


def _repeated_pairs(docs: DataFrame) -> DataFrame:
    """Per document the sorted first lines of all pairs that stood somewhere before, as ``gone``."""
    chunks = stage(_chunks(docs), "line-chunks")
    repeated = F.col("origin").isNotNull() & ~_place().eqNullSafe(F.col("origin"))
    looked_up = chunks.join(_origins(chunks.where("n > 1"), "line-chunks-repeated"), "digest", "left").withColumn("repeated", repeated)
    # Pairs within a repeated chunk are known to be repeated: they carry no digest.
    pairs = looked_up.select("key", "id1", "id2", "n", "repeated", F.col("first").alias("start"), F.posexplode("pairs").alias("i", "pair")).selectExpr(
        "key", "id1", "id2", "start + i as first", "if(repeated and i < n - 1, null, pair) as digest"
    )
    pairs = stage(pairs, "line-pairs")
    others = pairs.join(_origins(pairs.where("digest is not null"), "line-pairs-repeated"), "digest").where(~_place().eqNullSafe(F.col("origin")))
    found = pairs.where("digest is null").select("id1", "id2", "first").unionByName(others.select("id1", "id2", "first"))
    return found.groupBy("id1", "id2").agg(F.sort_array(F.collect_set("first")).alias("gone"))


def remove_repeated_chunks(docs: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with the repeated runs of lines taken out of ``text``; ``removed_lines`` tells their number."""
    rows = _identified(docs, key, text)
    gone = _repeated_pairs(rows.where("text is not null").drop("row"))
    numbered = {f"_{i}": name for i, name in enumerate(docs.columns) if name != text}
    columns = [F.col("row").getField(name).alias(i) for i, name in numbered.items()]
    joined = rows.join(gone, ["id1", "id2"], "left").select(*columns, "text", "gone")
    lined = _held(joined, "lines", F.when(F.col("gone").isNotNull(), F.split("text", "\n", -1)))
    lows = _held(lined, "low", F.expr("filter(gone, (p, i) -> not get(gone, i - 1) <=> p - 1)"))
    ends = _held(lows, "high", F.expr("transform(filter(gone, (p, i) -> not get(gone, i + 1) <=> p + 1), p -> p + 2)"))
    words = f"regexp_count(array_join(slice(lines, r.low + 1, r.high - r.low), '\n'), '{_WORD}')"
    runs = _held(ends, "runs", F.expr(f"filter(arrays_zip(low, high), r -> {words} >= {int(min_words)})"))
    between = F.expr(
        "flatten(transform(concat(array(0), runs.high), (begin, i) -> slice(lines, begin + 1, coalesce(get(runs, i).low, size(lines)) - begin)))"
    )
    left = F.when(F.size("runs") > 0, F.array_join(between, "\n")).otherwise(F.col("text"))
    columns = [left.alias(text) if name == text else F.col(f"_{i}").alias(name) for i, name in enumerate(docs.columns)]
    if "removed_lines" not in docs.columns:
        removed = F.expr("aggregate(runs, 0L, (s, r) -> s + r.high - r.low)")
        columns.append(F.coalesce(removed, F.lit(0)).alias("removed_lines"))
    return runs.select(*columns)


def documents_without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's text without the runs of lines that an earlier document holds."""
    session.prepare(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_chunks(docs)
