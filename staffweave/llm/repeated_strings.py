"""Remove every string of ``LENGTH`` bytes that an earlier document holds, wherever it begins.

A text that is an exact copy goes whole: only the copy with the smallest key is searched.  Strings
are compared by suffix sorting, but only those that can be equal ever meet:

1.  Each string is filed under the smallest hash among its pieces of ``PIECE`` bytes.  Equal strings
    have the same smallest piece at the same place, so files that one text fills are dropped.
2.  For the others, the bytes around each smallest piece are cut out, lined up at that piece.  Such
    lines meet in collections, sorted by piece and document.
3.  A collection is sorted column by column from the right.  Each round puts one symbol in front of
    every line: the symbols, read in the order of the suffixes sorted so far, are that column of the
    collection's Burrows-Wheeler transform, and sorting them stably gives the next order.  The
    lengths of common prefixes of neighbours are carried along.  Neighbours with ``LENGTH`` common
    bytes hold the same string, and the smallest document among them keeps it.
4.  The strings found are merged into spans and taken out of the texts.

Collections have a fixed size: they are read from sorted shuffle files and dropped when done.  Of a
piece that goes on in the next one, only lines that brought new strings are kept.

Texts are UTF-8 bytes; null texts count as empty.  Strings repeated within one document stay, as do
those of rows that share a key.  Rows without a key are neither searched nor changed.  Without
documents the result is empty.  Keys are longs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from staffweave import session
from staffweave.llm.staging import stage

LENGTH = 50
PIECE = 16
#: Places at which a piece can begin within a string.
PLACES = LENGTH - PIECE + 1
#: Bytes around a piece that all its strings lie in.
LINE = PLACES - 1 + LENGTH
#: Lines that are sorted at once.
COLLECTION = 50_000

_FACTORS = ((1, 0x9E3779B97F4A7C15), (2, 0xC2B2AE3D27D4EB4F), (4, 0x165667B19E3779F9), (8, 0xD6E8FEB86659FD93))


def piece_hashes(text: np.ndarray) -> np.ndarray:
    """A hash of the ``PIECE`` bytes from each place on."""
    hashes = text.astype(np.uint64) + np.uint64(1)
    for step, factor in _FACTORS:
        hashes = hashes[:-step] * np.uint64(factor) + hashes[step:]
    return hashes


def smallest_pieces(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of strings with the same smallest piece: its hash, the first string and their number."""
    smallest, width = hashes, 1
    while width < PLACES:
        step = min(width, PLACES - width)
        smallest, width = np.minimum(smallest[:-step], smallest[step:]), width + step
    begins = np.concatenate([[0], np.flatnonzero(smallest[1:] != smallest[:-1]) + 1])
    counts = np.diff(begins, append=len(smallest))
    if counts.max() > PLACES:  # text that repeats itself
        parts = -(-counts // PLACES)
        nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        begins, ends = np.repeat(begins, parts) + nth * PLACES, np.repeat(begins + counts, parts)
        counts = np.minimum(PLACES, ends - begins)
    return smallest[begins], begins, counts


def _file_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    filed = set()  # texts of this partition, so that copies go into the shuffle once
    for batch in batches:
        found, ids = [], []
        for one, text in zip(batch.column(0), batch.column(1)):
            if one.as_py() not in filed:
                filed.add(one.as_py())
                pieces = np.unique(smallest_pieces(piece_hashes(np.frombuffer(text.as_buffer(), np.uint8)))[0])
                found.append(pieces.view(np.int64))
                ids.append(np.full(len(pieces), one.as_py(), np.int64))
        if ids:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found)), pa.array(np.concatenate(ids))], ["piece", "hash"])


def _shared_by_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sorted rows whose piece has a neighbour from another text; one row waits for the next batch."""
    last, known = (np.empty(0, np.int64), np.empty(0, np.int64)), False
    for batch in batches:
        if not batch.num_rows:
            continue
        pieces, hashes = (np.concatenate([old, column.to_numpy()]) for old, column in zip(last, batch.columns))
        fresh = np.append(True, (pieces[1:] != pieces[:-1]) | (hashes[1:] != hashes[:-1]))
        pieces, hashes = pieces[fresh], hashes[fresh]
        same = pieces[1:] == pieces[:-1]
        shared = np.append(known, same) | np.append(same, False)
        last, known = (pieces[-1:], hashes[-1:]), shared[-1]
        shared[-1] = False
        yield pa.RecordBatch.from_arrays([pa.array(hashes[shared]), pa.array(pieces[shared])], ["hash", "piece"])
    if known:
        yield pa.RecordBatch.from_arrays([pa.array(last[1]), pa.array(last[0])], ["hash", "piece"])


def _meant_bytes(first: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Which bytes of each line belong to its ``n`` strings from ``first`` on: only they are moved."""
    column = np.arange(LINE)
    return (column >= first[:, None]) & (column < (first + n)[:, None] + LENGTH - 1)


def _cut_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes around each shared piece; ``first`` and ``n`` tell which strings are meant."""
    for batch in batches:
        for one, text, shared in zip(*batch.columns):
            raw = np.frombuffer(text.as_buffer(), np.uint8)
            if len(raw) < LENGTH:  # another row with the same key
                continue
            hashes = piece_hashes(raw)
            wanted, begins, counts = smallest_pieces(hashes)
            known = np.isin(wanted, shared.values.to_numpy().view(np.uint64))
            wanted, begins, counts = wanted[known], begins[known], counts[known]
            padded = np.concatenate([np.zeros(PLACES - 1, np.uint8), raw, np.zeros(LENGTH, np.uint8)])
            while len(begins):
                around = hashes[np.minimum(begins[:, None] + np.arange(PLACES), len(hashes) - 1)]
                offset = np.argmax(around == wanted[:, None], axis=1)
                n = np.minimum(counts, offset + 1)
                first = PLACES - 1 - offset
                lines = padded[(begins + offset)[:, None] + np.arange(LINE)][_meant_bytes(first, n)]
                ends = np.concatenate([[0], np.cumsum(n + LENGTH - 1)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(wanted.view(np.int64)),
                        pa.array(np.full(len(begins), one.as_py(), np.int64)),
                        pa.array(begins),
                        pa.array(first.astype(np.int32)),
                        pa.array(n.astype(np.int32)),
                        pa.Array.from_buffers(pa.binary(), len(begins), [None, pa.py_buffer(ends), pa.py_buffer(lines)]),
                    ],
                    ["piece", "id", "begin", "first", "n", "line"],
                )
                # The same piece may come again further on; the strings behind the first go with the next.
                more = counts > n
                wanted, begins, counts = wanted[more], (begins + n)[more], (counts - n)[more]


def _lowest_between(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The minimum of ``values`` from each ``low`` to each ``high``, both included."""
    lowest = values[high]
    far = np.flatnonzero(high > low)
    if len(far):
        level = np.frexp((high - low + 1)[far])[1] - 1
        for i in range(int(level.max()) + 1):
            at = far[level == i]
            lowest[at] = np.minimum(values[low[at]], values[high[at] - (1 << i) + 1])
            values = np.minimum(values[: -(1 << i)], values[1 << i :]) if len(values) > 1 << i else values
    return lowest


def earliest_holders(lines: np.ndarray, ids: np.ndarray, first: np.ndarray, n: np.ndarray) -> np.ndarray:
    """For each line and place, the smallest id whose line has the same string there."""
    columns = np.ascontiguousarray(lines.T)
    order = np.arange(len(ids))
    common = np.zeros(len(ids), np.uint8)
    earliest = np.full((PLACES, len(ids)), np.iinfo(np.int64).max)
    for column in range(LINE - 1, -1, -1):
        symbols = columns[column][order]
        sources = np.argsort(symbols, kind="stable")
        order, symbols = order[sources], symbols[sources]
        longer = np.zeros(len(ids), np.uint8)
        same = np.flatnonzero(symbols[1:] == symbols[:-1]) + 1
        longer[same] = _lowest_between(common, sources[same - 1] + 1, sources[same]) + 1
        common = longer
        if column < PLACES:
            meant = (first <= column) & (column < first + n)
            holders = np.where(meant, ids, np.iinfo(np.int64).max)[order]
            begins = np.flatnonzero(common < LENGTH)
            earliest[column, order] = np.repeat(np.minimum.reduceat(holders, begins), np.diff(begins, append=len(ids)))
    return earliest


def _collections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows in tables of about ``COLLECTION`` lines, wherever a piece ends."""
    waiting, n = [], 0
    for batch in batches:
        for at in range(0, batch.num_rows, COLLECTION):
            waiting.append(batch.slice(at, COLLECTION))
            n += waiting[-1].num_rows
            if n >= COLLECTION:
                yield pa.Table.from_batches(waiting)
                waiting, n = [], 0
    if waiting:
        yield pa.Table.from_batches(waiting)


def _find_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    places = np.arange(PLACES)[:, None]
    kept = None
    for part in _collections(batches):
        rows = [part.column(c).to_numpy() for c in ("id", "first", "n", "begin", "piece")]
        lines = np.zeros((part.num_rows, LINE), np.uint8)
        lines[_meant_bytes(rows[1], rows[2])] = np.frombuffer(b"".join(part.column("line").to_pylist()), np.uint8)
        rows = [lines, *rows]
        if kept is not None:
            rows = [np.concatenate(pair) for pair in zip(kept, rows)]
        lines, ids, first, n, begin, piece = rows
        earliest = earliest_holders(lines, ids, first, n)
        meant = (first <= places) & (places < first + n)
        new = np.arange(len(ids)) >= (0 if kept is None else len(kept[1]))
        repeated = meant & (earliest < ids) & new
        # Neighbouring strings make one span.
        edges = np.diff(np.pad(repeated, ((1, 1), (0, 0))).astype(np.int8), axis=0).T
        line, start = np.nonzero(edges == 1)
        _, stop = np.nonzero(edges == -1)
        low = begin[line] + start - first[line]
        yield pa.RecordBatch.from_arrays([pa.array(ids[line]), pa.array(low), pa.array(low + stop - start - 1 + LENGTH)], ["id", "low", "high"])
        # The next collection may go on with the last piece: it needs the lines that brought new strings.
        fresh = (meant & (earliest == ids)).any(axis=0) & (piece == piece[-1])
        kept = [column[fresh] for column in rows]


_LEFT = T.StructType(
    [T.StructField("n_bytes", T.LongType()), T.StructField("n_removed", T.LongType()), T.StructField("n_spans", T.LongType()), T.StructField("text", T.BinaryType())]
)


@F.arrow_udf(_LEFT)
def _take_out(texts: pa.Array, lows: pa.Array, highs: pa.Array) -> pa.Array:
    rows = []
    for text, low, high in zip(texts, lows, highs):
        raw = text.as_py() or b""
        kept, at, spans = [], 0, 0
        for begin, end in sorted(zip(low.as_py() or (), high.as_py() or ())):
            if begin > at or not spans:
                kept.append(raw[at:begin])
                spans += 1
            at = max(at, end)
        kept.append(raw[at:])
        left = b"".join(kept)
        rows.append({"n_bytes": len(raw), "n_removed": len(raw) - len(left), "n_spans": spans, "text": left})
    return pa.array(rows, to_arrow_type(_LEFT))


def remove_repeated_strings(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document ``key`` and ``left``: its bytes before and removed, the removed spans, and what is left."""
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col(f"`{key}`").cast("long").alias("id"), F.col(f"`{text}`").cast("string").cast("binary").alias("text"))
    long = texts.where(f"id is not null and octet_length(text) >= {LENGTH}").withColumn("hash", F.xxhash64("text"))
    digests = stage(long.select("id", "hash", F.unhex(F.sha2("text", 256)).alias("digest"), F.octet_length("text").cast("long").alias("n")), "text-digests")
    owners = stage(digests.groupBy("digest").agg(F.min("id").alias("owner"), F.first("hash").alias("hash")), "text-owners")
    copies = digests.join(owners.select("digest", "owner"), "digest").where("id != owner").select("id", F.lit(0).cast("long").alias("low"), F.col("n").alias("high"))
    filed = long.select("hash", "text").mapInArrow(_file_strings, "piece long, hash long")
    shared = stage(
        filed.repartition(partitions, "piece").sortWithinPartitions("piece", "hash").mapInArrow(_shared_by_texts, "hash long, piece long"),
        "shared-pieces",
    )
    by_text = shared.groupBy("hash").agg(F.collect_set("piece").alias("pieces"))
    by_document = by_text.join(owners.select("hash", F.col("owner").alias("id")), "hash").select("id", "pieces")
    lines = (
        texts.join(by_document.hint("merge"), "id")
        .select("id", "text", "pieces")
        .mapInArrow(_cut_lines, "piece long, id long, begin long, first int, n int, line binary")
    )
    spans = stage(
        lines.repartition(partitions, "piece").sortWithinPartitions("piece", "id").mapInArrow(_find_repeats, "id long, low long, high long"), "repeated-spans"
    )
    spans = spans.unionByName(copies).groupBy("id").agg(F.collect_list(F.struct("low", "high")).alias("spans"))
    return texts.join(spans.hint("merge"), "id", "left").select(
        F.col("id").alias(key), _take_out.asNondeterministic()("text", F.col("spans.low"), F.col("spans.high")).alias("left")
    )


def documents_without_repeated_strings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What removing repeated strings of 50 bytes takes from every document."""
    session.prepare(spark)
    left = remove_repeated_strings(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return left.select("doc_id", "left.n_bytes", "left.n_removed", "left.n_spans", F.sha2("left.text", 256).alias("kept_sha256"))
