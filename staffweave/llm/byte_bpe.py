"""Byte-level BPE encoding and decoding by a file of ranks.

Texts are cut into pieces by ``word_scan``; pairs are merged within a piece, once per different piece
that a worker meets.  Next to the ids stand the byte offsets at which tokens end, so that any range
of tokens can be traced to its place in the text without decoding what lies before.

A null text counts as empty and has no ids.  Repeated rows are encoded each time, an empty table
gives an empty result, and all other columns are kept.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator
from functools import cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staffweave.llm.word_scan import pieces

RANKS = "byte_bpe_50k.tiktoken"
#: Different pieces that a worker remembers, and the longest of them.
REMEMBERED, LONGEST = 600_000, 64
#: Texts encoded at once.
ROWS = 500


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file with their ids."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge_pairs(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one piece: the neighbours with the lowest rank merge first, the leftmost among equals."""
    if piece in ranks:
        return [ranks[piece]]
    size = len(piece)
    end, before = list(range(1, size + 1)), list(range(-1, size))
    waiting = [(rank, i, i + 2) for i in range(size - 1) if (rank := ranks.get(piece[i : i + 2])) is not None]
    heapify(waiting)
    while waiting:
        _, i, until = heappop(waiting)
        middle = end[i]
        if not middle or middle >= until or end[middle] != until:
            continue  # one of the two has merged meanwhile
        end[i], end[middle] = until, 0
        if until < size:
            before[until] = i
            if (rank := ranks.get(piece[i : end[until]])) is not None:
                heappush(waiting, (rank, i, end[until]))
        if i and (rank := ranks.get(piece[before[i] : until])) is not None:
            heappush(waiting, (rank, before[i], until))
    found, i = [], 0
    while i < size:
        found.append(ranks[piece[i : end[i]]])
        i = end[i]
    return found


class PieceMemo(dict):
    """Encoded pieces as bytes, filled by ``encode`` when a piece is met for the first time."""

    def __init__(self, encode, remembered: int = REMEMBERED):
        super().__init__()
        self._encode, self._remembered = encode, remembered

    def __missing__(self, piece: str) -> bytes:
        ids = self._encode(piece)
        if len(piece) <= LONGEST and len(self) < self._remembered:
            self[piece] = ids
        return ids


class ByteBpe:
    """Encodes texts to little-endian unsigned 32-bit ids and decodes them."""

    def __init__(self, path: str):
        ranks = read_ranks(path)
        self._memo = PieceMemo(lambda piece: array("I", merge_pairs(piece.encode(), ranks)).tobytes(), REMEMBERED // 2)
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            tokens[i] = token
        self.lengths = np.array([len(token) for token in tokens])
        self._tokens = tokens

    def encode(self, texts: list[str]):
        """The ids of each text."""
        known = self._memo.__getitem__
        for found in pieces(texts):
            yield b"".join(map(known, found))

    def ends(self, ids: bytes) -> np.ndarray:
        """The byte of the text at which each token ends."""
        return np.cumsum(self.lengths[np.frombuffer(ids, "<u4")])

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self._tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@cache
def codec(path: str) -> ByteBpe:
    """The encoder of a rank file, one per worker process."""
    return ByteBpe(path)


def _path(tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS)


def encode_texts(docs: DataFrame, text: str = "text", tokens: str = "tokens", tokenizer_dir: str | None = None) -> DataFrame:
    """Add the struct ``tokens``: ``ids`` and ``ends``, both as little-endian 32-bit numbers.

    ``ends`` are the byte offsets in the UTF-8 text at which the tokens end.
    """
    kept = [c for c in docs.columns if c != tokens]
    source = docs.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{text}`").cast("string").alias("_text to encode"))
    kind = T.StructType([T.StructField("ids", T.BinaryType()), T.StructField("ends", T.BinaryType())])
    schema = T.StructType([*source.schema.fields[:-1], T.StructField(tokens, kind)])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(_path(tokenizer_dir))
        for batch in batches:
            for begin in range(0, batch.num_rows, ROWS):
                part = batch.slice(begin, ROWS)
                ids = list(bpe.encode([t or "" for t in part.columns[-1].to_pylist()]))
                ends = [bpe.ends(i).astype("<u4").tobytes() for i in ids]
                found = pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(ends, pa.binary())], ["ids", "ends"])
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], found], schema.names)

    return source.mapInArrow(encode, schema)


def decoded(ids: str, tokenizer_dir: str | None = None):
    """The bytes that a column of ids stands for; null stays null."""

    @F.arrow_udf(T.BinaryType())
    def decode(column: pa.Array) -> pa.Array:
        bpe = codec(_path(tokenizer_dir))
        return pa.array([None if i is None else bpe.decode(i) for i in column.to_pylist()], pa.binary())

    return decode(F.col(ids))


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's number of tokens, and digests of its ids and of the text decoded from them."""
    docs = encode_texts(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
    return docs.select(
        "doc_id",
        (F.octet_length("tokens.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens.ids", 256).alias("ids_sha256"),
        F.sha2(decoded("tokens.ids"), 256).alias("decoded_sha256"),
    )
