"""Pack documents into training windows in their order, by dynamic programming over the cuts.

The documents of a partition form one stream of token ids.  Windows are cut from it where a
document, a sentence or, at a higher price, a run of ``HARD_STEP`` tokens ends.  The cuts
minimise padding plus the price of every cut inside a document.  As padding is linear in both
ends of a window, the best start for each end is the front of a monotone queue, and the search
takes time in proportion to the number of possible cuts.

The stream is packed piece by piece as it arrives, so memory depends on the longest document and
not on the partition.  Nothing is shuffled; each partition leaves one window that may be short.

A null text counts as empty and gives its end id alone.  Repeated rows are packed each time.  An
empty table gives an empty result, and columns other than the key and the text are ignored.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staffweave.llm.tokens import TokenEncoder

WINDOW = 2048
END_ID = 1
#: What a cut costs, in tokens of padding.
SENTENCE_PRICE = 2
HARD_PRICE = 12
#: Within a longer sentence, a cut is possible every so many tokens.
HARD_STEP = 32
#: Tokens to gather before windows are cut from them.
STRETCH = 1 << 18


def choose_cuts(places: np.ndarray, prices: np.ndarray, window: int, last: bool) -> list[int]:
    """The places at which windows end, for the least padding plus prices.

    ``places`` are the possible cuts in ascending order, at most ``window`` apart and the first
    at most ``window`` from 0.  The last window ends at the last place if ``last``; otherwise it
    ends at the cheapest place of the final ``window`` tokens, and the rest is left over.
    """
    at, price = [0, *places.tolist()], [0, *prices.tolist()]
    cost, came_from = [0] * len(at), [0] * len(at)
    starts: deque[tuple[int, int]] = deque([(0, 0)])  # (cost + place, index), cheapest first
    for end in range(1, len(at)):
        place = at[end]
        while place - at[starts[0][1]] > window:
            starts.popleft()
        cheapest, came_from[end] = starts[0]
        cost[end] = cheapest + window - place + price[end]
        value = cost[end] + place
        while starts and starts[-1][0] >= value:
            starts.pop()
        starts.append((value, end))
    end = len(at) - 1
    if not last:
        end = min((i for i in range(end, 0, -1) if at[-1] - at[i] < window), key=cost.__getitem__)
    cuts = []
    while end:
        cuts.append(at[end])
        end = came_from[end]
    return cuts[::-1]


def possible_cuts(ids: np.ndarray, document_ends: np.ndarray, sentence_ends: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the stream may be cut, and at which price."""
    price = np.full(len(ids) + 1, -1, np.int32)
    soft = np.flatnonzero(sentence_ends[ids]) + 1
    known = np.unique(np.concatenate([[0], soft, document_ends]))
    gaps = np.diff(known)
    for i in np.flatnonzero(gaps > step):
        price[known[i] + step : known[i + 1] : step] = HARD_PRICE
    price[soft] = SENTENCE_PRICE
    price[document_ends] = 0
    price[0] = -1
    places = np.flatnonzero(price >= 0)
    return places, price[places]


class Packer:
    """Packs the documents of one partition."""

    def __init__(self, encoder: TokenEncoder, window: int, end_id: int, first_sequence: int):
        self.encoder, self.window, self.sequence = encoder, window, first_sequence
        self.sentence_ends = encoder.sentence_ends()
        self.end = np.array([end_id], encoder.dtype).tobytes()
        self.waiting: list[list] = []  # [key, tokens of the document, ids already packed, ids left as bytes]
        self.n_waiting = 0

    def add(self, key: object, ids: bytes) -> None:
        ids += self.end
        self.waiting.append([key, len(ids) // 4, 0, ids])
        self.n_waiting += len(ids) // 4

    def cut(self, last: bool) -> Iterator[tuple]:
        """The pieces of all windows that can be closed: key, start, document tokens, ids, sequence, offset."""
        if not self.waiting:
            return
        ids = np.frombuffer(b"".join(w[3] for w in self.waiting), self.encoder.dtype)
        ends = np.cumsum([len(w[3]) // 4 for w in self.waiting])
        places, prices = possible_cuts(ids, ends, self.sentence_ends, min(HARD_STEP, self.window))
        cuts = choose_cuts(places, prices, self.window, last)
        begin = offset = number = 0
        for cut in cuts:
            while begin < cut:
                document = self.waiting[number]
                taken = min(int(ends[number]), cut) - begin
                yield document[0], document[2], document[1], document[3][: 4 * taken], self.sequence, offset
                document[2] += taken
                document[3] = memoryview(document[3])[4 * taken :]
                begin, offset = begin + taken, offset + taken
                number += not document[3]
            self.sequence, offset = self.sequence + 1, 0
        self.waiting = self.waiting[number:]
        self.n_waiting = len(ids) - begin


def pack(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW, end_id: int = END_ID, tokenizer_dir: str | None = None) -> DataFrame:
    """One row per piece of a document: ``key``, where it starts in its document, its ids and its window.

    ``ids`` holds little-endian unsigned 32-bit ids.  Pieces of one ``sequence_id`` follow each
    other without gaps from ``offset`` 0.
    """
    kind = T.StructType([T.StructField(key, docs.schema[key].dataType)])
    schema = T.StructType(
        [
            *kind.fields,
            T.StructField("start", T.LongType()),
            T.StructField("doc_tokens", T.LongType()),
            T.StructField("ids", T.BinaryType()),
            T.StructField("sequence_id", T.LongType()),
            T.StructField("offset", T.LongType()),
        ]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(TokenEncoder(tokenizer_dir), window, end_id, TaskContext.get().partitionId() << 33)
        key_type = None

        def table(last: bool) -> pa.RecordBatch:
            columns = list(zip(*packer.cut(last))) or [()] * 6
            types = [key_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], schema.names)

        for batch in batches:
            key_type = batch.column(0).type
            texts = [text or "" for text in batch.column(1).to_pylist()]
            for one, ids in zip(batch.column(0), packer.encoder.encode_all(texts)):
                packer.add(one.as_py(), ids)
                if packer.n_waiting >= STRETCH:
                    yield table(False)
        if key_type is not None:
            yield table(True)

    return docs.select(F.col(f"`{key}`"), F.col(f"`{text}`").cast("string")).mapInArrow(run, schema)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into windows of 2048 tokens, with a checksum of each piece's ids."""
    pieces = pack(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return pieces.select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )
