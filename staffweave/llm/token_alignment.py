"""Align the tokens that two tokenizers cut a text into, and count which of them go together.

Both see the text with a space before it: a byte-level BPE (A) and a sentencepiece model (B), which
puts the space there itself.  Where a token of A and one of B end at the same byte, the text can be
cut; the cuts divide it into the smallest groups of tokens that cover the same bytes.  Two tokens
are linked if their bytes overlap.

The cuts are found by divide and conquer.  From the middle of an interval, bisection jumps from an
end in A to the next end in B and back until both meet; then the parts left and right of the
meeting point are searched alike.  An interval without a meeting point is a group.  All intervals
of a block of texts take their jumps at once.

A text that is null, empty, or that either tokenizer doesn't give back byte by byte has no tokens.
Repeated rows are aligned each time, an empty table gives an empty result, and columns other than
the key and the text don't matter.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staffweave import session
from staffweave.llm.byte_bpe import PieceMemo
from staffweave.llm.staging import stage
from staffweave.llm.tokens import TokenEncoder

PIECES = "piece_bpe_32k.model"
#: Characters aligned together; a longer text is a block of its own.
BLOCK = 4_000_000
#: Tokens whose cuts are searched together, so that bisection stays within the processor's cache.
SEARCHED = 100_000
#: In place of the id of a piece that doesn't give its text back.
_UNFAITHFUL = 0xFFFFFFFF


class PieceEncoder:
    """Encodes texts with a sentencepiece model, each different word once.

    No piece of the vocabulary has a space after another character, so what stands between two
    words' beginnings is merged by itself.
    """

    def __init__(self, path: str):
        self._model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = self._model.get_piece_size()
        names = [self._model.id_to_piece(i) for i in range(size)]
        self._surface = [bytes([int(n[3:5], 16)]) if self._model.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
        self.lengths = np.array([len(s) for s in self._surface])
        self._memo = PieceMemo(self._encode)

    def _encode(self, word: str) -> bytes:
        ids = self._model.encode(word) if word else [self._model.piece_to_id("▁")]
        if b"".join(self._surface[i] for i in ids) != f" {word}".encode():
            ids = [_UNFAITHFUL]
        return array("I", ids).tobytes()

    @staticmethod
    def words(text: str) -> list[str]:
        """The text cut before words, without the one space that stands before each of them."""
        parts = text.split(" ")
        if "" not in parts:
            return parts
        found, spaces = [], 0
        for part in parts:
            if part:
                found.append(" " * spaces + part)
                spaces = 0
            else:
                spaces += 1
        return found + [" " * (spaces - 1)] * bool(spaces)

    def encode(self, text: str) -> np.ndarray | None:
        """The ids of a text, or None if they don't give it back."""
        ids = np.frombuffer(b"".join(map(self._memo.__getitem__, self.words(text))), "<u4")
        return None if (ids == _UNFAITHFUL).any() else ids


def shared_ends(ends_a: np.ndarray, ends_b: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The places in ``ends_a``, within the ranges from ``low`` to ``high``, whose value is in ``ends_b`` too.

    Each range is searched from its middle to the right; what was passed on the way holds none.
    """
    found = []
    low, high = low[low < high], high[low < high]
    middle = at = (low + high) // 2
    while len(at):
        end = ends_a[at]
        next_b = ends_b[np.searchsorted(ends_b, end)]
        met = next_b == end
        found.append(at[met])
        ahead = np.searchsorted(ends_a, next_b)
        over = met | (ahead >= high)
        halves_low = np.concatenate([low[over], at[met] + 1])
        halves_high = np.concatenate([middle[over], high[met]])
        left = halves_low < halves_high
        halves_low, halves_high = halves_low[left], halves_high[left]
        halves_middle = (halves_low + halves_high) // 2
        low, high = np.concatenate([low[~over], halves_low]), np.concatenate([high[~over], halves_high])
        middle, at = np.concatenate([middle[~over], halves_middle]), np.concatenate([ahead[~over], halves_middle])
    return np.sort(np.concatenate(found)) if found else np.empty(0, np.int64)


def merged(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The different values of two ascending arrays, ascending."""
    both = np.sort(np.concatenate([a, b]), kind="stable")
    return both[np.append(True, both[1:] != both[:-1])[: len(both)]]


@dataclass
class Block:
    """The aligned tokens of some texts, one text after the other.

    ``tokens_a`` and ``tokens_b`` say where each text's tokens begin and end.  ``cuts_a`` and
    ``cuts_b`` are the places after a group's last token.  ``links`` has a row per linked pair.
    """

    ids_a: np.ndarray
    ids_b: np.ndarray
    tokens_a: np.ndarray
    tokens_b: np.ndarray
    cuts_a: np.ndarray
    cuts_b: np.ndarray
    links: np.ndarray


class Aligner:
    """Encodes and aligns blocks of texts."""

    def __init__(self, tokenizer_dir: str | None):
        folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
        self._a = TokenEncoder(folder, special_as_text=True)
        self._b = PieceEncoder(os.path.join(folder, PIECES))
        self._lengths_a = self._a.token_lengths()

    def align(self, texts: list[str]) -> Block:
        none = np.empty(0, "<u4")
        b = [self._b.encode(text) if text else None for text in texts]
        encoded = self._a.encode_all([f" {text}" if ids is not None else "" for text, ids in zip(texts, b)])
        a = [np.frombuffer(ids, "<u4") for ids in encoded]
        b = [none if ids is None else ids for ids in b]
        tokens_a, tokens_b = np.cumsum([0, *map(len, a)]), np.cumsum([0, *map(len, b)])
        ids_a, ids_b = np.concatenate([none, *a]).astype(np.int64), np.concatenate([none, *b]).astype(np.int64)
        ends_a, ends_b = np.cumsum(self._lengths_a[ids_a]), np.cumsum(self._b.lengths[ids_b])
        has = np.diff(tokens_a) > 0
        first, last, last_b = tokens_a[:-1][has], tokens_a[1:][has] - 1, tokens_b[1:][has] - 1
        cuts, begin = [last], 0  # texts end in both
        while begin < len(last):
            end = max(begin + 1, int(np.searchsorted(last, first[begin] + SEARCHED)))
            at, at_b = first[begin], last_b[begin - 1] + 1 if begin else 0
            own = shared_ends(ends_a[at : last[end - 1] + 1], ends_b[at_b : last_b[end - 1] + 1], first[begin:end] - at, last[begin:end] - at)
            cuts.append(own + at)
            begin = end
        cuts = np.sort(np.concatenate(cuts))
        overlaps = merged(ends_a, ends_b)
        links = np.stack([np.searchsorted(ends_a, overlaps), np.searchsorted(ends_b, overlaps)], axis=1)
        return Block(ids_a, ids_b, tokens_a, tokens_b, cuts + 1, np.searchsorted(ends_b, ends_a[cuts]) + 1, links)


def blocks(batch: pa.RecordBatch) -> Iterator[tuple[list, list[str]]]:
    """Keys and texts of a batch, in blocks of bounded length."""
    keys, texts, size = [], [], 0
    for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
        if texts and size + len(text or "") > BLOCK:
            yield keys, texts
            keys, texts, size = [], [], 0
        keys.append(key)
        texts.append(text or "")
        size += len(text or "")
    if texts:
        yield keys, texts


def _per_text(places: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """How many of the ascending places lie among each text's tokens."""
    return np.diff(np.searchsorted(places, tokens))


def align_texts(docs: DataFrame, key: str = "doc_id", text: str = "text", tokenizer_dir: str | None = None) -> DataFrame:
    """One row per group: ``key``, its ``number`` in the text, and the ids of both tokenizers in it."""
    kind = docs.schema[key].dataType
    schema = T.StructType([T.StructField(key, kind), T.StructField("number", T.LongType())] + [T.StructField(n, T.ArrayType(T.LongType())) for n in ("ids_a", "ids_b")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(tokenizer_dir)
        for batch in batches:
            for keys, texts in blocks(batch):
                found = aligner.align(texts)
                groups = _per_text(found.cuts_a, found.tokens_a + 1)
                begins = np.cumsum(groups) - groups
                lists = [pa.LargeListArray.from_arrays(np.append(0, cuts), ids).cast(pa.list_(pa.int64())) for cuts, ids in ((found.cuts_a, found.ids_a), (found.cuts_b, found.ids_b))]
                columns = [pa.array(keys, batch.column(0).type).take(pa.array(np.repeat(np.arange(len(keys)), groups))), pa.array(np.arange(len(found.cuts_a)) - np.repeat(begins, groups))]
                yield pa.RecordBatch.from_arrays([*columns, *lists], schema.names)

    return docs.select(F.col(f"`{key}`"), F.col(f"`{text}`").cast("string")).mapInArrow(run, schema)


class GroupWriter:
    """Writes the groups of texts as ``a1,a2|b1;a3|b2``."""

    def __init__(self, vocabulary: int = 1 << 16):
        self._size = vocabulary
        self._written = [b"%d%c" % (i, sign) for sign in b",|;" for i in range(vocabulary)]

    def write(self, block: Block) -> Iterator[bytes]:
        after_a, after_b = np.zeros(len(block.ids_a), np.int64), np.zeros(len(block.ids_b), np.int64)
        after_a[block.cuts_a - 1], after_b[block.cuts_b - 1] = 1, 2
        group_a = np.cumsum(after_a) - after_a
        group_b = (np.cumsum(after_b) - after_b) // 2
        order = np.empty(len(after_a) + len(after_b), np.int64)
        order[np.arange(len(after_a)) + np.append(0, block.cuts_b)[group_a]] = block.ids_a + after_a * self._size
        order[np.arange(len(after_b)) + np.append(block.cuts_a, 0)[group_b]] = block.ids_b + after_b * self._size
        ends = (block.tokens_a + block.tokens_b).tolist()
        for begin, end in zip(ends, ends[1:]):
            yield b"".join(map(self._written.__getitem__, order[begin:end].tolist()))[:-1]


_COUNTS = ("n_a", "n_b", "n_groups", "n_links")


def _postings(tokenizer_dir: str | None):
    """Per document its numbers and written groups; per block and linked pair of ids, who holds it how often.

    A posting is the document's place in its block and the number of links, as two 32-bit numbers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, writer = Aligner(tokenizer_dir), GroupWriter()
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for keys, texts in blocks(batch):
                found = aligner.align(texts)
                n = len(texts)
                numbers = [np.diff(found.tokens_a), np.diff(found.tokens_b), _per_text(found.cuts_a, found.tokens_a + 1), _per_text(found.links[:, 0], found.tokens_a)]
                nothing = [pa.nulls(n, pa.int64()), pa.nulls(n, pa.binary())]
                columns = [pa.array(np.full(n, number)), pa.array(np.arange(n)), pa.array(keys, batch.column(0).type), *map(pa.array, numbers), pa.array(list(writer.write(found)), pa.binary()), *nothing]
                yield pa.RecordBatch.from_arrays(columns, ["block", "place", "doc_id", *_COUNTS, "groups", "pair", "postings"])
                pairs = (found.ids_a[found.links[:, 0]] << 16) + found.ids_b[found.links[:, 1]]
                holders, times = np.unique(pairs * n + np.repeat(np.arange(n), numbers[3]), return_counts=True)
                pairs, begins = np.unique(holders // n, return_index=True)
                packed = np.stack([holders % n, times], axis=1).astype("<u4").tobytes()
                offsets = pa.array(np.append(begins, len(holders)) * 8, pa.int32())
                postings = pa.Array.from_buffers(pa.binary(), len(pairs), [None, offsets.buffers()[1], pa.py_buffer(packed)])
                nothing = [pa.nulls(len(pairs), t) for t in (pa.int64(), batch.column(0).type, *[pa.int64()] * 4, pa.binary())]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(pairs), number)), *nothing, pa.array(pairs), postings], ["block", "place", "doc_id", *_COUNTS, "groups", "pair", "postings"])
                number += 1

    return run


def _sum_by_place(key: tuple, rows: pa.Table) -> pa.Table:
    """Of one block, each document's links that are its ids' most frequent, and the counts of all its links."""
    raw = rows["postings"].to_pylist()
    postings = np.frombuffer(b"".join(raw), "<u4").reshape(-1, 2).astype(np.int64)
    sizes = np.array([len(r) // 8 for r in raw])
    size = int(postings[:, 0].max()) + 1
    best, total = np.zeros(size, np.int64), np.zeros(size, np.int64)
    np.add.at(best, postings[:, 0], postings[:, 1] * np.repeat(rows["is_best"].to_numpy().astype(np.int64), sizes))
    np.add.at(total, postings[:, 0], postings[:, 1] * np.repeat(rows["holders"].to_numpy(), sizes))
    return pa.table({"block": np.full(size, key[0].as_py()), "place": np.arange(size), "n_best": best, "count_sum": total})


def link_statistics(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document the numbers of tokens, groups and links, and how common its links are in the corpus.

    A pair of ids counts once for each document that links it.  Documents travel in blocks: a pair
    that many documents of a block share is one row, and each row of a hot pair may go elsewhere.
    ``docs`` has the columns ``doc_id`` and ``text``.
    """
    numbers = ", ".join(f"{c} long" for c in _COUNTS)
    kind = docs.schema["doc_id"].dataType.simpleString()
    found = docs.select("doc_id", F.col("text").cast("string")).mapInArrow(_postings(tokenizer_dir), f"block long, place long, doc_id {kind}, {numbers}, groups binary, pair long, postings binary")
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).when(F.col("pair").isNull(), "")
    found = stage(found.withColumn("groups_sha256", digest).drop("groups"), "links")
    postings = found.where("pair is not null").select("block", "pair", "postings")
    holders = postings.groupBy("pair").agg(F.expr("sum(octet_length(postings) div 8)").alias("holders"))
    holders = stage(holders.withColumn("id_a", F.expr("pair div 65536")), "pairs")
    most = holders.groupBy("id_a").agg(F.max("holders").alias("most"))
    rated = holders.join(most, "id_a").select("pair", "holders", (F.col("holders") == F.col("most")).alias("is_best"))
    sums = postings.join(rated.hint("merge"), "pair").groupBy("block").applyInArrow(_sum_by_place, "block long, place long, n_best long, count_sum long")
    return (
        found.where("pair is null")
        .join(sums, ["block", "place"], "left")
        .select("doc_id", *_COUNTS, F.coalesce("n_best", F.lit(0)).alias("n_best"), F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256")
    )


def aligned_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The alignment of both tokenizers on every document, in numbers and as a digest of its groups."""
    session.prepare(spark)
    return link_statistics(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
