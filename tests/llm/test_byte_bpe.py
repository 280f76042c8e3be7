"""Pieces, ids and decoded texts against the public tokenizer libraries, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
import regex
import tiktoken
from tokenizers import Tokenizer

from staffweave.llm import byte_bpe
from staffweave.llm.tokens import TokenEncoder
from staffweave.llm.word_scan import pieces

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ODD = ["", " ", "\n\n ", "''s 'll're 'sx 's's 1's !'s \n's  's", "x\n\n y \n", "<|endoftext|> is text", "\x00\x1c\x85", "🙂 é é 1½ 中文", "ab" * 30_000, " " * 3000 + "a"]


def random_texts(n: int) -> list[str]:
    rng = random.Random(n)
    signs = ["'", "s", "r", "e", "v", "l", "t", " ", "  ", "\n", "1", "é", "中", "!", "\x1c", "　", "A", "<|endoftext|>"]
    return ["".join(rng.choices(signs, k=rng.randint(0, 25))) for _ in range(n)]


@pytest.fixture(scope="module")
def public():
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS))
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_pieces_are_the_matches_of_the_pattern():
    texts = [*ODD, *random_texts(3000)]
    assert list(pieces(texts)) == [regex.findall(PATTERN, text) for text in texts]


def test_ids_and_round_trip_equal_the_public_library(spark, public):
    texts = [None, *ODD, *ODD, *random_texts(500)]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    rows = byte_bpe.encode_texts(docs).withColumn("back", byte_bpe.decoded("tokens.ids")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = row["text"] or ""
        ids = np.frombuffer(row["tokens"]["ids"], "<u4").tolist()
        assert ids == public.encode_ordinary(text)
        assert bytes(row["back"]) == text.encode() and row["ids"] == "kept"
        ends = np.frombuffer(row["tokens"]["ends"], "<u4")
        assert ends.tolist() == np.cumsum([len(public.decode_single_token_bytes(i)) for i in ids]).tolist()
    assert byte_bpe.encode_texts(docs.limit(0)).count() == 0


def test_document_digests(spark, public, tmp_path):
    rows = [(1, "Don't  panic"), (2, None), (2, "Don't  panic")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {(r["doc_id"], r["n_tokens"]): r for r in byte_bpe.encoded_documents(spark, str(tmp_path)).collect()}
    ids = public.encode_ordinary("Don't  panic")
    assert set(found) == {(1, len(ids)), (2, 0), (2, len(ids))}
    assert found[1, len(ids)]["ids_sha256"] == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
    assert found[1, len(ids)]["decoded_sha256"] == hashlib.sha256(b"Don't  panic").hexdigest()
    assert found[2, 0]["decoded_sha256"] == hashlib.sha256(b"").hexdigest()


@pytest.mark.parametrize("special_as_text", [False, True])
def test_remembered_words_give_the_ids_of_whole_texts(special_as_text):
    other = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    other.encode_special_tokens = special_as_text
    texts = [*ODD, *random_texts(2000)]
    found = [np.frombuffer(ids, "<u4").tolist() for ids in TokenEncoder(special_as_text=special_as_text).encode_all(texts)]
    assert found == [other.encode(text, add_special_tokens=False).ids for text in texts]
