"""Aligned tokens against a plain program over whole texts, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from staffweave.llm import token_alignment
from staffweave.llm.tokens import byte_alphabet

ODD = [None, "", " ", "  ", "a  b ", "▁x", "<s>a<0x41>\t\n", "<|endoftext|>", "🙂 é 1½ 中文中文", "ab" * 3000, " " * 40 + "a" + " " * 17, "\x00"]


def random_texts(n: int) -> list[str]:
    rng = random.Random(n)
    signs = ["the", "ing", "un", " ", " ", "  ", "\n", "\n  ", "é", "中", "!", "'s", "12", "tokenizer", "A"]
    return ["".join(rng.choices(signs, k=rng.randint(0, 40))) for _ in range(n)]


@pytest.fixture(scope="module")
def plain():
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    byte_of = {c: i for i, c in byte_alphabet().items()}

    def spans(text):
        """Ids with the bytes they begin and end at, for both tokenizers."""
        whole, found = f" {text or ''}".encode(), []
        ids_a, ids_b = a.encode(f" {text}", add_special_tokens=False).ids if text else [], b.encode(text or "")
        bytes_a = [bytes(byte_of[c] for c in a.id_to_token(i)) for i in ids_a]
        bytes_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
        if not text or b"".join(bytes_a) != whole or b"".join(bytes_b) != whole:
            return [], []
        for ids, parts in ((ids_a, bytes_a), (ids_b, bytes_b)):
            ends = np.cumsum([len(p) for p in parts]).tolist()
            found.append(list(zip(ids, [0, *ends], ends)))
        return found

    return spans


def test_statistics_equal_a_plain_program(spark, plain, monkeypatch):
    monkeypatch.setattr(token_alignment, "BLOCK", 2000)
    texts = [*ODD, *random_texts(150), *random_texts(20), *random_texts(20)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = {r["doc_id"]: tuple(r)[1:] for r in token_alignment.link_statistics(docs).collect()}
    aligned = [plain(t) for t in texts]
    links = [[(x, y) for x, i, j in a for y, k, m in b if i < m and k < j] if len(a) < 500 else None for a, b in aligned]
    for n, (a, b) in enumerate(aligned):
        if links[n] is None:  # the long text: its tokens go together one after the other
            ends = sorted({e for _, _, e in a} | {e for _, _, e in b})
            at = lambda tokens, end: next(x for x, i, j in tokens if i < end <= j)
            links[n] = [(at(a, e), at(b, e)) for e in ends]
    holders = Counter(pair for one in links for pair in set(one))
    most: dict[int, int] = {}
    for (x, _), count in holders.items():
        most[x] = max(most.get(x, 0), count)
    for n, (a, b) in enumerate(aligned):
        groups, begin = [], 0
        for end in sorted({e for _, _, e in a} & {e for _, _, e in b}):
            groups.append("|".join(",".join(str(x) for x, i, j in side if begin <= i and j <= end) for side in (a, b)))
            begin = end
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        best = sum(holders[p] == most[p[0]] for p in links[n])
        assert found[n] == (len(a), len(b), len(groups), len(links[n]), best, sum(holders[p] for p in links[n]), digest), texts[n]


def test_groups_cover_both_token_lists(spark, plain):
    texts = [*ODD[:-3], *random_texts(30)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, number int")
    rows = token_alignment.align_texts(docs).orderBy("doc_id", "number").collect()
    for n, text in enumerate(texts):
        own = [r for r in rows if r["doc_id"] == n]
        a, b = plain(text)
        assert [i for r in own for i in r["ids_a"]] == [x for x, _, _ in a]
        assert [i for r in own for i in r["ids_b"]] == [x for x, _, _ in b]
        assert [r["number"] for r in own] == list(range(len(own)))


def test_empty_table_and_repeated_rows(spark):
    docs = spark.createDataFrame([(None, "same text"), (7, "same text"), (7, "same text")], "doc_id long, text string")
    rows = token_alignment.link_statistics(docs).collect()
    assert len(rows) == 3 and len({tuple(r)[1:] for r in rows}) == 1 and rows[0]["count_sum"] == 3 * rows[0]["n_links"]
    assert token_alignment.link_statistics(docs.limit(0)).count() == 0
