"""Ranked search against a plain program that scores every document, on texts made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from staffweave.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return ["".join(c.lower() if "A" <= c <= "Z" else c for c in term) for term in TERM.findall(text or "")]


def plain_ranking(docs, items, top):
    found = [(i, Counter(plain_terms(t))) for i, t in docs]
    lengths = [c.total() for _, c in found]
    n_docs, n_terms = sum(n > 0 for n in lengths), sum(lengths)
    holders = Counter(term for _, c in found for term in c)
    for item in dict.fromkeys(i for i, _ in items):
        own = {term for i, text in items if i == item for term in plain_terms(text)}
        scores = []
        for (doc, counts), n in zip(found, lengths):
            m = 50 + 50 * n * n_docs // max(n_terms, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1))) * (1_000_000_000 * counts[t] // (1000 * counts[t] + 20 * m)) for t in own if counts[t])
            if score:
                scores.append((-score, math.inf if doc is None else doc))
        for rank, (score, doc) in enumerate(sorted(scores)[:top], 1):
            yield item, rank, None if doc == math.inf else doc, -score


@pytest.mark.parametrize(("cells", "at_once"), [(1 << 23, 50_000), (500, 40)])
def test_ranking_equals_a_plain_program(spark, monkeypatch, cells, at_once):
    monkeypatch.setattr(ranked_search, "CELLS", cells)
    monkeypatch.setattr(ranked_search, "TERMS_AT_ONCE", at_once)
    rng = random.Random(5)
    words = ["the", "The", "of", "Éa", "éa", "x1", "中文", "a-b", "don't", "\x85", *(f"w{i}" for i in range(30))]
    text = lambda n: rng.choice([" ", "\n", "--"]).join(rng.choices(words, k=n))
    docs = [(i, text(rng.randint(0, 40))) for i in range(150)]
    docs += [(None, text(9)), (3, None), (200, ""), *[(300 + i, "the w1 w2 w3") for i in range(40)], (301, "the w1 w2 w3")]
    common = text(6)
    items = [*[(i, f"{common} {text(5)}") for i in range(8)], (8, None), (9, "absent"), (0, "w1"), (10, "w1 w2 w3"), (None, "w4 w5")]
    found = ranked_search.best_documents(
        spark.createDataFrame(docs, "doc_id long, text string").withColumn("id", ranked_search.F.lit("x")).repartition(5),
        spark.createDataFrame(items, "item_id long, text string"),
        top=20,
    )
    key = lambda row: (row[0] is None, row[0] or 0, row[1])
    assert sorted(map(tuple, found.collect()), key=key) == sorted(plain_ranking(docs, items, 20), key=key)


def test_shared_sums_add_up_to_the_queries():
    rng = random.Random(2)
    queries = [set(rng.sample(range(60), rng.randint(0, 25))) | {1, 2, 3} for _ in range(30)]
    sums = ranked_search.share_terms(queries, 60)
    held = [{t for q in queries for t in q if sums.leaf[t] == node} for node in range(sums.n_leaves)]
    for a, b in sums.joins:
        assert not held[a] & held[b]
        held.append(held[a] | held[b])
    assert [set().union(*(held[n] for n in nodes)) for nodes in sums.queries] == queries
    assert sum(map(len, sums.queries)) + len(sums.joins) < sum(map(len, queries))


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "words")], "item_id long, text string")
    assert ranked_search.best_documents(docs.limit(0), items).count() == 0
    assert ranked_search.best_documents(docs, items.limit(0)).count() == 0
    assert ranked_search.best_documents(docs, items).count() == 1
