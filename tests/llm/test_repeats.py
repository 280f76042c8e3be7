"""Removal and grouping of repeated text, against plain versions on small made-up rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from staffweave.llm import benchmark_leaks, components, line_chunks, near_duplicates, repeated_strings


def docs_of(spark, texts):
    return spark.createDataFrame([(i, t, f"row {i}") for i, t in enumerate(texts)], "doc_id long, text string, row string")


def shared_passages(rng, n, words=6, length=60):
    """Texts that borrow passages from each other; a few are copies, short, empty or null."""
    vocabulary = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 5))) for _ in range(words * 20)]
    make = lambda k: " ".join(rng.choice(vocabulary) for _ in range(k))
    passages = [make(rng.randint(5, length)) for _ in range(4)]
    texts = [" ".join([make(rng.randint(0, 30)), rng.choice(passages), make(rng.randint(0, 30))]) for _ in range(n)]
    return [*texts, texts[0], texts[1] + " end", "ab" * 200, "b" + "ab" * 190, "short", "", None, None]


def without_repeats(texts, length):
    """What is left of each text, string by string."""
    seen, left = set(), []
    for text in texts:
        raw = (text or "").encode()
        strings = [raw[i : i + length] for i in range(len(raw) - length + 1)]
        gone = {i + j for i, s in enumerate(strings) if s in seen for j in range(length)}
        seen.update(strings)
        left.append((len(gone), sum(i in gone and i - 1 not in gone for i in range(len(raw))), bytes(b for i, b in enumerate(raw) if i not in gone)))
    return left


@pytest.mark.parametrize("seed, collection", [(1, 200_000), (2, 5)])
def test_repeated_strings_equal_a_plain_search(spark, monkeypatch, seed, collection):
    texts = shared_passages(random.Random(seed), 25)
    monkeypatch.setattr(repeated_strings, "COLLECTION", collection)
    rows = repeated_strings.remove_repeated_strings(docs_of(spark, texts)).collect()
    found = {r["doc_id"]: (r["left"]["n_removed"], r["left"]["n_spans"], bytes(r["left"]["text"])) for r in rows}
    assert found == dict(enumerate(without_repeats(texts, repeated_strings.LENGTH)))


def test_small_collections_find_the_same_holders():
    rng = np.random.default_rng(5)
    lines = rng.integers(97, 99, (40, repeated_strings.LINE), np.uint8)
    lines[20:] = lines[:20]
    lines[25:, :10] = 120
    ids, first, n = np.arange(40), np.zeros(40, int), np.full(40, repeated_strings.PLACES)
    found = repeated_strings.earliest_holders(lines, ids, first, n)
    for place in range(repeated_strings.PLACES):
        strings = [line[place : place + repeated_strings.LENGTH].tobytes() for line in lines]
        assert found[place].tolist() == [strings.index(s) for s in strings]


def shingle_set(text):
    words = (text or "").encode().lower().split()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def linked(texts, percent):
    """The smallest reachable row of each, by comparing all pairs."""
    sets, root = [shingle_set(t) for t in texts], list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j in range(i):
                if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                    root[i] = root[j] = min(root[i], root[j])
    return dict(enumerate(root))


@pytest.mark.parametrize("long_list, block_bytes", [(4096, 64 << 20), (4, 2000)])
def test_near_duplicates_equal_all_pairs(spark, monkeypatch, long_list, block_bytes):
    monkeypatch.setattr(near_duplicates, "MANY_BLOCKS", 2)
    rng = random.Random(7)
    texts = [None, "", "a b", "A B", "a b c"]
    for base in range(6):
        words = [f"w{rng.randint(0, 400)}" for _ in range(120)]
        for copy in range(8):
            changed = list(words)
            for _ in range(rng.randint(0, 3)):
                changed[rng.randrange(120)] = f"x{base}{copy}"
            texts.append(" ".join(changed))
    rng.shuffle(texts)
    rows = near_duplicates.near_duplicates(docs_of(spark, texts), min_similarity=85, long_list=long_list, block_bytes=block_bytes).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == linked(texts, 85)
    assert {r["doc_id"]: r["n_shingles"] for r in rows} == {i: len(shingle_set(t)) for i, t in enumerate(texts)}


def test_near_duplicates_of_nothing(spark):
    assert near_duplicates.near_duplicates(docs_of(spark, [])).count() == 0


def test_components_follow_long_chains(spark):
    order = list(range(60))
    random.Random(8).shuffle(order)
    chain = [(a, b) for a, b in zip(order, order[1:])] + [(100, 101), (100, 100)]
    found = components.components(spark.createDataFrame(chain, "a long, b long")).collect()
    assert {tuple(r) for r in found} == {(i, 0) for i in range(1, 60)} | {(101, 100)}


def test_repeated_line_runs_stay_once(spark):
    rng = random.Random(9)
    passage = [f"shared line {i}" for i in range(40)]
    own = [[f"own {d} {rng.random()}" for _ in range(12)] for d in range(5)]
    texts = ["\n".join([*own[d][: d + 1], *passage, *own[d][d + 1 :]]) for d in range(5)] + [None, "", "\n\n\n\n\n\n", "one line"]
    cleaned = line_chunks.remove_repeated_chunks(docs_of(spark, texts))
    found = {r["doc_id"]: r for r in cleaned.collect()}
    assert [found[i]["text"] for i in (0, 5, 6, 7, 8)] == [texts[i] for i in (0, 5, 6, 7, 8)]
    for d in range(1, 5):
        left = found[d]["text"].split("\n")
        assert [line for line in left if line.startswith("own")] == own[d]
        assert len(left) <= 12 + 10 and found[d]["removed_lines"] == 52 - len(left)
    assert found[3]["row"] == "row 3"


def without_repeated_runs(texts, min_words):
    """What is left of each text without runs of pairs seen before, if they have enough words."""
    seen, left = set(), []
    for text in texts:
        lines, runs = text.split("\n"), []
        for i, pair in enumerate(zip(lines, lines[1:])):
            if pair in seen:
                if runs and runs[-1][-1] == i:
                    runs[-1].append(i + 1)
                else:
                    runs.append([i, i + 1])
            seen.add(pair)
        gone = {i for run in runs if len(" ".join(lines[i] for i in run).split()) >= min_words for i in run}
        left.append(("\n".join(x for i, x in enumerate(lines) if i not in gone), len(gone)))
    return left


@pytest.mark.parametrize("min_words", [1, 10])
def test_repeated_lines_equal_a_plain_search(spark, min_words):
    rng = random.Random(14)
    passages = [[f"passage {p} line {i}" for i in range(rng.choice([2, 2, 3, 5, 30]))] for p in range(20)]
    texts = []
    for d in range(60):
        parts = [[f"own {d} {i}"] * rng.choice([1, 1, 1, 4]) + rng.choice(passages) + [""] * rng.randint(0, 2) for i in range(3)]
        texts.append("\n".join(sum(parts, [])))
    found = line_chunks.remove_repeated_chunks(docs_of(spark, texts), min_words=min_words).orderBy("doc_id").collect()
    assert [(r["text"], r["removed_lines"]) for r in found] == without_repeated_runs(texts, min_words)
    left = "\n".join(r["text"] for r in found).split("\n")
    long = [line for passage in passages if 4 * len(passage) >= min_words for line in passage]
    assert all(left.count(line) == 1 for line in long if any(line in t.split("\n") for t in texts))


def test_common_pairs_of_lines_stay(spark):
    texts = [f"Contents\n\nA text of its own, number {i}\n}}\n}}" for i in range(5)]
    found = line_chunks.remove_repeated_chunks(docs_of(spark, texts).withColumn("removed_lines", F.lit("kept"))).collect()
    assert {(r["text"], r["removed_lines"]) for r in found} == {(text, "kept") for text in texts}


def test_repeated_rows_count_as_one_document(spark):
    text = "\n".join(f"line {i}" for i in range(30))
    rows = spark.createDataFrame([(1, text), (1, text), (2, text), (None, text)], "doc_id long, text string")
    cleaned = line_chunks.remove_repeated_chunks(rows).collect()
    assert [r["removed_lines"] for r in cleaned if r["doc_id"] == 1] == [0, 0]
    assert all(r["removed_lines"] > 20 for r in cleaned if r["doc_id"] != 1)


def edit_distance_within(item, text):
    """The smallest distance of ``item`` to a part of ``text``, cell by cell."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        above, row = row, [i]
        for j, b in enumerate(text, 1):
            row.append(min(above[j] + 1, row[j - 1] + 1, above[j - 1] + (a != b)))
    return min(row)


def test_bit_parallel_distance_equals_the_table():
    rng = random.Random(10)
    for _ in range(300):
        item = "".join(rng.choice("abc") for _ in range(rng.randint(1, 12)))
        text = "".join(rng.choice("abc") for _ in range(rng.randint(0, 20)))
        assert benchmark_leaks.best_match(item, text)[0] == edit_distance_within(item, text)


def test_leaks_are_found_within_their_budget(spark):
    rng = random.Random(11)
    make = lambda n: "".join(rng.choice("abcdefg hij") for _ in range(n))
    items = [make(160) for _ in range(6)]
    edited = list(benchmark_leaks.normalized(items[2]))
    for at in range(5, 150, 20):
        edited[at] = "#"
    far = [c if i % 8 else "#" for i, c in enumerate(items[3])]
    texts = [make(300), make(90) + items[1].upper().replace(" ", "\n") + make(50), make(20) + " " + "".join(edited) + " " + make(9), "".join(far), None, ""]
    table = spark.createDataFrame([(i, t) for i, t in enumerate([*items, None, ""])], "item_id long, text string")
    found = {r["doc_id"]: [leak["item"] for leak in r["leaks"]] for r in benchmark_leaks.with_leaks(docs_of(spark, texts), table).collect()}
    assert found == {0: [], 1: [1], 2: [2], 3: [], 4: [], 5: []}
    assert benchmark_leaks.with_leaks(docs_of(spark, texts), table.limit(0)).where("size(leaks) > 0").count() == 0
