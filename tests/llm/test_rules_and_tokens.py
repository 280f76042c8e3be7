"""Quality rules, token counts, packing and toxicity on small rows made up for the tests."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from staffweave.llm import packing, rule_ledger, separator_scan, toxic_sentences
from staffweave.llm.tokens import TokenEncoder

ODD_TEXTS = [None, "", " ", "\n\n", "one", "a b c a b c", "ünï “quotes”  two spaces\x1c", "<|endoftext|> is text", "🙂 don't 1½", "x" * 5000]


def docs_of(spark, texts):
    return spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, ledger string")


def test_measurements_of_a_text():
    text = "# a b c\n\na b c\nx <b>\na b c"
    found = dict(zip(rule_ledger.MEASURES, rule_ledger.measure_text(text.encode(), len(text))))
    assert found == {
        "n_words": 12, "word_chars": 14, "n_symbols": 3, "n_dup_lines": 1, "n_repeat_words": 9,
        "n_lines": 4, "n_upper_words": 0, "n_exclamations": 0,
    }


def test_repeated_window_words_match_a_plain_count():
    rng = random.Random(3)
    for _ in range(300):
        words = [rng.choice([b"a", b"b", b"c"]) for _ in range(rng.randint(0, 14))]
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        marked = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
        assert rule_ledger.repeated_window_words(words) == len(marked)


def test_ledger_keeps_rows_and_judges_odd_texts(spark):
    good = " ".join(f"word{i}" for i in range(60))
    rows = rule_ledger.build_ledger(docs_of(spark, [*ODD_TEXTS, good, good, good.upper()]), ledger="_l").withColumn("kept", rule_ledger.passes(ledger="_l"))
    assert [r["doc_id"] for r in rows.orderBy("doc_id").collect() if r["kept"]] == [len(ODD_TEXTS), len(ODD_TEXTS) + 1]
    assert "ledger" in rows.columns
    assert rule_ledger.build_ledger(docs_of(spark, []), ledger="_l").count() == 0


def test_ablation_counts_what_only_one_rule_rejects(spark):
    shouting = " ".join(f"WORD{i}" for i in range(60))
    rows = rule_ledger.build_ledger(docs_of(spark, ["few words", shouting, "FEW WORDS"]), ledger="_l")
    found = {r["rule"]: (r["n_failed"], r["n_rejected_only_by_it"]) for r in rule_ledger.ablation(rows, ledger="_l").collect()}
    assert found["too_short"] == (2, 1) and found["shouting"] == (2, 1)


@pytest.mark.parametrize("special_as_text", [False, True])
def test_ids_equal_the_public_tokenizer(special_as_text):
    other = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    other.encode_special_tokens = special_as_text
    encoder = TokenEncoder(special_as_text=special_as_text)
    for text in ODD_TEXTS[1:]:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == other.encode(text, add_special_tokens=False).ids


def test_special_strings_are_tokens_unless_they_count_as_text():
    text = "a<|endoftext|>"
    assert np.frombuffer(TokenEncoder().encode(text), "<u4")[-1] == 50256
    assert 50256 not in np.frombuffer(TokenEncoder(special_as_text=True).encode(text), "<u4")


@pytest.mark.parametrize("space", [" ", "\n"])
def test_long_runs_of_white_space_are_encoded(space):
    ids = np.frombuffer(TokenEncoder().encode(space * 2_000_000), "<u4")
    assert 0 < len(ids) <= 2_000_000


@pytest.mark.parametrize("block", [1, 3, 7, 100])
def test_documents_are_counted_across_blocks(spark, block):
    rng = random.Random(block)
    files, want, rows = {}, set(), []
    for file in range(4):
        lengths = [rng.choice([0, 1, 2, 9]) for _ in range(12)]
        ids = [i for n in lengths for i in [5] * n + [0]] + [5] * (file % 2)
        files[file], at = ids, 0
        for ordinal, n in enumerate(lengths):
            want.add((file, ordinal, at, n, True))
            at += n + 1
        if file % 2:
            want.add((file, len(lengths), at, 1, False))
        rows += [(file, i // block, bytearray(np.array(ids[i : i + block], "<u2").tobytes())) for i in range(0, len(ids), block)]
    counts = separator_scan.count_tokens(spark.createDataFrame(rows, "file int, block long, ids binary"), separator=0)
    assert {tuple(r) for r in counts.select("file", "ordinal", "start", "n_tokens", "terminated").collect()} == want


def test_token_files_are_read_in_blocks(spark, tmp_path):
    for name, n in (("a.bin", 25), ("b.bin", 10), ("c.bin", 0)):
        (tmp_path / name).write_bytes(np.arange(n, dtype="<u2").tobytes())
    blocks = separator_scan.read_token_files(spark, str(tmp_path), block_ids=10)
    counts = separator_scan.count_tokens(blocks, separator=9).select(F.regexp_extract("file", "[^/]*$", 0), "n_tokens", "terminated")
    assert sorted(map(tuple, counts.collect())) == [("a.bin", 9, True), ("a.bin", 15, False), ("b.bin", 9, True)]


def test_cuts_are_the_cheapest():
    rng = random.Random(1)
    for _ in range(200):
        places = np.cumsum([rng.randint(1, 6) for _ in range(rng.randint(1, 9))])
        prices = np.array([rng.randint(0, 5) for _ in places])

        def best(begin):
            options = [(10 - (p - begin) + c + best(p)) for p, c in zip(places.tolist(), prices.tolist()) if begin < p <= begin + 10]
            return 0 if begin == places[-1] else min(options)

        cuts = [0, *packing.choose_cuts(places, prices, 10, last=True)]
        price = dict(zip(places.tolist(), prices.tolist()))
        assert cuts[-1] == places[-1]
        assert sum(10 - (b - a) + price[b] for a, b in zip(cuts, cuts[1:])) == best(0)


def test_packed_pieces_give_back_every_document(spark):
    rng = random.Random(2)
    texts = [*ODD_TEXTS, *(" ".join(rng.choice(["ab", "cd.", "ef", "gh\n"]) for _ in range(rng.randint(1, 400))) for _ in range(60))]
    pieces = packing.pack(docs_of(spark, texts).drop("ledger"), window=256).collect()
    encoder, found, ends = TokenEncoder(), {}, {}
    for p in sorted(pieces, key=lambda p: (p["doc_id"], p["start"])):
        assert p["start"] == len(found.get(p["doc_id"], b"")) // 4
        found[p["doc_id"]] = found.get(p["doc_id"], b"") + bytes(p["ids"])
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == ends.get(p["sequence_id"], 0)
        ends[p["sequence_id"]] = p["offset"] + len(p["ids"]) // 4
    assert found == {i: encoder.encode(t or "") + b"\1\0\0\0" for i, t in enumerate(texts)}
    assert max(ends.values()) <= 256 and sum(ends.values()) > 0.9 * 256 * (len(ends) - 8)
    assert packing.pack(docs_of(spark, [])).count() == 0


def test_toxicity_is_learnt_and_located(spark):
    rng = random.Random(4)
    words = ["".join(rng.choice("aeioulmnrst") for _ in range(5)) for _ in range(300)]
    rows = []
    for i in range(600):
        parts = [" ".join(rng.choice(words) for _ in range(8)) for _ in range(rng.randint(1, 12))]
        toxic = i % 4 == 0
        if toxic:  # "vexo..." stands for an insult, made up for this test
            parts[rng.randrange(len(parts))] += " vexo" + rng.choice(["ra", "li", "mu"])
        rows.append((i, ". ".join(parts), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = toxic_sentences.train(table.select("doc_id", "text"), table.where(~held_out).select("doc_id", "toxic"))
    scored = toxic_sentences.with_toxicity(table, model).collect()
    tested = [r for r in scored if zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0]
    assert sum((r["toxicity"]["score"] >= 0.5) == bool(r["toxic"]) for r in tested) >= 0.97 * len(tested)
    assert all("vexo" in s["sentence"] for r in tested if r["toxic"] for s in r["toxicity"]["offending"])
    clean = ". ".join(r["text"] for r in scored if not r["toxic"]) + ". "
    texts = [clean * (1 + 20_000 // clean.count(".")), (rows[1][1] + ". ") * 5000]
    assert all(r["toxicity"]["score"] < 0.5 for r in toxic_sentences.with_toxicity(docs_of(spark, texts), model).collect())


def test_toxicity_without_labels_or_text(spark):
    table = docs_of(spark, ODD_TEXTS)
    labels = spark.createDataFrame([(0, None), (1, 0)], "doc_id long, toxic int")
    scored = toxic_sentences.with_toxicity(table, toxic_sentences.train(table, labels)).collect()
    assert len(scored) == len(ODD_TEXTS) and all(0 <= r["toxicity"]["score"] < 0.5 for r in scored)
