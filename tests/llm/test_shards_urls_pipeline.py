"""Shards, URL verdicts and the corpus pipeline on small made-up rows."""

from __future__ import annotations

import random
from pyspark.sql import functions as F

from staffweave.llm import kd_shards, url_templates


def test_shards_are_even_and_slots_have_no_gaps(spark):
    rng = random.Random(12)
    rows = [(rng.choice([i, 7]), rng.choice(["hot", "hot", f"s{i}", None]), rng.randint(16, 4000)) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    placed = kd_shards.assign_shards(docs, 7, ("source", "size"), "size", "doc_id").collect()
    sizes, slots = [0] * 7, [[] for _ in range(7)]
    for r in placed:
        sizes[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert len(placed) == 3000 and max(sizes) - min(sizes) < 0.02 * sum(sizes)
    assert all(sorted(s) == list(range(len(s))) for s in slots)


def test_few_or_no_rows_are_sharded(spark):
    docs = spark.createDataFrame([(1, "a", 16), (1, "a", 16)], "doc_id long, source string, size long")
    assert kd_shards.assign_shards(docs, 5, ("source",), "size", "doc_id").count() == 2
    assert kd_shards.assign_shards(docs.limit(0), 5, ("source",), "size", "doc_id").count() == 0


def test_values_with_a_common_prefix_stay_apart(spark):
    rows = [(i, f"collection-{i % 8}", float(i % 4 - 2) * 1e12, 16) for i in range(1600)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, score double, size long")
    for dimension, groups in (("source", 8), ("score", 4)):
        placed = kd_shards.assign_shards(docs, groups, (dimension,), "size", "doc_id")
        assert set(placed.columns) == {*docs.columns, "shard", "slot"}
        # A cut may miss its place by a few rows, so nearly all rows of a value share a shard.
        largest = placed.groupBy(dimension, "shard").count().groupBy(dimension).agg(F.max("count").alias("n"))
        assert min(r["n"] for r in largest.collect()) >= 0.97 * 1600 / groups


def test_odd_numbers_are_sharded(spark):
    rows = [(i, value, 16) for i, value in enumerate([None, float("nan"), float("inf"), -float("inf"), 1.7e308, -1.7e308, 0.0] * 9)]
    placed = kd_shards.assign_shards(spark.createDataFrame(rows, "doc_id long, score double, size long"), 3, ("score",), "size", "doc_id")
    assert sorted(r["count"] for r in placed.groupBy("shard").count().collect()) == [21, 21, 21]


def test_hosts_paths_and_longest_rules(spark):
    urls = {
        "https://A.Example.ORG/es/1?x": ("a.example.org", "/es/1", "example.org/es/"),
        "http://example.org/en/12#a": ("example.org", "/en/12", "example.org/en/1"),
        "http://example.org/en/2": ("example.org", "/en/2", "org/"),
        "http://notorg/en/2": ("notorg", "/en/2", None),
        "x://b.com/fr/": ("b.com", "/fr/", "com/fr/"),
        "http://example.org": ("example.org", "", None),
        "no scheme": ("", "", None),
        None: ("", "", None),
    }
    table = spark.createDataFrame([(u,) for u in urls], "url string").select("url", url_templates.host_of(F.col("url")).alias("h"), url_templates.path_of(F.col("url")).alias("p"))
    found = table.withColumn("r", url_templates.matching_rule(F.col("h"), F.col("p"), url_templates.RULES)).collect()
    assert {r["url"]: (r["h"], r["p"], r["r"]) for r in found} == urls


def test_templates_of_bad_pages_are_blocked(spark):
    rows = [("h", f"/news/{i}", int(i % 10 > 0)) for i in range(200)] + [("h", f"/spam/{i}/x", int(i % 10 == 0)) for i in range(200)] + [("", "", None)]
    pages = url_templates.path_templates(spark.createDataFrame(rows, "host string, path string, good int"))
    found = {r["template"]: r["verdict"] for r in url_templates.judge_templates(pages).collect()}
    assert found["news/*"] == "allow" and found["spam/*/x"] == "block" and len(found) == 3


def test_a_small_section_of_a_large_host_is_judged_by_itself(spark):
    rows = [("h", f"/s{s}/{i}", int(s != 7)) for s in range(100) for i in range(20)]
    rows += [("h", f"/s1/{part}/{i}", int(part != "ads")) for part in ("ads", "text") for i in range(20)]
    rows += [("h", f"/s2/{part}/{i}", 1) for part in ("ads", "text") for i in range(20)]
    pages = url_templates.path_templates(spark.createDataFrame(rows, "host string, path string, good int"))
    found = {r["template"]: r["verdict"] for r in url_templates.judge_templates(pages).collect()}
    assert {t for t, verdict in found.items() if verdict == "block"} == {"s7/*", "s1/ads/*"}
    assert found["s2/ads/*"] == "allow" and len(found) == 104


def test_a_bad_section_deep_in_the_tree_is_blocked(spark):
    rows = [("h", f"/a/b/c/d/{part}/{i}/{i}", int(part != "bad"), "n") for part in ("bad", "fine") for i in range(40)] + [("g", "/x/" * 300, None, None), ("g", None, 1, None)]
    urls = spark.createDataFrame(rows, "host string, path string, good int, name string")
    pages = url_templates.path_templates(urls)
    assert set(pages.columns) == {*urls.columns, "template"} and pages.count() == len(rows)
    found = {r["template"]: r["verdict"] for r in url_templates.judge_templates(pages).collect()}
    assert found["a/b/c/d/bad/*/*"] == "block" and found["a/b/c/d/fine/*/*"] == "allow" and len(found) == 4
    assert url_templates.path_templates(urls.limit(0)).count() == 0
