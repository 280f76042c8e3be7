"""Judge URLs by fixed rules, and by how good the pages of their path template have proved.

The paths of a host form a tree with one level per segment.  A segment that carries less than
``LITERAL_SHARE`` of its parent branch varies from page to page and becomes a wildcard, unless it has
``ENOUGH_LABELS`` or ``ENOUGH_PAGES`` of its own: such a section is judged by itself, however many
pages its host has.  Branches below the same parent whose labels don't tell them apart are merged.
A branch is then blocked if its share of good labels, drawn towards that of its host and of all
hosts, is below ``MIN_PURITY``.

The tree grows for as long as some branch has ``MIN_LITERAL`` pages; below smaller branches all further
segments are wildcards.  A round reads only the pages that go on.  Counts are combined before they are shuffled, and what the
pages are joined with is stored first, so that a host with a third of all pages can be split.

Null URLs and those without ``://`` have an empty host and path.  Repeated rows are judged each
time, an empty table gives an empty result, and pages without labels get their host's verdict.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffweave import session
from staffweave.llm.staging import stage

#: Domain and path prefix with what becomes of it; the longest that fits decides.
RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
LITERAL_SHARE = 0.02
MIN_LITERAL = 10
ENOUGH_LABELS = 10
ENOUGH_PAGES = 1000
#: Standard errors within which a branch counts as similar to its siblings.
SIMILAR = 2.0
#: Labels that a parent's share counts for.
PRIOR_LABELS = 10
MIN_PURITY = 0.5


def host_of(url: Column) -> Column:
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule for the host or a domain above it whose path begins the URL's path."""
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        domain, _, prefix = rule.partition("/")
        inside = (host == domain) | host.endswith("." + domain)
        fits.append(F.when(inside & path.startswith("/" + prefix), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _shrunk(good: str, labelled: str, towards: Column) -> Column:
    return (F.col(good) + PRIOR_LABELS * towards) / (F.col(labelled) + PRIOR_LABELS)


def path_templates(urls: DataFrame) -> DataFrame:
    """Add ``template`` to rows with ``host``, ``path`` and a label ``good`` that is 1, 0 or null."""
    split = F.split(F.expr("substring(coalesce(path, ''), 2)"), "/", -1)
    pages = stage(urls.withColumns({"_segments": split, "template": F.lit("")}), "url-segments")
    branch = ["host", "template"]
    ended, level = [], 0
    while True:
        pages = pages.withColumn("_name", F.get("_segments", F.lit(level)))
        counts = [F.count(F.lit(1)).alias("n"), F.count("good").alias("labelled")]
        names = stage(pages.groupBy(*branch, "_name").agg(*counts), "url-names")
        parents = stage(names.groupBy(*branch).agg(F.sum("n").alias("total")), "url-parents")
        if (parents.agg(F.max("total")).first()[0] or 0) < MIN_LITERAL:
            break
        literal = stage(
            names.where(f"n >= {MIN_LITERAL}")
            .join(parents, branch)
            .where(f"n >= {LITERAL_SHARE} * total or labelled >= {ENOUGH_LABELS} or n >= {ENOUGH_PAGES}")
            .select(*branch, "_name", F.col("_name").alias("_literal")),
            "url-literals",
        )
        longer = F.concat("template", F.lit("/" if level else ""), F.coalesce("_literal", F.lit("*")))
        pages = stage(pages.join(literal, [*branch, "_name"], "left").withColumn("template", longer).drop("_name", "_literal"), "url-templates")
        level += 1
        ended.append(pages.where(F.size("_segments") <= level))
        pages = pages.where(F.size("_segments") > level)
    wildcards = F.expr(f"repeat('/*', size(_segments) - {level})")
    templates = pages.drop("_name").withColumn("template", F.concat("template", wildcards if level else F.substring(wildcards, 2, 2**31 - 1)))
    for part in ended:
        templates = templates.unionByName(part)
    return templates.drop("_segments")


def judge_templates(pages: DataFrame) -> DataFrame:
    """Per ``host`` and ``template``: pages, labels, the ``purity`` of its merged branch and the ``verdict``.

    ``pages`` has one row per page and a column ``good`` that is 1, 0 or null.
    """
    counts = [F.count(F.lit(1)).alias("pages"), F.count("good").alias("labelled"), F.coalesce(F.sum("good"), F.lit(0)).alias("good")]
    branches = stage(pages.groupBy("host", "template").agg(*counts), "url-branches")
    sums = [F.sum("labelled").alias("labelled"), F.sum("good").alias("good")]
    everywhere = branches.agg(*sums).first()
    overall = ((everywhere["good"] or 0) + 1) / ((everywhere["labelled"] or 0) + 2)
    hosts = stage(branches.groupBy("host").agg(*sums).select("host", _shrunk("good", "labelled", F.lit(overall)).alias("host_purity")), "url-hosts")
    parent = F.regexp_replace("template", "[^/]*$", "")
    siblings = stage(
        branches.groupBy("host", parent.alias("parent")).agg(*sums).select("host", "parent", F.expr("(good + 1) / (labelled + 2)").alias("pooled")),
        "url-siblings",
    )
    compared = branches.withColumn("parent", parent).join(siblings, ["host", "parent"])
    similar = f"labelled = 0 or abs(good / labelled - pooled) <= {SIMILAR} * sqrt(pooled * (1 - pooled) / labelled)"
    named = stage(compared.withColumn("branch", F.when(F.expr(similar), F.concat("parent", F.lit("~"))).otherwise(F.col("template"))), "url-compared")
    merged = stage(named.groupBy("host", "branch").agg(*sums), "url-merged").join(hosts, "host")
    purity = merged.select("host", "branch", _shrunk("good", "labelled", F.col("host_purity")).alias("purity"))
    return (
        named.join(stage(purity, "url-purity"), ["host", "branch"])
        .withColumn("verdict", F.when(F.col("purity") < MIN_PURITY, "block").otherwise("allow"))
        .select("host", "template", "branch", "pages", "labelled", "purity", "verdict")
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Host, path, rule and verdict for every page; a page is labelled by the document its path names."""
    session.prepare(spark)
    url = F.col("url")
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", host_of(url).alias("host"), path_of(url).alias("path"))
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").groupBy("doc_id").agg(F.max("quality").cast("int").alias("good"))
    named = F.regexp_extract("path", r"/(\d{1,18})(?:[./]|$)", 1).try_cast("long")
    pages = path_templates(pages.withColumn("doc_id", named).join(labels, "doc_id", "left"))
    templates = stage(judge_templates(pages).select("host", "template", "purity", "verdict"), "url-verdicts")
    rule = matching_rule(F.col("host"), F.col("path"), RULES)
    ruled = F.coalesce(*[F.when(F.col("rule") == name, F.lit(verdict)) for name, verdict in RULES.items()])
    return (
        pages.join(templates, ["host", "template"])
        .withColumn("rule", rule)
        .select("page_id", "host", "path", "rule", F.coalesce(ruled, F.col("verdict")).alias("verdict"), "template", "purity")
    )
