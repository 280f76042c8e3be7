"""Quality rules as a ledger: every rule is evaluated once, policies are applied later.

``build_ledger`` measures each text and stores, next to the measurements, one long whose
bit *i* says that rule *i* failed.  A policy is a versioned set of rule names; applying one,
comparing two, or asking what a single rule costs are bitwise operations on that long and
never read a text again.

Words are maximal runs of bytes other than ASCII white space.  A null or empty text has no
words and fails ``too_short``.  Rows are judged one by one, so repeated rows, ties and an
empty table need no special care, and every input column is kept beside the ledger column.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SYMBOLS = b"#*$%&|<>"

MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_upper_words",
    "n_exclamations",
)

#: Rule i owns bit i of ``failed_rules``; m stands for the measurements.  Rules are only ever
#: appended, so that stored ledgers stay readable.
RULES = (
    ("too_short", "m.n_words < 50"),
    ("repeated_windows", "100 * m.n_repeat_words > 50 * m.n_words"),
    ("symbol_heavy", "10 * m.n_symbols > m.n_words"),
    ("repeated_lines", "m.n_dup_lines > 2 and 10 * m.n_dup_lines > 3 * m.n_lines"),
    ("shouting", "10 * m.n_upper_words > 3 * m.n_words"),
    ("exclaiming", "10 * m.n_exclamations > m.n_words"),
    ("odd_word_length", "m.word_chars < 2 * m.n_words or m.word_chars > 15 * m.n_words"),
)

BASE_RULES = ("too_short", "repeated_windows")

#: Versioned policies: a document is rejected when one of the named rules failed.
POLICIES = {
    "base": BASE_RULES,
    "2026-12": tuple(name for name, _ in RULES),
}
CURRENT_POLICY = "2026-12"


def repeated_window_words(words: list[bytes], width: int = 3) -> int:
    """Words lying in a window of ``width`` words that occurs twice or more in the text."""
    windows = list(zip(*(words[i:] for i in range(width))))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    covered = upto = 0
    for start, window in enumerate(windows):
        if counts[window] > 1:
            covered += start + width - max(start, upto)
            upto = start + width
    return covered


def measure_text(text: bytes, code_points: int) -> tuple[int, ...]:
    """The measurements of one text, in the order of ``MEASURES``."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return (
        len(words),
        code_points - (len(text) - sum(map(len, words))),
        sum(text.count(symbol) for symbol in SYMBOLS),
        len(lines) - len(set(lines)),
        repeated_window_words(words),
        len(lines),
        sum(map(bytes.isupper, words)),
        text.count(b"!"),
    )


@F.arrow_udf(T.StructType([T.StructField(name, T.LongType()) for name in MEASURES]))
def _measure(texts: pa.Array) -> pa.Array:
    lengths = pc.utf8_length(texts).to_pylist()
    raw = texts.cast(pa.large_binary() if pa.types.is_large_string(texts.type) else pa.binary())
    rows = [measure_text(text.as_py() or b"", n or 0) for text, n in zip(raw, lengths)]
    columns = list(zip(*rows)) or [()] * len(MEASURES)
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], list(MEASURES))


def rule_mask(names: tuple[str, ...]) -> int:
    """The bits of the named rules."""
    bits = {name: 1 << i for i, (name, _) in enumerate(RULES)}
    return sum(bits[name] for name in set(names))


def build_ledger(docs: DataFrame, text: str = "text", ledger: str = "ledger") -> DataFrame:
    """Add the struct column ``ledger``: all measurements and the bits of the failed rules."""
    measured = docs.withColumn(ledger, _measure.asNondeterministic()(F.col(f"`{text}`").cast("string")))
    fields = ", ".join(f"m.{name}" for name in MEASURES)
    bits = " | ".join(f"if({condition}, {1 << i}L, 0L)" for i, (_, condition) in enumerate(RULES))
    return measured.withColumn(ledger, F.expr(f"struct({fields}, {bits} as failed_rules)".replace("m.", f"`{ledger}`.")))


def passes(policy: str = CURRENT_POLICY, ledger: str = "ledger"):
    """Whether no rule of the policy failed."""
    return F.col(f"`{ledger}`.failed_rules").bitwiseAND(F.lit(rule_mask(POLICIES[policy]))) == 0


def ablation(ledgers: DataFrame, policy: str = CURRENT_POLICY, ledger: str = "ledger") -> DataFrame:
    """Per rule of a policy: documents it fails, and those that only it rejects.

    Documents are first counted per combination of failed rules, so only a handful of rows
    are compared with each rule.
    """
    masked = F.col(f"`{ledger}`.failed_rules").bitwiseAND(F.lit(rule_mask(POLICIES[policy])))
    counts = ledgers.groupBy(masked.alias("bits")).agg(F.count(F.lit(1)).alias("n"))
    own = F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(rule_mask((name,))).cast("long").alias("bit")) for name in POLICIES[policy]])
    return (
        counts.select("bits", "n", F.explode(own).alias("r"))
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.sum(F.expr("if(bits & r.bit != 0, n, 0L)")).alias("n_failed"),
            F.sum(F.expr("if(bits = r.bit, n, 0L)")).alias("n_rejected_only_by_it"),
        )
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measurements, failed rules and the current policy's verdict for every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return build_ledger(docs).select(
        "doc_id",
        *[f"ledger.{name}" for name in MEASURES[:5]],
        (~passes("base")).alias("base_failed"),
        passes().alias("kept"),
        *[f"ledger.{name}" for name in MEASURES[5:]],
        "ledger.failed_rules",
    )
