"""Toxic documents and the sentences that make them so, learnt from document labels alone.

A document is a bag of sentences.  Each sentence gets the probability of being toxic from its
words, and the document is toxic unless all of its sentences are clean (noisy-or):
``1 - (1 - leak) * prod(1 - p)``.  The weights are fitted so that this agrees with the labels, which
leaves the blame with the sentences that tell toxic documents from clean ones.

Length alone is no evidence.  Sentences without a telling word don't enter the product; ``leak``, one
probability for each document, stands for toxicity that no word tells.  Sentences that are rather
clean than toxic can't add up either: the worst of them stands in for ``leak`` if it is higher.

Features are words and their first letters, kept where a likelihood-ratio test ties them to the
label; the ``MAX_FEATURES`` that are most in excess among toxic documents are tested.  The fit uses at most ``SAMPLE`` labelled documents of either kind, chosen by a hash of their
key; only their counts per feature and the few kept features of each sentence leave the executors.
Every document is then scored as a whole.

A null or empty text is one sentence without evidence.  Rows with a null label are not learnt from.
Without labels of both kinds every score is the share of toxic labels.  Repeated rows are scored
each time, an empty table gives an empty result, and columns of the documents are kept.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

SAMPLE = 3000
MAX_FEATURES = 20_000
#: Chi-squared value (one degree of freedom) from which a feature is kept.
MIN_EVIDENCE = 15.0
PREFIXES = range(3, 7)

_SENTENCE = re.compile(r"[.!?\n]+")
_EDGES = " \t\r\n,;:\"'()[]{}<>*#$%&|-_"
_RESULT = T.StructType(
    [
        T.StructField("score", T.DoubleType()),
        T.StructField("offending", T.ArrayType(T.StructType([T.StructField("sentence", T.StringType()), T.StructField("score", T.DoubleType())]))),
    ]
)


def sentences(text: str) -> list[str]:
    return [s for s in _SENTENCE.split(text) if s and not s.isspace()]


def word_features(word: str) -> list[str]:
    """The lower-cased word without its edges' punctuation, and its first letters."""
    word = word.lower().strip(_EDGES)
    return ["=" + word, *(word[:n] for n in PREFIXES if len(word) >= n)] if word else []


def evidence(toxic: int, clean: int, n_toxic: int, n_clean: int) -> float:
    """Likelihood-ratio statistic of a feature that is commoner in toxic documents, otherwise 0."""
    if toxic * n_clean <= clean * n_toxic:
        return 0.0
    total, n = toxic + clean, n_toxic + n_clean
    cells = ((toxic, n_toxic * total / n), (clean, n_clean * total / n), (n_toxic - toxic, n_toxic * (n - total) / n), (n_clean - clean, n_clean * (n - total) / n))
    return 2 * sum(seen * np.log(seen / expected) for seen, expected in cells if seen)


@dataclass
class SentenceModel:
    """Log-odds: ``leak`` of a document without evidence, ``bias`` plus its words' weights of a sentence."""

    leak: float
    bias: float
    weights: dict[str, float]

    def word_weights(self) -> dict[str, float]:
        """A dictionary that works out a word's weight when it is first asked for."""
        return _WordWeights(self.weights)

    def score(self, text: str, words: dict[str, float]) -> tuple[float, list[tuple[str, float]]]:
        """The document's score and its sentences that are rather toxic than not."""
        slight, clean, offending = 1 / (1 + np.exp(-self.leak)), 1.0, []
        for sentence in sentences(text):
            weight = sum(map(words.__getitem__, sentence.split()))
            if not weight:
                continue
            toxic = 1 / (1 + np.exp(-self.bias - weight))
            if toxic < 0.5:
                slight = max(slight, toxic)
            else:
                clean *= 1 - toxic
                offending.append((sentence.strip(), float(toxic)))
        return float(1 - clean * (1 - slight)), offending


class _WordWeights(dict):
    def __init__(self, features: dict[str, float], remembered: int = 500_000):
        super().__init__()
        self._features, self._remembered = features, remembered

    def __missing__(self, word: str) -> float:
        weight = sum(self._features.get(feature, 0.0) for feature in word_features(word))
        if len(self) < self._remembered:
            self[word] = weight
        return weight


def fit(bags: list[tuple[int, list[list[int]]]], n_features: int, steps: int = 400, penalty: float = 1e-4) -> tuple[float, float, np.ndarray]:
    """Leak, bias and weights under which noisy-or scores agree best with the labels.

    A bag is a document's label and the features of those sentences that have any.
    """
    labels = np.array([label for label, _ in bags], float)
    told = [(document, features) for document, (_, found) in enumerate(bags) for features in found]
    document = np.array([d for d, _ in told], int)
    sentence = np.repeat(np.arange(len(told)), [len(f) for _, f in told])
    feature = np.array([f for _, found in told for f in found], int)
    value = np.concatenate([[-4.0, -4.0], np.full(n_features, 0.5)])
    mean, square = np.zeros_like(value), np.zeros_like(value)
    for step in range(1, steps + 1):
        odds = value[1] + np.bincount(sentence, value[2:][feature], len(told))
        toxic, idle = 1 / (1 + np.exp(-odds)), 1 / (1 + np.exp(-value[0]))
        log_clean = np.bincount(document, np.log1p(-np.minimum(toxic, 1 - 1e-12)), len(bags)) + np.log1p(-idle)
        score = np.maximum(-np.expm1(log_clean), 1e-12)
        # Raising a sentence's log-odds by d changes its document's loss by p * (1 - label / score) * d.
        pull = (1 - labels / score) / len(labels)
        by_sentence = pull[document] * toxic
        by_feature = np.bincount(feature, by_sentence[sentence], n_features) + penalty * value[2:]
        slope = np.concatenate([[pull.sum() * idle, by_sentence.sum()], by_feature])
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        value -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-9)
    return float(value[0]), float(value[1]), value[2:]


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[int, Counter] = {0: Counter(), 1: Counter()}
    for batch in batches:
        for text, label in zip(batch.column(0), batch.column(1)):
            words = set((text.as_py() or "").replace(".", " ").replace("!", " ").replace("?", " ").split())
            counts[label.as_py()].update({feature for word in words for feature in word_features(word)})
    names = list(counts[0].keys() | counts[1].keys())
    yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), *(pa.array([counts[y][f] for f in names], pa.int64()) for y in (1, 0))], ["feature", "toxic", "clean"])


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic", sample: int = SAMPLE) -> SentenceModel:
    """Fit a model on documents whose label is 0 or 1."""
    known = labels.where(F.col(label).isin(0, 1)).select(key, F.col(label).cast("int").alias("_label"))
    chosen = [known.where(f"_label = {y}").orderBy(F.xxhash64(key), key).limit(sample) for y in (0, 1)]
    bags = docs.select(key, F.col(text).cast("string").alias("_text")).join(F.broadcast(chosen[0].unionByName(chosen[1])), key).select("_text", "_label")
    # At most two times ``sample`` rows: kept, as they are read twice.
    bags = bags.persist()
    sizes = dict(bags.groupBy("_label").count().collect())
    if len(sizes) < 2:
        share = min(max(sizes.get(1, 0) / max(1, sum(sizes.values())), 1e-6), 1 - 1e-6)
        bags.unpersist()
        return SentenceModel(float(np.log(share / (1 - share))), 0.0, {})
    counts = (
        bags.mapInArrow(_count_features, "feature string, toxic long, clean long")
        .groupBy("feature")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where(f"toxic > 1 and toxic * {sizes[0]} > 2 * clean * {sizes[1]}")
        .orderBy(F.expr(f"toxic - clean * {sizes[1] / sizes[0]}").desc(), "feature")
        .limit(MAX_FEATURES)
        .collect()
    )
    names = [f for f, toxic, clean in counts if evidence(toxic, clean, sizes[1], sizes[0]) >= MIN_EVIDENCE]
    numbers = {name: i for i, name in enumerate(names)}

    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for words, y in zip(batch.column(0), batch.column(1)):
                parts = sentences(words.as_py() or "")
                found = [sorted({numbers[f] for word in part.split() for f in word_features(word) if f in numbers}) for part in parts]
                rows.append({"label": y.as_py(), "found": [f for f in found if f]})
            kind = pa.schema([("label", pa.int32()), ("found", pa.list_(pa.list_(pa.int32())))])
            yield pa.RecordBatch.from_pylist(rows, kind)

    rows = bags.mapInArrow(featured, "label int, found array<array<int>>").collect()
    bags.unpersist()
    leak, bias, weights = fit([tuple(row) for row in rows], len(names))
    return SentenceModel(leak, bias, dict(zip(names, weights.tolist())))


def with_toxicity(docs: DataFrame, model: SentenceModel, text: str = "text", toxicity: str = "toxicity") -> DataFrame:
    """Add the struct column ``toxicity``: the document's ``score`` and its ``offending`` sentences."""
    words: list[dict[str, float]] = []

    @F.arrow_udf(_RESULT)
    def score(texts: pa.Array) -> pa.Array:
        if not words:
            words.append(model.word_weights())
        rows = []
        for one in texts:
            value, offending = model.score(one.as_py() or "", words[0])
            rows.append({"score": value, "offending": [{"sentence": s, "score": p} for s, p in offending]})
        return pa.array(rows, to_arrow_type(_RESULT))

    return docs.withColumn(toxicity, score.asNondeterministic()(F.col(f"`{text}`").cast("string")))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labels, with its offending sentences."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out))
    return with_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "toxicity.score",
        (F.col("toxicity.score") >= 0.5).cast("int").alias("predicted"),
        F.col("toxicity.offending.sentence").alias("offending_sentences"),
    )
