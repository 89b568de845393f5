"""Toxicity scores that do not depend on which group of people a text names.

A logistic model on words and word beginnings is fitted to labelled texts.
Where a labelled text names a group of people, a copy that names another one
is made, and any difference between the two scores is penalised. A word such
as the name of a religion that happens to be frequent in toxic examples then
gains no weight, and neutral mentions stay unflagged.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regfin.llm.labelled import labelled_sample, part_of, score_texts
from regfin.llm.texts import id_and_text, read_documents, slices, text_buffer
from regfin.llm.words import MARKS, mix, word_hashes
from regfin.session import staged

#: Groups of words for people that can stand for each other in a sentence.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("female", "male"), ("girls", "boys"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("gay", "lesbian", "bisexual", "transgender", "heterosexual"),
    ("black", "white", "asian", "african", "european", "latino", "arab"),
    ("immigrants", "refugees", "citizens"), ("old", "young"), ("disabled", "blind", "deaf"),
)
FEATURE_BITS = 18
PREFIX_BYTES = 6


@dataclass
class ToxicityModel:
    columns: np.ndarray  # column of each feature, -1 for those not used
    weights: np.ndarray  # one per column, and the constant

    def score(self, texts: pa.Array) -> np.ndarray:
        k = len(self.weights) - 1
        return _logistic(word_rates(texts, self.columns, k) @ self.weights[:k] + self.weights[k])


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def word_rates(texts: pa.Array, columns: np.ndarray, k: int) -> np.ndarray:
    """Occurrences per hundred words of the features in use, damped and
    bounded: one row per text, one column per feature."""
    features, rows, words = word_features(texts)
    column = columns[features]
    used = column >= 0
    counts = np.bincount(rows[used] * k + column[used], minlength=len(texts) * k).reshape(len(texts), k)
    return np.minimum(np.sqrt(100 * counts / np.maximum(words, 1)[:, None]), 3)


def word_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every word and every word's first bytes as a feature number, the row of
    each, and the number of words of each row."""
    data, offsets = text_buffer(texts)
    hashes, starts, bounds = word_hashes(data, offsets, MARKS)
    padded = np.concatenate([data, np.zeros(PREFIX_BYTES, np.uint8)])
    prefix, alive = np.zeros(len(starts), np.uint64), np.ones(len(starts), bool)
    for k in range(PREFIX_BYTES):
        letter = padded[starts + k]
        alive &= ~MARKS[letter]
        letter = letter + 32 * ((letter >= 65) & (letter <= 90)).astype(np.uint8)
        prefix = prefix * np.uint64(257) + np.where(alive, letter, 0).astype(np.uint64)
    words = np.diff(bounds)
    rows = np.repeat(np.arange(len(words)), words)
    features = np.concatenate([hashes, mix(prefix, 7)]) >> np.uint64(64 - FEATURE_BITS)
    return features.astype(np.int64), np.concatenate([rows, rows]), words


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", usable=None, max_rows: int = 12_000,
                 features: int = 300, least_docs: int = 5, fairness: float = 30.0,
                 identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS) -> ToxicityModel:
    """Fit the model on at most ``max_rows`` labelled documents.

    The ``features`` words that differ most between the classes count, if in
    at least ``least_docs`` documents. ``fairness`` weighs the penalty on score
    changes between a text and its copy with other ``identity_terms``. Without
    labelled rows of both classes every text scores the share of label 1.
    """
    swap = {a.lower(): group[(i + 1) % len(group)] for group in identity_terms for i, a in enumerate(group)}
    named = re.compile(r"\b(?:" + "|".join(map(re.escape, swap)) + r")\b", re.IGNORECASE) if swap else re.compile(r"(?!)")

    sample = staged(labelled_sample(docs, labels, label, F.lit(True) if usable is None else usable, max_rows), "toxicity-sample")
    n, ones = sample.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    columns = np.full(1 << FEATURE_BITS, -1, np.int64)
    if not 0 < ones < n:
        share = (ones + 0.5) / (n + 1)
        return ToxicityModel(columns, np.array([np.log(share / (1 - share))]))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found, rows, _ = word_features(part.column("text"))
            pairs = np.unique(rows << FEATURE_BITS | found)
            toxic = np.asarray(part.column("label"))[pairs >> FEATURE_BITS]
            found = pairs & ((1 << FEATURE_BITS) - 1)
            held, toxic = np.bincount(found), np.bincount(found, toxic)
            used = np.flatnonzero(held)
            yield pa.record_batch({"feature": pa.array(used), "held": pa.array(held[used]), "toxic": pa.array(toxic[used].astype(np.int64))})

    counts = sample.mapInArrow(count, "feature long, held long, toxic long").groupBy("feature").agg(F.sum("held").alias("held"), F.sum("toxic").alias("toxic"))
    difference = F.abs(F.col("toxic") / ones - (F.col("held") - F.col("toxic")) / (n - ones)) / F.sqrt(F.col("held") + 1)
    best = [r["feature"] for r in counts.where(F.col("held") >= least_docs).orderBy(difference.desc(), "feature").limit(features).collect()]
    columns[best], k = np.arange(len(best)), len(best)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        binary = lambda x: pa.array([row.astype("<f4").tobytes() for row in x], pa.binary())
        for part in slices(batches):
            texts = part.column("text").to_pylist()
            other = pa.array([named.sub(lambda m: swap[m[0].lower()], t) if named.search(t) else None for t in texts], pa.string())
            rates = word_rates(part.column("text"), columns, k)
            change = binary(rates - word_rates(other, columns, k))
            yield pa.record_batch({"label": part.column("label"), "rates": binary(rates),
                                   "change": pa.array([c if o else None for c, o in zip(change.to_pylist(), other.is_valid().to_pylist(), strict=True)], pa.binary())})

    rows = sample.mapInArrow(measure, "label int, rates binary, change binary").toPandas()
    table = lambda column: np.frombuffer(b"".join(column), "<f4").reshape(len(column), k)
    toxic, x = rows["label"].to_numpy(float), np.append(table(rows["rates"]), np.ones((len(rows), 1), np.float32), axis=1)
    change = table(rows["change"].dropna())
    change = np.append(change, np.zeros((len(change), 1), np.float32), axis=1)
    ridge = np.diag(np.append(np.full(k, 3.0), 1e-3)) + fairness * change.T @ change
    weights = np.zeros(k + 1)
    for _ in range(15):
        p = _logistic(x @ weights)
        slope = x.T @ (p - toxic) + ridge @ weights
        weights -= np.linalg.solve((x * np.maximum(p * (1 - p), 1e-4)[:, None]).T @ x + ridge, slope)
    return ToxicityModel(columns, weights)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """All columns of ``docs`` and ``toxicity``, from 0 to 1; a NULL text
    counts as empty. A column of that name is replaced."""
    return docs.withColumn("toxicity", score_texts(docs.sparkSession, model)("text"))


def scored_documents(spark: SparkSession, root: str, threshold: float = 0.3) -> DataFrame:
    """Toxicity of all documents; every fourth part of the labels is held out."""
    docs, held_out = read_documents(spark, root), part_of(F.col("doc_id"), 4) == 2
    model = fit_toxicity(docs, spark.read.parquet(f"{root.rstrip('/')}/labels.parquet"), usable=~held_out)
    return (score_toxicity(id_and_text(docs), model)
            .select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
                    (F.col("toxicity") >= threshold).cast("int").alias("predicted")))
