"""Text quality by a vote of the most similar labelled documents.

Texts become vectors of term shares: pairs of neighbouring bytes, and words
that repeat the word before them. A singular value decomposition of a labelled
sample turns these into a few latent dimensions. Every document is compared
with all labelled vectors by exact cosine products, in blocks, and the nearest
ones vote with the weight of their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regfin.llm.labelled import labelled_sample, part_of, score_texts
from regfin.llm.texts import id_and_text, read_documents, slices, text_buffer
from regfin.llm.words import mix, word_hashes

TERMS = 1024
PAIR_TERM = (mix(np.arange(1 << 16, dtype=np.uint64), 3) % np.uint64(TERMS)).astype(np.int32)


def term_shares(texts: pa.Array) -> np.ndarray:
    """Damped share of each term in each text; the last term is a repeated word."""
    data, offsets = text_buffer(texts)
    out = np.zeros((len(texts), TERMS + 1), np.float32)
    if len(data) == 0:
        return out
    pairs = PAIR_TERM[data[:-1].astype(np.int32) << 8 | data[1:]]
    hashes, _, words = word_hashes(data, offsets)
    again = np.concatenate([[False], hashes[1:] == hashes[:-1]])
    for i, (a, b) in enumerate(zip(offsets.tolist(), offsets[1:].tolist())):
        if b - a > 1:
            out[i, :TERMS] = np.bincount(pairs[a:b - 1], minlength=TERMS) / (b - a - 1)
        if words[i + 1] - words[i] > 1:
            out[i, TERMS] = again[words[i] + 1:words[i + 1]].mean()
    return np.sqrt(out)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


@dataclass
class QualityModel:
    latent: np.ndarray  # terms x dimensions
    vectors: np.ndarray  # unit vectors of the labelled documents
    labels: np.ndarray
    neighbours: int
    block: int = 512

    def score(self, texts: pa.Array) -> np.ndarray:
        out = np.empty(len(texts))
        for start in range(0, len(texts), self.block):
            found = _unit(term_shares(texts.slice(start, self.block)) @ self.latent)
            out[start:start + self.block] = self.vote(found)
        return out

    def vote(self, vectors: np.ndarray) -> np.ndarray:
        k = min(self.neighbours, len(self.labels))
        if k == 0:
            return np.full(len(vectors), 0.5)
        likeness = vectors @ self.vectors.T
        nearest = np.argpartition(-likeness, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(likeness, nearest, axis=1), 1e-3).astype(float) ** 8
        return np.clip((weight * self.labels[nearest]).sum(axis=1) / weight.sum(axis=1), 0, 1)


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", usable=None, max_rows: int = 6_000,
                dimensions: int = 32, neighbours: int = 15) -> QualityModel:
    """Learn latent dimensions from at most ``max_rows`` labelled documents,
    which then also vote. Without labelled rows every text scores 0.5."""

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, max_rows=512):
            shares = term_shares(part.column("text"))
            yield pa.record_batch({"label": part.column("label"), "shares": pa.array([x.tobytes() for x in shares], pa.binary())})

    sample = labelled_sample(docs, labels, label, F.lit(True) if usable is None else usable, max_rows)
    rows = sample.mapInArrow(prepare, "label int, shares binary").toPandas()
    shares = np.frombuffer(b"".join(rows["shares"]), np.float32).reshape(-1, TERMS + 1)
    # Singular vectors of the sample are eigenvectors of its term products.
    latent = np.linalg.eigh(shares.T @ shares)[1][:, ::-1][:, :dimensions]
    return QualityModel(latent, _unit(shares @ latent), rows["label"].to_numpy(float), neighbours)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """All columns of ``docs`` and ``quality``, from 0 to 1; a NULL text
    counts as empty. A column of that name is replaced."""
    return docs.withColumn("quality", score_texts(docs.sparkSession, model)("text"))


def scored_documents(spark: SparkSession, root: str, threshold: float = 0.3) -> DataFrame:
    """Quality of all documents; a fifth of the labels is held out."""
    docs, held_out = read_documents(spark, root), part_of(F.col("doc_id"), 5) == 0
    model = fit_quality(docs, spark.read.parquet(f"{root.rstrip('/')}/labels.parquet"), usable=~held_out)
    return (score_quality(id_and_text(docs), model)
            .select("doc_id", held_out.alias("held_out"), F.col("quality").alias("score"),
                    (F.col("quality") >= threshold).cast("int").alias("predicted")))
