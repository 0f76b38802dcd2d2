"""Quality scores by nearest neighbours in a latent semantic space.

TF-IDF rows of character n-grams (case and punctuation kept) are projected on
the leading singular vectors of labelled examples. Every document is compared
with every labelled vector, block by block, and the labels of the nearest vote
with their similarity as weight.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from randflow.llm.doc_batches import with_text_results
from randflow.llm.examples import labelled_examples, only_chunk
from randflow.llm.ngrams import NgramSpace, inverse_frequencies, tf_idf
from randflow.session import shared_dir

EXAMPLES = 4000           # labelled documents, the same in every run; their vectors are broadcast
DIMENSIONS = 64
NEIGHBOURS = 15
SHARPNESS = 8             # power of the similarity in a vote
SPACE = NgramSpace(bits=12, longest=3, lower=False, echoes=True)


@dataclass
class NeighbourVote:
    idf: np.ndarray
    axes: np.ndarray       # slots by dimensions
    vectors: np.ndarray    # labelled documents by dimensions, of length 1
    labels: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        """Share of the vote for label 1, for each text."""
        found = [np.zeros(0)]
        for block in SPACE.blocks(texts):
            near = project(block, self.idf, self.axes) @ self.vectors.T
            count = min(NEIGHBOURS, near.shape[1])
            best = np.argpartition(near, near.shape[1] - count, axis=1)[:, -count:]
            vote = np.maximum(np.take_along_axis(near, best, axis=1), 1e-3) ** SHARPNESS
            found.append((vote * self.labels[best]).sum(axis=1) / vote.sum(axis=1))
        return np.concatenate(found)


def project(counts: np.ndarray, idf: np.ndarray, axes: np.ndarray) -> np.ndarray:
    flat = tf_idf(counts, idf) @ axes
    return flat / np.maximum(np.linalg.norm(flat, axis=1, keepdims=True), 1e-12)


def fit_votes(texts: pa.Array, labels: np.ndarray, idf: np.ndarray) -> NeighbourVote | None:
    """Latent axes by a randomised singular value decomposition of the examples."""
    if not len(labels):
        return None
    rows = np.concatenate([tf_idf(b, idf) for b in SPACE.blocks(texts)])
    wide = rows.T @ (rows @ np.random.default_rng(2).normal(size=(rows.shape[1], DIMENSIONS + 16)).astype(np.float32))
    for _ in range(4):
        wide = rows.T @ (rows @ np.linalg.qr(wide)[0])
    basis = np.linalg.qr(wide)[0]
    right = np.linalg.svd(rows @ basis, full_matrices=False)[2]
    axes = (basis @ right.T)[:, :DIMENSIONS].astype(np.float32)
    flat = rows @ axes
    return NeighbourVote(idf, axes, flat / np.maximum(np.linalg.norm(flat, axis=1, keepdims=True), 1e-12),
                         labels.astype(np.float32))


def score_quality(docs: DataFrame, labels: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality") -> DataFrame:
    """Score every document from 0 to 1; higher means label 1 is likelier.

    ``labels`` holds ``id_col`` and ``label_col`` (0 or 1; null is ignored).
    Only documents where ``learn`` holds teach the model. Returns ``doc`` (the
    input row as a struct) and ``score``. Null and empty texts are scored like
    any others; without examples every score is 0.5. Repeated rows and null ids
    get their own rows; an empty table gives none.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    idf = inverse_frequencies(docs.select(F.col(text_col).alias("text")), SPACE)
    examples = labelled_examples(docs, labels, learn, id_col, text_col, label_col, EXAMPLES, each=False)
    model = spark.sparkContext.broadcast(fit_votes(only_chunk(examples.column("text")), examples.column("label").to_numpy(), idf))

    def score(texts: pa.Array) -> dict[str, pa.Array]:
        scores = model.value.score(texts) if model.value else np.full(len(texts), 0.5)
        return {"score": pa.array(scores.astype(np.float64))}

    return with_text_results(docs, text_col, score, "score double")
