"""Language identification: multinomial logistic regression on character n-grams.

TF-IDF rows of 1- to 3-grams train one weight vector per language with
follow-the-regularised-leader steps, whose elastic net keeps the weights sparse.
A temperature fitted on examples that training did not see makes the winning
probability an honest score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from randflow.llm.doc_batches import with_text_results
from randflow.llm.examples import LONGEST, examples_of_each, only_chunk
from randflow.llm.ngrams import NgramSpace, inverse_frequencies, tf_idf

UNDETERMINED = "und"
# Labelled documents used for training, about so many and the same in every run: all languages
# get the same share, and even among hundreds each gets LEAST_EXAMPLES if it has them.
EXAMPLES = 4000
LEAST_EXAMPLES = 40
MOST_REPEATS = 50
SPACE = NgramSpace(bits=13, longest=3, lower=True)


def softmax(logits: np.ndarray) -> np.ndarray:
    odds = np.exp(logits - logits.max(axis=1, keepdims=True))
    return odds / odds.sum(axis=1, keepdims=True)


def fit_ftrl(rows: np.ndarray, labels: np.ndarray, steps: np.ndarray, classes: int, epochs: int = 3, rate: float = 0.5,
             l1: float = 0.002, l2: float = 0.01, seed: int = 1) -> np.ndarray:
    """Weights (slots by classes) by per-coordinate FTRL-proximal steps, one for each row named in ``steps``."""
    sums = np.zeros((rows.shape[1], classes))
    squares = np.zeros_like(sums)
    target = np.eye(classes)

    def weights(at: np.ndarray) -> np.ndarray:
        z = sums[at]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - l1, 0)
        return -shrunk / ((1 + np.sqrt(squares[at])) / rate + l2)

    order = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in order.permutation(steps):
            at = np.flatnonzero(rows[i])
            values, own = rows[i, at], weights(at)
            step = np.outer(values, softmax((values @ own)[None])[0] - target[labels[i]])
            grown = squares[at] + step ** 2
            sums[at] += step - (np.sqrt(grown) - np.sqrt(squares[at])) / rate * own
            squares[at] = grown
    return weights(np.arange(rows.shape[1])).astype(np.float32)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the logits under which the labels are likeliest."""
    tried = np.exp(np.linspace(np.log(0.02), np.log(20), 120))
    chosen = np.arange(len(labels)), labels
    losses = [-np.log(np.maximum(softmax(logits / t)[chosen], 1e-12)).mean() for t in tried]
    return float(tried[int(np.argmin(losses))])


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, texts: pa.Array) -> tuple[list[str], list[float]]:
        names, scores = [], []
        for block in SPACE.blocks(texts):
            odds = softmax(tf_idf(block, self.idf) @ self.weights / self.temperature)
            best = odds.argmax(axis=1)
            names += [self.languages[i] for i in best]
            scores += odds[np.arange(len(best)), best].astype(float).tolist()
        for i, text in enumerate(texts):
            if not any(map(str.isalpha, text.as_py() or "")):
                names[i], scores[i] = UNDETERMINED, 0.0
        return names, scores


def fit_language_model(texts: pa.Array, languages: list[str], idf: np.ndarray) -> LanguageModel | None:
    """Train on four fifths of each language's examples and calibrate on the rest.

    Languages with few examples are read more often, so that none is drowned out.
    """
    names = sorted(set(languages))
    if not names:
        return None
    rows = np.concatenate([tf_idf(b, idf) for b in SPACE.blocks(texts)])
    labels = np.array([names.index(x) for x in languages])
    nth = np.zeros(len(labels), np.int64)
    for name in range(len(names)):
        own = labels == name
        nth[own] = np.arange(own.sum())
    aside = nth % 5 == 4
    counts = np.bincount(labels[~aside])
    steps = np.repeat(np.flatnonzero(~aside), np.minimum(counts.max() // counts, MOST_REPEATS)[labels[~aside]])
    weights = fit_ftrl(rows, labels, steps, len(names))
    temperature = fit_temperature(rows[aside] @ weights, labels[aside]) if aside.any() else 1.0
    return LanguageModel(names, idf, weights, temperature)


def identify_languages(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text",
                       lang_col: str = "lang") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every document.

    The model and its n-gram frequencies come from rows where ``learn`` holds
    and ``lang_col`` is not null; predictions see the whole text and nothing else. A text that is null
    or has no letter gets ``und`` and 0, as does every text if there are no
    examples. Returns ``doc`` (the input row as a struct) and both columns.
    Repeated rows and null ids get their own rows; an empty table gives none.
    """
    known = docs.where(learn & F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"), F.xxhash64(id_col).alias("place"))
    idf = inverse_frequencies(known, SPACE)
    examples = examples_of_each(known.where(F.length("text") <= LONGEST), "lang", EXAMPLES, LEAST_EXAMPLES)
    model = docs.sparkSession.sparkContext.broadcast(fit_language_model(
        only_chunk(examples.column("text")), examples.column("lang").to_pylist(), idf))

    def predict(texts: pa.Array) -> dict[str, pa.Array]:
        names, scores = model.value.predict(texts) if model.value else ([UNDETERMINED] * len(texts), [0.0] * len(texts))
        return {"lang_pred": pa.array(names, pa.string()), "score": pa.array(scores, pa.float64())}

    return with_text_results(docs, text_col, predict, "lang_pred string, score double")
