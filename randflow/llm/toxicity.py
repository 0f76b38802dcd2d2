"""Toxicity scores from a bidirectional gated recurrent network, trained in numpy.

Each word enters the network as a few numbers: how much the whole word, and how
much the most telling of its character n-grams of each length, speak for a toxic
document. The character inputs recognise inflected forms that training never
saw, and terms inside a clause written without spaces. The network reads
overlapping windows in both directions, pools them by attention, and a document
is as toxic as its worst window.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from randflow.llm.doc_batches import with_text_results
from randflow.llm.examples import labelled_examples, only_chunk
from randflow.llm.text_arrays import CHUNK_BYTES, TextChunk, Words, find_words, ngram_hashes, text_chunks, word_hashes
from randflow.session import shared_dir

WINDOW, STRIDE = 32, 16
HIDDEN = 8
NGRAMS = (2, 3, 4, 5, 6)         # characters of the n-grams, one input for each length
INPUTS = 1 + len(NGRAMS)
SLOTS = 1 << 18
MET_BITS = 18
BLOCK = 512                      # windows scored together
EXAMPLES = 2500                  # labelled documents of each class, the same in every run
FOLDS = 4
SHRINK = 3.0
THRESHOLD = 0.7                  # score from which a document counts as toxic
# ASCII characters other than letters and digits end a word.
_BREAK = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
# So do punctuation and spaces beyond ASCII; there are none from U+20000 on.
_ENDS_WORD = np.array([unicodedata.category(chr(c))[0] in "PZ" or chr(c).isspace() for c in range(0x20000)] + [False])


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Tokens:
    """Slots of the words of consecutive documents and of their n-grams, and each document's range of words."""

    slots: np.ndarray
    grams: list[tuple[np.ndarray, np.ndarray]]     # for each length: slots, and where each word's begin
    bounds: np.ndarray

    def by_document(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each input, its slots and the document of each."""
        docs = np.arange(len(self.bounds) - 1)
        yield self.slots, np.repeat(docs, np.diff(self.bounds))
        for slots, begins in self.grams:
            yield slots, np.repeat(docs, np.diff(begins[self.bounds]))


def _spaced(chunk: TextChunk) -> TextChunk:
    """The chunk with spaces in place of the bytes of punctuation and spaces beyond ASCII."""
    at = np.flatnonzero(chunk.data >= 0xC0)
    size = 2 + (chunk.data[at] >= 0xE0) + (chunk.data[at] >= 0xF0)
    point = chunk.data[at].astype(np.int64) & (0x7F >> size)
    for place in range(1, 4):
        more = size > place
        point[more] = point[more] << 6 | chunk.data[at[more] + place] & 0x3F
    ends = _ENDS_WORD[np.minimum(point, len(_ENDS_WORD) - 1)]
    at, size, data = at[ends], size[ends], chunk.data.copy()
    for place in range(4):
        data[at[size > place] + place] = 32
    return replace(chunk, data=data)


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(46)).astype(np.int32)


def tokens_of(texts: pa.Array) -> Iterator[Tokens]:
    for chunk in map(_spaced, text_chunks(texts)):
        words = find_words(chunk, _BREAK)
        yield Tokens(_slots(word_hashes(chunk, words)),
                     [(_slots(hashes), begins) for hashes, begins in ngram_hashes(chunk, words, NGRAMS)], words.bounds)


def passages(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Texts in order with their places; a long one in passages that have its windows between them.

    So memory does not grow with the longest text.
    """
    long = np.flatnonzero(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False) > CHUNK_BYTES)
    first = 0
    for place in long.tolist():
        yield first, texts[first:place]
        data, at = texts[place].as_buffer(), 0
        while at < len(data):
            size = CHUNK_BYTES
            while True:
                # Cut between characters, and read on while the passage has too few words for a window.
                end = at + size
                while end < len(data) and data[end] & 0xC0 == 0x80:
                    end += 1
                chunk = next(text_chunks(pa.array([data[at:end].to_pybytes()])))
                words = find_words(_spaced(chunk), _BREAK)
                whole = len(words.starts) - 1
                if end >= len(data) or whole >= WINDOW:
                    break
                size *= 2
            if end >= len(data):
                yield place, pa.array([data[at:].to_pybytes()])
                break
            count = (whole - WINDOW) // STRIDE + 1
            yield place, pa.array([data[at:at + int(words.ends[(count - 1) * STRIDE + WINDOW - 1])].to_pybytes()])
            at += int(words.starts[count * STRIDE])
        first = place + 1
    yield first, texts[first:]


def windows(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and lengths of all windows, and their documents. A text without words has one empty window."""
    sizes = np.diff(bounds)
    counts = np.maximum(-(-(sizes - WINDOW) // STRIDE), 0) + 1
    owner = np.repeat(np.arange(len(sizes)), counts)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = bounds[owner] + place * STRIDE
    return starts, np.minimum(bounds[owner + 1] - starts, WINDOW), owner


@dataclass
class Network:
    """Weights of both directions, the attention and the output."""

    p: dict[str, np.ndarray] = field(default_factory=dict)

    @classmethod
    def start(cls, seed: int = 3) -> "Network":
        rng, wide = np.random.default_rng(seed), 2 * HIDDEN + INPUTS
        p = {}
        for way in "fb":
            p |= {f"W{way}": rng.normal(size=(INPUTS, 3 * HIDDEN)) * 0.3, f"U{way}": rng.normal(size=(HIDDEN, 3 * HIDDEN)) * 0.3,
                  f"c{way}": np.zeros(3 * HIDDEN)}
        p |= {"attend": rng.normal(size=wide) * 0.1 + np.r_[np.zeros(2 * HIDDEN), np.ones(INPUTS)],
              "out": rng.normal(size=wide) * 0.1, "bias": np.full(1, -1.0)}
        return cls({k: v.astype(np.float32) for k, v in p.items()})

    def _read(self, way: str, x: np.ndarray, mask: np.ndarray, trace: list | None) -> np.ndarray:
        """States after each word; past the end of a window the state stays."""
        steps, size = x.shape[:2]
        given = x @ self.p[f"W{way}"] + self.p[f"c{way}"]
        inner, h = self.p[f"U{way}"], np.zeros((size, HIDDEN), np.float32)
        states = np.empty((steps, size, HIDDEN), np.float32)
        for t in range(steps) if way == "f" else range(steps - 1, -1, -1):
            own = h @ inner
            gates = sigmoid(given[t, :, :2 * HIDDEN] + own[:, :2 * HIDDEN])
            reset, keep = gates[:, :HIDDEN], gates[:, HIDDEN:]
            new = np.tanh(given[t, :, 2 * HIDDEN:] + reset * own[:, 2 * HIDDEN:])
            following = np.where(mask[t, :, None], new + keep * (h - new), h)
            if trace is not None:
                trace.append((t, h, own, reset, keep, new))
            states[t] = h = following
        return states

    def logits(self, x: np.ndarray, lengths: np.ndarray, trace: dict | None = None) -> np.ndarray:
        """``x``: words by windows by inputs."""
        mask = np.arange(len(x))[:, None] < lengths
        ways = {way: [] if trace is not None else None for way in "fb"}
        rows = np.concatenate([self._read("f", x, mask, ways["f"]), self._read("b", x, mask, ways["b"]), x], axis=2)
        weight = np.where(mask, rows @ self.p["attend"], -1e9)
        weight = np.exp(weight - weight.max(axis=0)) * mask
        weight /= np.maximum(weight.sum(axis=0), 1e-9)
        pooled = np.einsum("tb,tbd->bd", weight, rows)
        if trace is not None:
            trace |= {"rows": rows, "weight": weight, "pooled": pooled, "mask": mask, "x": x, **ways}
        return pooled @ self.p["out"] + self.p["bias"][0]

    def scores(self, x: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The same as ``logits``, for ``x`` as words by inputs by windows.

        The windows stand side by side in memory, so that each step works on
        long rows, and of each state only its weight and its part in the output stay.
        """
        mask, size = np.arange(len(x))[:, None] < lengths, 2 * HIDDEN
        ends = np.stack([self.p["attend"], self.p["out"]])
        found = ends[:, size:] @ x
        for way, first in (("f", 0), ("b", HIDDEN)):
            # A sigmoid is half a tanh of half its argument, and half more.
            half = np.r_[np.full(size, 0.5), np.ones(HIDDEN)].astype(np.float32)[:, None]
            given = (self.p[f"W{way}"].T * half) @ x + self.p[f"c{way}"][:, None] * half
            inner, end = self.p[f"U{way}"].T * half, ends[:, first:first + HIDDEN]
            h = np.zeros((HIDDEN, x.shape[2]), np.float32)
            for t in range(len(x)) if way == "f" else range(len(x) - 1, -1, -1):
                own = inner @ h
                gates = np.tanh(given[t, :size] + own[:size])
                gates *= 0.5
                gates += 0.5
                new = np.tanh(given[t, size:] + gates[:HIDDEN] * own[size:])
                h -= new
                h *= gates[HIDDEN:]
                h += new
                if way == "b":
                    h *= mask[t]    # before the end of its window nothing was read yet
                found[t] += end @ h
        weight = np.where(mask, found[:, 0], -1e9)
        weight = np.exp(weight - weight.max(axis=0)) * mask
        return (weight * found[:, 1]).sum(axis=0) / np.maximum(weight.sum(axis=0), 1e-9) + self.p["bias"][0]

    def gradients(self, trace: dict, error: np.ndarray) -> dict[str, np.ndarray]:
        """Derivatives of the loss, given its derivative by each window's logit."""
        rows, weight, x = trace["rows"], trace["weight"], trace["x"]
        back = error[:, None] * self.p["out"]
        by_weight = np.einsum("tbd,bd->tb", rows, back)
        by_score = weight * (by_weight - (weight * by_weight).sum(axis=0))
        by_rows = weight[:, :, None] * back + by_score[:, :, None] * self.p["attend"]
        found = {"out": trace["pooled"].T @ error, "bias": error.sum(keepdims=True),
                 "attend": np.einsum("tb,tbd->d", by_score, rows)}
        for way, first in (("f", 0), ("b", HIDDEN)):
            inner, later = self.p[f"U{way}"], np.zeros((x.shape[1], HIDDEN), np.float32)
            by_inner, by_given = np.zeros_like(inner), np.zeros((*x.shape[:2], 3 * HIDDEN), np.float32)
            for t, h, own, reset, keep, new in reversed(trace[way]):
                total = later + by_rows[t, :, first:first + HIDDEN]
                live = trace["mask"][t, :, None]
                step = total * live
                by_new = step * (1 - keep) * (1 - new * new)
                by_keep = step * (h - new) * keep * (1 - keep)
                by_reset = by_new * own[:, 2 * HIDDEN:] * reset * (1 - reset)
                by_given[t] = np.concatenate([by_reset, by_keep, by_new], axis=1)
                by_own = np.concatenate([by_reset, by_keep, by_new * reset], axis=1)
                by_inner += h.T @ by_own
                later = total * ~live + step * keep + by_own @ inner.T
            found |= {f"U{way}": by_inner, f"c{way}": by_given.sum(axis=(0, 1)),
                      f"W{way}": np.einsum("tbi,tbj->ij", x, by_given)}
        return found


def train(x: np.ndarray, lengths: np.ndarray, labels: np.ndarray, epochs: int = 12, batch: int = 256) -> Network:
    """Adam steps on the windows, both classes weighing the same."""
    net, rng = Network.start(), np.random.default_rng(4)
    mean = {k: np.zeros_like(v) for k, v in net.p.items()}
    square = {k: np.zeros_like(v) for k, v in net.p.items()}
    balance = np.where(labels == 1, 0.5 / max(labels.mean(), 1e-6), 0.5 / max(1 - labels.mean(), 1e-6))
    turn = 0
    for _ in range(max(epochs, -(-300 * batch // max(len(labels), 1)) if len(labels) < 25 * batch else epochs)):
        order = rng.permutation(len(labels))
        for start in range(0, len(order), batch):
            at, trace = order[start:start + batch], {}
            chance = sigmoid(net.logits(x[:, at], lengths[at], trace))
            error = ((chance - labels[at]) * balance[at] / len(at)).astype(np.float32)
            turn += 1
            for name, slope in net.gradients(trace, error).items():
                slope = slope + 1e-4 * net.p[name]
                mean[name] += 0.1 * (slope - mean[name])
                square[name] += 0.01 * (slope * slope - square[name])
                rate = 0.01 * np.sqrt(1 - 0.99 ** turn) / (1 - 0.9 ** turn)
                net.p[name] -= (rate * mean[name] / (np.sqrt(square[name]) + 1e-7)).astype(np.float32)
    return net


def evidence(toxic: np.ndarray, clean: np.ndarray, share: float) -> np.ndarray:
    """Log of how much likelier a document with the slot is toxic; 0 for unseen slots."""
    return np.log((toxic + SHRINK * share) / (toxic + clean + SHRINK) / share).astype(np.float32)


@dataclass
class ToxicityModel:
    table: np.ndarray      # inputs by slots
    net: Network
    shift: float = 0.0
    met: np.ndarray | None = None      # hashes of words met lately, and their inputs
    kept: np.ndarray | None = None

    def inputs_of(self, chunk: TextChunk, words: Words) -> np.ndarray:
        """Inputs by words, and zeros for the places after the last one.

        Most words of a text were met before, so the inputs of recent ones are
        kept, in a table that does not grow.
        """
        if self.met is None:
            self.met, self.kept = np.zeros(1 << MET_BITS, np.uint64), np.zeros((INPUTS, 1 << MET_BITS), np.float32)
            self.met[0] = 1 << 63     # belongs elsewhere, so that each place starts with a word it cannot hold
        hashes = word_hashes(chunk, words)
        place = (hashes >> np.uint64(64 - MET_BITS)).astype(np.int64)
        new = np.flatnonzero(self.met[place] != hashes)
        unmet = Words(words.starts[new], words.ends[new], np.array([0, len(new)]))
        grams = [(_slots(found), begins) for found, begins in ngram_hashes(chunk, unmet, NGRAMS)] if len(new) else []
        own = gather(self.table, Tokens(_slots(hashes[new]), grams, unmet.bounds))[:len(new)].T
        found = np.zeros((INPUTS, len(hashes) + WINDOW), np.float32)
        for row, kept, fresh in zip(found, self.kept, own, strict=True):
            row[:len(hashes)] = kept[place]
            row[new] = fresh
        last = len(new) - 1 - np.unique(place[new][::-1], return_index=True)[1]
        self.met[place[new[last]]], self.kept[:, place[new[last]]] = hashes[new[last]], own[:, last]
        return found

    def worst(self, chunk: TextChunk) -> np.ndarray:
        """Each document's highest window logit."""
        words = find_words(chunk, _BREAK)
        starts, lengths, owner = windows(words.bounds)
        inputs = self.inputs_of(chunk, words)
        found = np.empty(len(starts), np.float32)
        for first in range(0, len(starts), BLOCK):
            part = slice(first, first + BLOCK)
            places = starts[part] + np.arange(WINDOW)[:, None]
            found[part] = self.net.scores(np.stack([row[places] for row in inputs], axis=1), lengths[part])
        return np.maximum.reduceat(found, np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]]))

    def score(self, texts: pa.Array) -> np.ndarray:
        found = np.full(len(texts), -np.inf)
        for first, part in passages(texts):
            for chunk in map(_spaced, text_chunks(part)):
                worst = self.worst(chunk)
                found[first:first + len(worst)] = np.maximum(found[first:first + len(worst)], worst)
                first += len(worst)
        return sigmoid(found - self.shift)


def gather(table: np.ndarray, tokens: Tokens) -> np.ndarray:
    """Inputs of all words, and zeros for the places after the last one."""
    words = len(tokens.slots)
    found = np.zeros((words + WINDOW, INPUTS), np.float32)
    if words:
        found[:words, 0] = table[0][tokens.slots]
        for i, (slots, begins) in enumerate(tokens.grams, 1):
            found[:words, i] = np.maximum.reduceat(table[i][slots], begins[:-1])
    return found


def in_windows(inputs: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return inputs[starts + np.arange(WINDOW)[:, None]]


def fit_toxicity(texts: pa.Array, labels: np.ndarray) -> ToxicityModel | None:
    """Train on labelled documents.

    The inputs of a training document come from the other folds, so they are as
    telling as those of a new text. Of a toxic document the window with the
    strongest evidence counts; of a clean one its strongest and its first.
    """
    if not 0 < labels.sum() < len(labels):
        return None
    share, fold = float(labels.mean()), np.arange(len(labels)) % FOLDS
    seen = np.zeros((2, FOLDS, INPUTS, SLOTS), np.float32)
    bounds = [np.zeros(1, np.int64)]
    first = 0
    for tokens in tokens_of(texts):
        for i, (slots, owner) in enumerate(tokens.by_document()):
            pairs = np.unique(owner * SLOTS + slots)
            doc, slot = first + pairs // SLOTS, pairs % SLOTS
            np.add.at(seen, (labels[doc], fold[doc], i, slot), 1)
        first += len(tokens.bounds) - 1
        bounds.append(tokens.bounds[1:] + bounds[-1][-1])
    bounds = np.concatenate(bounds)
    whole = seen.sum(axis=1)
    starts, lengths, own = windows(bounds)
    # The tables of all folds stand side by side, and each document reads its own.
    rest = np.concatenate([evidence(*(whole - seen[:, k])[::-1], share) for k in range(FOLDS)], axis=1)
    del seen
    inputs = np.zeros((bounds[-1] + WINDOW, INPUTS), np.float32)
    first = 0
    for tokens in tokens_of(texts):
        moved = [slots + SLOTS * fold[first + owner] for slots, owner in tokens.by_document()]
        tokens = replace(tokens, slots=moved[0], grams=[(m, begins) for m, (_, begins) in zip(moved[1:], tokens.grams, strict=True)])
        inputs[bounds[first]:bounds[first] + len(tokens.slots)] = gather(rest, tokens)[:len(tokens.slots)]
        first += len(tokens.bounds) - 1
    del rest
    strength = sum(np.maximum(inputs[:, i], 0) for i in range(INPUTS)) ** 2
    sums = np.concatenate([[0], np.cumsum(strength, dtype=np.float64)])
    total = sums[starts + lengths] - sums[starts]
    order = np.lexsort((-total, own))
    strongest = order[np.flatnonzero(np.r_[True, own[order][1:] != own[order][:-1]])]
    leading = np.flatnonzero(np.r_[True, own[1:] != own[:-1]])
    chosen = np.concatenate([strongest, leading[labels[own[leading]] == 0]])
    net = train(in_windows(inputs, starts[chosen]), lengths[chosen], labels[own[chosen]])

    # The threshold goes where the documents themselves separate best.
    model = ToxicityModel(evidence(whole[1], whole[0], share), net)
    found = np.concatenate([net.logits(in_windows(inputs, starts[i:i + 2048]), lengths[i:i + 2048])
                            for i in range(0, len(starts), 2048)])
    worst = np.maximum.reduceat(found, leading)
    order = np.argsort(worst)
    toxic = labels[order]
    wrong = np.concatenate([[0], np.cumsum(toxic / toxic.sum())]) + np.concatenate(
        [np.cumsum(((1 - toxic) / (1 - toxic).sum())[::-1])[::-1], [0]]) * 3
    best = np.flatnonzero(wrong <= wrong.min() + 1e-9)
    edges = np.concatenate([[worst[order[0]] - 1], worst[order], [worst[order[-1]] + 1]])
    model.shift = float((edges[best[0]] + edges[best[-1] + 1]) / 2 - np.log(THRESHOLD / (1 - THRESHOLD)))
    return model


def score_toxicity(docs: DataFrame, labels: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic") -> DataFrame:
    """Score every whole document from 0 to 1; from THRESHOLD on it counts as toxic.

    ``labels`` holds ``id_col`` and ``label_col`` (0 or 1; null is ignored).
    Only documents where ``learn`` holds teach the model. Returns ``doc`` (the
    input row as a struct) and ``score``. Null and empty texts are scored as a
    window without words; without examples of both classes every score is 0.
    Repeated rows and null ids get their own rows; an empty table gives none.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    examples = labelled_examples(docs, labels, learn, id_col, text_col, label_col, EXAMPLES, each=True)
    model = spark.sparkContext.broadcast(fit_toxicity(only_chunk(examples.column("text")),
                                                      examples.column("label").to_numpy().astype(np.int64)))

    def score(texts: pa.Array) -> dict[str, pa.Array]:
        scores = model.value.score(texts) if model.value else np.zeros(len(texts))
        return {"score": pa.array(scores.astype(np.float64))}

    return with_text_results(docs, text_col, score, "score double")
