"""Toxicity classifier: subword-bag embeddings averaged into a linear softmax.

A word is the average of the embeddings of its character n-grams, so an
unseen misspelling shares most vectors with the word it disguises. A passage
of a few consecutive words is the average of its words, and a linear softmax
reads that average. A document is as toxic as its most toxic passage; a few
slurs in a long text therefore count as much as in a short one.

Embeddings and softmax are trained together in numpy on a bounded sample of
labelled texts. For scoring, the linear layer folds into the embeddings: each
n-gram keeps one number, and a whole column of texts is scored with array
operations inside the tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelake.llm.words import BETWEEN_SPACES, LOWER, Words, blocks, by_blocks

NGRAMS = (3, 4, 5)
PASSAGE_WORDS = 4
_SPACED = np.where(BETWEEN_SPACES, LOWER, 32).astype(np.uint8)


def _gram_buckets(data: np.ndarray, n: int, bits: int) -> np.ndarray:
    """The bucket of the ``n`` bytes that start at each position."""
    size = max(0, len(data) - n + 1)
    key = np.full(size, n, np.uint64)
    for k in range(n):
        key <<= np.uint64(8)
        key |= data[k : k + size]
    key *= np.uint64(0x9E3779B97F4A7C15)
    key >>= np.uint64(64 - bits)
    return key.astype(np.int32)


def _spaced(words: Words) -> np.ndarray:
    """The bytes in lower case, with one leading space: word ``i`` lies at
    starts + 1 and has a space on either side."""
    return np.concatenate([np.array([32], np.uint8), _SPACED[words.data]])


def _passage_sums(values: np.ndarray, words: Words) -> np.ndarray:
    """Sum over the passage that ends at each word; passages at the start of
    a text are shorter."""
    total = np.concatenate([[0.0], np.cumsum(values)])
    here = np.arange(len(values))
    low = np.maximum(here - PASSAGE_WORDS + 1, np.repeat(words.firsts[:-1], words.counts()))
    return total[here + 1] - total[low]


@dataclass
class ToxicityModel:
    """weights: what each n-gram bucket adds to the log-odds of a word;
    bias: the log-odds of a text without words."""

    weights: np.ndarray
    bias: float

    def _block(self, texts: pa.Array) -> pa.Array:
        words = Words(texts)
        data, bits = _spaced(words), int(len(self.weights)).bit_length() - 1
        total, grams = np.zeros(len(words)), np.zeros(len(words), np.int64)
        for n in NGRAMS:
            sums = np.concatenate([[0.0], np.cumsum(self.weights[_gram_buckets(data, n, bits)], dtype=np.float64)])
            first, last = words.starts, np.maximum(words.ends + 3 - n, words.starts)
            last = np.minimum(last, len(sums) - 1)
            total += sums[last] - sums[np.minimum(first, last)]
            grams += np.maximum(last - first, 0)
        peaks = _passage_sums(total / np.maximum(grams, 1), words) / PASSAGE_WORDS
        best = np.zeros(len(texts))
        full = words.counts() > 0
        if len(peaks):
            best[full] = np.maximum.reduceat(peaks, words.firsts[:-1][full])
        return pa.array(1 / (1 + np.exp(-np.clip(best + self.bias, -50, 50))))

    def score(self, texts: pa.Array) -> pa.Array:
        """Probability that each text is toxic; null and empty texts get the
        bias alone."""
        return by_blocks(self._block)(texts)


class _Training:
    """Labelled texts as distinct words with their n-grams, and the order in
    which the texts use them."""

    def __init__(self, texts: pa.Array, bits: int):
        grams, sizes, ids, firsts, known = [], [], [], [0], {}
        for _, part in blocks(texts):
            words = Words(part)
            data, hashes = _spaced(words), words.hashes()
            _, where, inverse = np.unique(hashes, return_index=True, return_inverse=True)
            buckets = {n: _gram_buckets(data, n, bits) for n in NGRAMS}
            own = np.empty(len(where), np.int64)
            for k, i in enumerate(where):
                word = data[words.starts[i] + 1 : words.ends[i] + 1].tobytes()
                if word not in known:
                    known[word] = len(known)
                    a, b = words.starts[i], words.ends[i]
                    found = np.concatenate([buckets[n][a : max(a, b + 3 - n)] for n in NGRAMS])
                    grams.append(found)
                    sizes.append(len(found))
                own[k] = known[word]
            ids.append(own[inverse])
            firsts.extend(words.firsts[1:] + firsts[-1])
        self.grams = np.concatenate(grams) if grams else np.zeros(0, np.int32)
        self.sizes = np.array(sizes, np.int64)
        self.offsets = np.concatenate([[0], np.cumsum(self.sizes)])
        self.ids = np.concatenate(ids) if ids else np.zeros(0, np.int64)
        self.firsts = np.array(firsts)

    def word_values(self, weights: np.ndarray) -> np.ndarray:
        return np.add.reduceat(weights[self.grams], self.offsets[:-1]) / self.sizes

    def top_passages(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and end word of each text's highest passage."""
        total = np.concatenate([[0.0], np.cumsum(values[self.ids])])
        counts = np.diff(self.firsts)
        here = np.arange(len(self.ids))
        low = np.maximum(here - PASSAGE_WORDS + 1, np.repeat(self.firsts[:-1], counts))
        sums = total[here + 1] - total[low]
        peaks = np.maximum.reduceat(sums, self.firsts[:-1])
        order = np.flatnonzero(sums == np.repeat(peaks, counts))
        text = np.searchsorted(self.firsts, order, "right") - 1
        _, first = np.unique(text, return_index=True)
        return low[order[first]], order[first] + 1


def train(
    texts: pa.Array, toxic: np.ndarray, dimensions: int = 8, bits: int = 17, steps: int = 160, rate: float = 0.3,
    decay: float = 2e-4,
) -> ToxicityModel:
    """Trains embeddings and softmax together by gradient descent with momentum.

    Steps are scaled by the largest gradient of a matrix, not of each entry,
    so n-grams that one odd text holds stay near zero.
    The first third of the steps reads whole texts, which finds the n-grams
    that toxic texts use more; the rest reads each text's most toxic passage.
    Texts without words are left out; without two classes the model gives
    every text the share of toxic ones.
    """
    keep = _word_counts(texts) > 0
    y = np.asarray(toxic, np.float64)[keep]
    prior = float(np.clip((np.sum(toxic) + 0.5) / (len(toxic) + 1.0), 1e-3, 1 - 1e-3))
    if len(set(y.tolist())) < 2:
        return ToxicityModel(np.zeros(1 << bits, np.float32), float(np.log(prior / (1 - prior))))
    data = _Training(texts.filter(pa.array(keep)), bits)
    random = np.random.default_rng(11)
    used, grams = np.unique(data.grams, return_inverse=True)
    data.grams = grams
    parameters = [
        random.normal(0, 0.1, (len(used), dimensions)),
        random.normal(0, 0.5, (dimensions, 2)),
        np.array([0.0, np.log(prior / (1 - prior))]),
    ]
    moments = [(np.zeros_like(p), np.zeros(())) for p in parameters]
    begins, ends = data.firsts[:-1], data.firsts[1:]
    for step in range(1, steps + 1):
        vectors, softmax, bias = parameters
        direction = softmax[:, 1] - softmax[:, 0]
        values = data.word_values(vectors @ direction)
        if (local := step > steps // 3) and step % 3 == 0:
            begins, ends = data.top_passages(values)
        lengths = ends - begins
        text = np.repeat(np.arange(len(y)), lengths)
        words = data.ids[np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths) + np.repeat(begins, lengths)]
        share = 1.0 / (np.full(len(y), PASSAGE_WORDS) if local else lengths)
        odds = np.bincount(text, values[words], len(y)) * share + bias[1] - bias[0]
        error = 1 / (1 + np.exp(-np.clip(odds, -50, 50))) - y
        # What the loss changes per unit of each word's value, then per n-gram.
        word_pull = np.bincount(words, (error * share)[text], len(values)) / data.sizes / len(y)
        gram_pull = np.bincount(data.grams, np.repeat(word_pull, data.sizes), len(used))
        toward = gram_pull @ vectors
        gradients = [
            np.outer(gram_pull, direction) + decay / len(used) ** 0.5 * vectors,
            np.stack([-toward, toward], 1) + decay * softmax,
            np.array([-error.mean(), error.mean()]),
        ]
        for p, g, (m, v) in zip(parameters, gradients, moments, strict=True):
            m += 0.1 * (g - m)
            v += 0.1 * (np.max(np.abs(g)) - v)
            p -= rate * (m / (1 - 0.9**step)) / (v / (1 - 0.9**step) + 1e-9)
    vectors, softmax, bias = parameters
    weights = np.zeros(1 << bits, np.float32)
    weights[used] = vectors @ (softmax[:, 1] - softmax[:, 0])
    return ToxicityModel(weights, float(bias[1] - bias[0]))


def _word_counts(texts: pa.Array) -> np.ndarray:
    return np.concatenate([Words(part).counts() for _, part in blocks(texts)] or [np.zeros(0, np.int64)])


def train_on(docs: DataFrame, labels: DataFrame, usable: Column, max_texts: int = 3000, max_bytes: int = 16 << 20) -> ToxicityModel:
    """A model from labelled documents.

    docs: doc_id, text; labels: doc_id, toxic (1 or 0; rows with null are
    ignored); usable: condition on ``doc_id`` that a label must meet. At most
    ``max_texts`` labels are used, half of them toxic, the first of either
    class by a hash of their id, and of these as many as have ``max_bytes`` of
    text together, half for either class. Without usable labels every text gets
    the same score.
    """
    known = labels.where(usable & F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    first = [F.xxhash64("doc_id"), "doc_id"]
    toxic, clean = (known.where(F.col("toxic") == k).orderBy(*first).limit(max_texts // 2) for k in (1, 0))
    rows = docs.select("doc_id", "text").join(F.broadcast(toxic.union(clean)), "doc_id")
    read = F.sum(F.coalesce(F.octet_length("text"), F.lit(0))).over(Window.partitionBy("toxic").orderBy(*first, "text"))
    rows = rows.withColumn("read", read).where(F.col("read") <= max_bytes // 2).drop("read").toArrow().sort_by(
        [("doc_id", "ascending"), ("text", "ascending"), ("toxic", "ascending")]
    )
    return train(pa.concat_arrays([pa.array([], pa.string()), *rows["text"].chunks]), np.asarray(rows["toxic"], np.int64))


def with_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", score: str = "toxicity") -> DataFrame:
    """``docs`` with the model's probability in a new column ``score``.

    Every row is scored on its whole text, repeated rows alike; null and
    empty texts get a low, fixed score. All other columns pass through.
    """
    toxicity = F.arrow_udf(model.score, "double")
    return docs.withColumn(score, toxicity(F.col(text)))
