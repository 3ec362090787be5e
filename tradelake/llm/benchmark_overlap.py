"""Benchmark decontamination with an FM-index per shard of training text.

Each task turns a shard of documents into a compressed index: the words that
the benchmark knows, sorted by the text that follows them, kept as a wavelet
matrix with rank counts. All benchmark phrases are searched backwards at
once, their occurrences located through sampled suffix positions, and
overlapping occurrences merged into removal spans.

A phrase can only occur inside a stretch of benchmark words at least as long
as the shortest phrase, so a shard's index holds those stretches and nothing
else; no occurrence is lost.

Tasks get the benchmark in parts of bounded size, one after the other. Each
leaves a small table of hits, and a join brings the hits of all parts to their
documents; the plan is the same for a benchmark of any size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.llm.membership import perhaps_among
from tradelake.llm.storage import stored, unused
from tradelake.llm.words import LETTERS_DIGITS, Words, blocks, by_blocks

SAMPLE_EVERY = 8
PART_BYTES = 4 << 20
_BLOCK_BYTES = 4 << 20
_SPANS = "array<struct<start:int,end:int>>"


class FMIndex:
    """Full-text index of segments of symbols 1, 2, ...

    text: the segments, each followed by a 0. Separators sort by position,
    so no suffix reaches beyond its segment.
    """

    def __init__(self, text: np.ndarray, symbols: int):
        n = len(text)
        ends = text == 0
        order_key = np.where(ends, np.cumsum(ends), text.astype(np.int64) + ends.sum())
        _, rank = np.unique(order_key, return_inverse=True)
        step = 1
        while len(suffixes := np.argsort(rank, kind="stable")) and rank[suffixes[-1]] < n - 1:
            # Sort by twice as many symbols: own rank, then the rank behind.
            behind = np.zeros(n, np.int64)
            behind[: n - step] = rank[step:] + 1
            _, rank = np.unique(rank * (n + 1) + behind, return_inverse=True)
            step *= 2
        before = text[suffixes - 1]
        self.size = n
        self.first = np.searchsorted(np.sort(text), np.arange(symbols + 2))
        self.levels, self.zeros = [], []
        self.bits = int(symbols).bit_length()
        for level in reversed(range(self.bits)):
            bit = (before >> level) & 1
            self.levels.append(np.concatenate([[0], np.cumsum(bit)]).astype(np.int32))
            self.zeros.append(n - int(self.levels[-1][-1]))
            before = np.concatenate([before[bit == 0], before[bit == 1]])
        # Segment starts are sampled too: a walk never has to cross a 0.
        starts = np.ones(n, bool)
        starts[1:] = ends[:-1]
        sampled = (suffixes % SAMPLE_EVERY == 0) | starts[suffixes]
        self.sampled_before = np.concatenate([[0], np.cumsum(sampled)])
        self.samples = suffixes[sampled]

    def rank(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """Occurrences of each symbol before each row of the transform."""
        low = np.zeros_like(row)
        for level, ones, zeros in zip(reversed(range(self.bits)), self.levels, self.zeros, strict=True):
            up = (symbol >> level) & 1
            low_ones, row_ones = ones[low], ones[row]
            low = np.where(up, zeros + low_ones, low - low_ones)
            row = np.where(up, zeros + row_ones, row - row_ones)
        return row - low

    def symbol(self, row: np.ndarray) -> np.ndarray:
        """The symbol of the transform in each row."""
        out = np.zeros_like(row)
        for ones, zeros in zip(self.levels, self.zeros, strict=True):
            up = ones[row + 1] - ones[row]
            row = np.where(up, zeros + ones[row], row - ones[row])
            out = out * 2 + up
        return out

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row range of the suffixes that start with each phrase; phrases are
        right-aligned rows of symbols."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size)
        for back in range(1, phrases.shape[1] + 1):
            live = np.flatnonzero((lengths >= back) & (low < high))
            if not len(live):
                break
            symbol = phrases[live, -back]
            low[live] = self.first[symbol] + self.rank(symbol, low[live])
            high[live] = self.first[symbol] + self.rank(symbol, high[live])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text position of each row's suffix, walked back to a sample."""
        rows, out, steps = rows.copy(), np.zeros(len(rows), np.int64), 0
        open_ = np.arange(len(rows))
        while len(open_):
            row = rows[open_]
            found = self.sampled_before[row + 1] > self.sampled_before[row]
            out[open_[found]] = self.samples[self.sampled_before[row[found]]] + steps
            open_, row = open_[~found], row[~found]
            symbol = self.symbol(row)
            rows[open_] = self.first[symbol] + self.rank(symbol, row)
            steps += 1
        return out


@dataclass
class Phrases:
    """The benchmark's phrases: every window of ``window`` words of an item,
    or the whole item if it has fewer.

    vocabulary: sorted hashes of all phrase words; grams: phrases as
    right-aligned vocabulary numbers from 1; lengths: their words; owners:
    pairs of phrase and item; items: item ids as text, sorted.
    """

    vocabulary: np.ndarray
    grams: np.ndarray
    lengths: np.ndarray
    owners: np.ndarray
    items: list[str]

    @classmethod
    def of(cls, ids: list, texts: pa.Array, window: int) -> Phrases:
        items = sorted({str(i) for i in ids if i is not None})
        number = {name: k for k, name in enumerate(items)}
        words = Words(texts, LETTERS_DIGITS, lower=True)
        vocabulary, symbols = np.unique(words.hashes(), return_inverse=True)
        sizes = words.counts()
        windows = np.where(sizes > 0, np.maximum(1, sizes - window + 1), 0)
        item = np.repeat(np.arange(len(sizes)), windows)
        end = np.arange(len(item)) - np.repeat(np.cumsum(windows) - windows, windows) + words.firsts[item]
        end += np.minimum(sizes[item], window)
        at = end[:, None] + np.arange(-window, 0)
        grams = np.where(at >= words.firsts[item][:, None], symbols[np.maximum(at, 0)] + 1, 0) if len(item) else np.zeros((0, window), np.int64)
        grams, phrase = np.unique(grams, axis=0, return_inverse=True)
        numbers = np.array([-1 if i is None else number[str(i)] for i in ids], np.int64)
        owners = np.unique(np.stack([phrase.reshape(-1), numbers[item]], 1), axis=0)
        return cls(vocabulary, grams, (grams > 0).sum(1), owners, items)

    def occurrences(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """First word and phrase of every occurrence in a shard."""
        none = np.zeros(0, np.int64), np.zeros(0, np.int64)
        if not len(self.grams) or not len(words):
            return none
        hashes = words.hashes()
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        symbols = np.where(self.vocabulary[at] == hashes, at + 1, 0)
        breaks = symbols == 0
        # A stretch ends at an unknown word and at the end of a text.
        run = np.cumsum(breaks) + words.text_of()
        _, sizes = np.unique(run[~breaks], return_counts=True)
        long_enough = np.repeat(sizes, sizes) >= self.lengths.min()
        source = np.flatnonzero(~breaks)[long_enough]
        if not len(source):
            return none
        ends = np.flatnonzero(np.diff(run[source], append=-1)) + 1
        text = np.insert(symbols[source], ends, 0)
        source = np.insert(source, ends, -1)
        index = FMIndex(text, len(self.vocabulary))
        low, high = index.search(self.grams, self.lengths)
        counts = np.maximum(high - low, 0)
        phrase = np.repeat(np.arange(len(counts)), counts)
        rows = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + low[phrase]
        return source[index.locate(rows)], phrase

    def shard(self, texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
        """Words of a shard, which of them an occurrence covers, and the
        pairs of text and item that occur."""
        words = Words(texts, LETTERS_DIGITS, lower=True)
        start, phrase = self.occurrences(words)
        cover = np.zeros(len(words) + 1, np.int64)
        np.add.at(cover, start, 1)
        np.add.at(cover, start + self.lengths[phrase], -1)
        text = np.searchsorted(words.firsts, start, "right") - 1
        first = np.searchsorted(self.owners[:, 0], phrase)
        counts = np.searchsorted(self.owners[:, 0], phrase, "right") - first
        own = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(first, counts)
        pairs = np.stack([np.repeat(text, counts), self.owners[own, 1]], 1)
        return words, np.cumsum(cover)[:-1] > 0, np.unique(pairs[pairs[:, 1] >= 0], axis=0)


@dataclass
class Benchmark:
    """A table with item_id and text whose phrases are read in ``parts``."""

    table: DataFrame
    window: int
    parts: int

    def __iter__(self) -> Iterator[Phrases]:
        for part in range(self.parts):
            own = F.pmod(F.xxhash64("item_id", "text"), F.lit(self.parts)) == part
            rows = self.table.where(own).toArrow()
            texts = pa.concat_arrays([pa.array([], pa.string()), *rows["text"].chunks])
            yield Phrases.of(rows["item_id"].to_pylist(), texts, self.window)


def read_phrases(benchmark: DataFrame, window: int = 10, part_bytes: int = PART_BYTES) -> Benchmark:
    """Phrases of a benchmark table with item_id and text.

    Null and empty texts give none; several rows with one item_id are one
    item; items without an id count for removal but are not reported. The
    phrases of about ``part_bytes`` of text go to every task at once, and each
    such part takes one pass over the documents.
    """
    table = benchmark.select("item_id", "text").distinct()
    size = table.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return Benchmark(table, window, max(1, -(-size // part_bytes)))


def _spans(words: Words, hit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, first and last word of each stretch of hit words."""
    border = np.zeros(len(words) + 1, bool)
    border[words.firsts] = True
    begins = np.flatnonzero(hit & (border[:-1] | ~np.concatenate([[False], hit[:-1]])))
    ends = np.flatnonzero(hit & (border[1:] | ~np.concatenate([hit[1:], [False]])))
    return np.searchsorted(words.firsts, begins, "right") - 1, begins, ends


def _items_of(phrases: Phrases, pairs: np.ndarray, texts: int) -> pa.Array:
    offsets = np.searchsorted(pairs[:, 0], np.arange(texts + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array([phrases.items[i] for i in pairs[:, 1]], pa.string()))


def _search(phrases: Phrases):
    """Hit spans, in words of their text, and items of the texts that have any."""

    def search(batches):
        for batch in batches:
            for first, part in blocks(batch.column(1), _BLOCK_BYTES):
                words, hit, pairs = phrases.shard(part)
                own, begins, ends = _spans(words, hit)
                spans = pa.StructArray.from_arrays(
                    [pa.array(x - words.firsts[own], pa.int32()) for x in (begins, ends + 1)], ["start", "end"]
                )
                offsets = np.searchsorted(own, np.arange(len(part) + 1)).astype(np.int32)
                columns = [batch.column(0).slice(first, len(part)), pa.ListArray.from_arrays(offsets, spans), _items_of(phrases, pairs, len(part))]
                yield pa.RecordBatch.from_arrays(columns, ["_key", "_spans", "_items"]).take(pa.array(np.unique(own)))

    return search


def _key(text: str) -> Column:
    """Equal texts have equal hits, so a text's digest stands for its row."""
    return F.sha2(text, 256)


def _hits(docs: DataFrame, benchmark: Benchmark, text: str) -> DataFrame:
    """_key, _spans and _items of the texts in which something occurs, in one
    row for each part of the benchmark and each row of ``docs``."""
    texts = docs.where(F.col(text) != "").select(_key(text).alias("_key"), text)
    kind = f"_key string, _spans {_SPANS}, _items array<string>"
    return reduce(DataFrame.union, [stored(texts.mapInArrow(_search(phrases), kind), "benchmark-hits") for phrases in benchmark])


def _with_hits(docs: DataFrame, hits: DataFrame, text: str) -> tuple[DataFrame, str, str]:
    """``docs`` with a column of hit spans and one of items, null where
    nothing occurs, and the names of the two columns."""
    spans, items, key = (unused(docs, name) for name in ("_spans", "_items", "_key"))
    both = [F.array_sort(F.array_distinct(F.flatten(F.collect_set(c)))).alias(c) for c in ("_spans", "_items")]
    hits = hits.groupBy("_key").agg(*both).toDF(key, spans, items)
    return docs.withColumn(key, _key(text)).join(hits, key, "left").drop(key), spans, items


def _covered(spans: str) -> Column:
    """Number of words inside the spans, which may overlap."""
    start = F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).alias("reach"))

    def add(so_far: Column, span: Column) -> Column:
        new = F.greatest(F.lit(0), span["end"] - F.greatest(span["start"], so_far["reach"]))
        return F.struct((so_far["words"] + new).alias("words"), F.greatest(so_far["reach"], span["end"]).alias("reach"))

    return F.coalesce(F.aggregate(spans, start, add, lambda total: total["words"]), F.lit(0).cast("long"))


def _count(texts: pa.Array) -> pa.Array:
    return pa.array(Words(texts, LETTERS_DIGITS).counts(), pa.int64())


def overlap(docs: DataFrame, benchmark: Benchmark, text: str = "text", name: str = "overlap") -> DataFrame:
    """``docs`` with a struct column ``name``: n_words, n_hit (words inside
    an occurrence) and items (ids of the items that occur, in order).

    Whole texts are searched, repeated rows alike; null and empty texts have
    no words. All other columns pass through.
    """
    n_words = unused(docs, "_n_words")
    counted = docs.withColumn(n_words, F.arrow_udf(by_blocks(_count), "bigint")(text))
    found, spans, items = _with_hits(counted, _hits(docs, benchmark, text), text)
    none = F.array().cast("array<string>")
    result = F.struct(F.col(n_words).alias("n_words"), _covered(spans).alias("n_hit"), F.coalesce(items, none).alias("items"))
    return found.withColumn(name, result).drop(n_words, spans, items)


def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Each text without the words of its spans and what stands between them."""
    rows = texts.to_pylist()
    for k, own in enumerate(spans.to_pylist()):
        if not own:
            continue
        words = Words(texts.slice(k, 1), LETTERS_DIGITS)
        hit = np.zeros(len(words), bool)
        for span in own:
            hit[span["start"] : span["end"]] = True
        raw, left, kept = rows[k].encode(), 0, []
        for begin, end in zip(*_spans(words, hit)[1:], strict=True):
            kept.append(raw[left : words.starts[begin]])
            left = words.ends[end]
        rows[k] = b"".join([*kept, raw[left:]]).decode()
    return pa.array(rows, pa.string())


def without_overlap(docs: DataFrame, benchmark: Benchmark, text: str = "text") -> DataFrame:
    """``docs`` with every occurrence of a phrase cut out of ``text``, from
    its first word to its last; all other text stays as it is."""
    hits = _hits(docs, benchmark, text)
    # Only texts in which something occurs are shuffled, not the whole corpus.
    perhaps = perhaps_among(hits.select("_key"), _key(text))
    found, spans, items = _with_hits(docs.where(perhaps), hits, text)
    return docs.where(~perhaps).union(found.withColumn(text, F.arrow_udf(_cut, "string")(text, spans)).drop(spans, items))
