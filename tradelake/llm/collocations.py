"""Phrases whose words stand together more often than chance would have it.

Counted with stripes: each frequent phrase keys a counter of the words that
follow it. Tasks build their own stripes, which are then merged word by word.
A merged stripe's entries are the phrase's extensions, their maximum tells
whether a longer phrase stands for it, and each entry is the total of the
stripe one word on. Frequent phrases consist of frequent phrases, so stripes of
longer ones are built only where both shorter ones were found.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelake.llm.storage import stored
from tradelake.llm.words import Words, blocks, mix

#: Bytes that end a piece of text, so that no phrase reaches over them.
BREAKS = np.zeros(256, bool)
BREAKS[list(b".,;:!?\n\x0b\x0c\r")] = True
#: Bytes of words: neither breaks nor space or tab.
IN_WORDS = ~BREAKS
IN_WORDS[[9, 32]] = False

_BLOCK_BYTES = 8 << 20
_FILTER_BITS = 25
_WIDE_PARTS = 64
_STEP = np.uint64(0x9E3779B97F4A7C15)


def longer(phrase: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The key of each phrase with one more word."""
    return mix(phrase * _STEP + word)


class Pieces:
    """Words of a block, with keys that differ between languages.

    piece: a number for each word that changes wherever a phrase must end.
    """

    def __init__(self, texts: pa.Array, langs: np.ndarray):
        self.words = words = Words(texts, IN_WORDS, lower=True)
        self.text = words.text_of()
        self.keys = mix(words.hashes() ^ langs.view(np.uint64)[self.text])
        self.piece = np.cumsum(BREAKS[words.data])[words.starts] + self.text

    def phrases(self, size: int, seen: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Places and keys of all phrases of ``size`` words that pass the
        filters ``seen``, of shorter phrases first."""
        at = np.flatnonzero(_passes(seen[0], self.keys))
        key = self.keys[at]
        for n in range(2, size + 1):
            inside = at + n - 1 < len(self.keys)
            at, key = at[inside], key[inside]
            inside = self.piece[at] == self.piece[at + n - 1]
            at, key = at[inside], key[inside]
            key = longer(key, self.keys[at + n - 1])
            passes = _passes(seen[n - 1], key)
            at, key = at[passes], key[passes]
        return at, key


def _passes(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = keys >> np.uint64(64 - _FILTER_BITS)
    return (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1


def key_filter(keys: DataFrame) -> np.ndarray:
    """A bitmap of fixed size (4 MiB) that passes all of ``keys`` and, as long
    as they are few beside its bits, little else. It only saves counting."""
    place = keys.select((F.shiftrightunsigned("phrase", 64 - _FILTER_BITS) + 1).alias("p"))  # buckets and bits count from 1
    rows = place.groupBy(F.bitmap_bucket_number("p").alias("k")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("p")).alias("bits")).collect()
    bits = np.zeros(1 << (_FILTER_BITS - 3), np.uint8)
    for row in rows:
        bits[(row["k"] - 1) * 4096 : row["k"] * 4096] = np.frombuffer(row["bits"], np.uint8)
    return bits


def word_counts(docs: DataFrame) -> DataFrame:
    """Per language and word: lang, word, phrase (its key) and n; the row
    without a word has the number of all words."""

    def count(batches):
        for batch in batches:
            for i, texts in blocks(batch.column(0), _BLOCK_BYTES):
                langs = batch.column(1).slice(i, len(texts))
                p = Pieces(texts, np.asarray(batch.column(2).slice(i, len(texts)), np.int64))
                keys, first, n = np.unique(p.keys, return_index=True, return_counts=True)
                start, size = p.words.starts[first], (p.words.ends - p.words.starts)[first]
                ends = np.cumsum(size)
                data = p.words.data[np.arange(size.sum()) + np.repeat(start - ends + size, size)]
                text = pa.LargeStringArray.from_buffers(len(keys), pa.py_buffer(np.concatenate([[0], ends])), pa.py_buffer(data)).cast(pa.string())
                yield pa.RecordBatch.from_arrays([langs.take(pa.array(p.text[first])), text, pa.array(keys.view(np.int64)), pa.array(n)], names)
                yield pa.RecordBatch.from_arrays([langs, pa.nulls(len(texts), pa.string()), pa.array(np.zeros(len(texts), np.int64)), pa.array(p.words.counts())], names)

    names = ["lang", "word", "phrase", "n"]
    return _with_langs(docs).mapInArrow(count, "lang string, word string, phrase long, n long").groupBy("lang", "word", "phrase").agg(F.sum("n").alias("n"))


def _with_langs(docs: DataFrame) -> DataFrame:
    lang = F.coalesce(docs["lang"], F.lit("und"))
    return docs.select("text", lang.alias("lang"), F.xxhash64(lang).alias("lang_key"))


def stripes(docs: DataFrame, size: int, seen: list[np.ndarray], wide: np.ndarray, buckets: int) -> DataFrame:
    """Each task's stripes for phrases of ``size`` words, those of one bucket
    in a row: bucket; prefix; many, the number of words that follow each
    prefix; next and n, these words and their counts, stripe after stripe.

    Stripes of the prefixes ``wide``, which a large share of all phrases begin
    with, are dealt over many buckets by their next word.
    """

    def build(batches):
        for batch in batches:
            for i, texts in blocks(batch.column(0), _BLOCK_BYTES):
                p = Pieces(texts, np.asarray(batch.column(2).slice(i, len(texts)), np.int64))
                at, prefix = p.phrases(size - 1, seen)
                known = np.zeros(len(p.keys) + 1, bool)
                known[at] = True
                end = np.minimum(at + size - 1, len(p.keys) - 1)
                both = known[at + 1] & (p.piece[at] == p.piece[end]) & (at + size - 1 == end)
                prefix, word = prefix[both], p.keys[end[both]]
                _, first, n = np.unique(longer(prefix, word), return_index=True, return_counts=True)
                prefix, word = prefix[first], word[first]
                part = np.where(np.isin(prefix, wide), word % np.uint64(_WIDE_PARTS), np.uint64(0))
                bucket = (mix(prefix + part) % np.uint64(buckets)).astype(np.int64)
                order = np.lexsort((prefix, bucket))
                bucket, prefix, word, n = bucket[order], prefix[order], word[order], n[order]
                stripe, row = _changes(bucket, prefix), _changes(bucket)
                many, rows = np.diff(stripe, append=len(n)), pa.array(np.append(row, len(n)).astype(np.int32))
                firsts = pa.array(np.append(np.searchsorted(stripe, row), len(stripe)).astype(np.int32))
                yield pa.RecordBatch.from_arrays([
                    pa.array(bucket[row]), pa.ListArray.from_arrays(firsts, pa.array(prefix[stripe].view(np.int64))), pa.ListArray.from_arrays(firsts, pa.array(many)),
                    pa.ListArray.from_arrays(rows, pa.array(word.view(np.int64))), pa.ListArray.from_arrays(rows, pa.array(n)),
                ], ["bucket", "prefix", "many", "next", "n"])

    return _with_langs(docs).mapInArrow(build, "bucket long, prefix array<long>, many array<long>, next array<long>, n array<long>")


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Where a row differs from the one before; the first always does."""
    new = np.zeros(len(columns[0]), bool)
    new[:1] = True
    for column in columns:
        new[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(new)


def merged(parts: DataFrame, least: int) -> DataFrame:
    """Stripes added up word by word: prefix, next, phrase (the key of both)
    and n, where n is at least ``least``. Buckets come sorted, so the merged
    stripes of one are held at a time."""

    def merge(batches):
        def rows(columns, keep):
            _, prefix, word, n = (c[keep] for c in columns)
            often = n >= least
            prefix, word, n = prefix[often], word[often], n[often]
            return pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in (prefix, word, longer(prefix, word), n)], ["prefix", "next", "phrase", "n"])

        held = [np.zeros(0, kind) for kind in (np.int64, np.uint64, np.uint64, np.int64)]
        for batch in batches:
            prefix, many, word, n = (np.asarray(batch.column(k).flatten()) for k in range(1, 5))
            bucket = np.repeat(np.asarray(batch.column(0)), np.asarray(batch.column(3).value_lengths()))
            new = [bucket, np.repeat(prefix, many).view(np.uint64), word.view(np.uint64), n]
            bucket, prefix, word, n = (np.concatenate(pair) for pair in zip(held, new))
            if not len(n):
                continue
            order = np.lexsort((word, prefix, bucket))
            last, n = bucket[-1], n[order]
            begins = _changes(bucket[order], prefix[order], word[order])
            columns = [c[order][begins] for c in (bucket, prefix, word)] + [np.add.reduceat(n, begins)]
            open_ = columns[0] == last
            held = [c[open_] for c in columns]
            yield rows(columns, ~open_)
        yield rows(held, slice(None))

    return parts.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(merge, "prefix long, next long, phrase long, n long")


def frequent_phrases(docs: DataFrame, least: int, most_words: int) -> tuple[DataFrame, DataFrame]:
    """All phrases of 2 to ``most_words`` words that occur ``least`` times, and
    the number of words of each language.

    lang, text, n; lefts and rights: at each cut, from the first, how often the
    words before and after it occur; phrase, prefix and tail: keys of the
    phrase, of all but its last and of all but its first word.
    """
    words = stored(word_counts(docs).where(f"n >= {least} or word is null"), "word-counts")
    totals = words.where("word is null").select("lang", F.col("n").alias("total"))
    none = F.array().cast("array<bigint>")
    level = words.where("word is not null").select(
        "lang", F.col("word").alias("text"), F.col("word").alias("last"), F.lit(0).cast("long").alias("prefix"), F.col("phrase").alias("next"),
        "phrase", F.lit(0).cast("long").alias("tail"), "n", none.alias("lefts"), none.alias("rights"),
    )
    all_words = totals.agg(F.sum("total")).first()[0] or 0
    buckets = max(256, all_words >> 21)  # each holds some million words' stripes at most
    seen, found = [], []
    for size in range(2, most_words + 1):
        seen.append(key_filter(level))
        # At most a thousand phrases can make up a thousandth of all words each.
        wide = np.array([r[0] for r in level.where(F.col("n") * 1000 >= all_words).select("phrase").collect()], np.int64).view(np.uint64)
        grown = merged(stripes(docs, size, seen, wide, buckets), least)
        before = level.select(F.col("phrase").alias("prefix"), F.col("tail").alias("_tail"), "lang", F.col("text").alias("_text"), F.col("n").alias("_left"), F.col("lefts").alias("_lefts"))
        after = level.select(F.col("prefix").alias("_tail"), "next", F.col("phrase").alias("tail"), "last", F.col("n").alias("_right"), F.col("rights").alias("_rights"))
        level = grown.join(before, "prefix").join(after, ["_tail", "next"]).select(
            "lang", F.concat_ws(" ", "_text", "last").alias("text"), "last", "prefix", "next", "phrase", "tail", "n",
            F.concat("_lefts", F.array("_left")).alias("lefts"), F.concat(F.array("_right"), "_rights").alias("rights"),
        )
        level = stored(level, "frequent-phrases")
        found.append(level)
    phrases = found[0]
    for more in found[1:]:
        phrases = phrases.union(more)
    return phrases, totals


def collocations(docs: DataFrame, least: int = 100, most_words: int = 5, subsumed_percent: int = 100, top: int = 2000) -> DataFrame:
    """Each language's ``top`` phrases: lang, rank, phrase, a, l, r, n, score.

    Texts are lower-cased (A-Z) and cut into pieces at ``.,;:!?`` and line
    ends, and those into words at spaces and tabs. Phrases have 2 to
    ``most_words`` words and occur a >= ``least`` times. Of n words in the
    language, a cut leaves parts that occur l and r times; the phrase's score
    is the least floor(1000 * a * n / (l * r)) over its cuts, at the first of
    equal ones. A phrase goes if a longer one that contains it occurs at least
    ``subsumed_percent`` percent as often. Ties in score are ordered by a, then
    by the phrase's bytes.

    Null texts have no words; a null lang counts as ``und``. Repeated rows
    count each time. Documents without frequent phrases give no rows.
    """
    phrases, totals = frequent_phrases(docs, least, most_words)
    # What contains a phrase is no more frequent than a phrase one word longer.
    longer_ones = phrases.select(F.explode(F.array("prefix", "tail")).alias("phrase"), "n").groupBy("phrase").agg(F.max("n").alias("most"))
    kept = phrases.join(longer_ones, "phrase", "left").where(f"most is null or 100 * most < {subsumed_percent} * n")
    wide = "cast({} as decimal(19, 0))".format
    cuts = f"""array_min(transform(lefts, (x, i) -> named_struct(
        'score', (1000 * {wide('n')} * {wide('total')}) div ({wide('x')} * {wide('rights[i]')}), 'k', i, 'l', x, 'r', rights[i])))"""
    scored = kept.join(totals, "lang").select("lang", F.col("text").alias("phrase"), F.col("n").alias("a"), F.col("total").alias("n"), F.expr(cuts).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
