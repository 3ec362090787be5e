"""Packing documents into training sequences of equal length.

Concatenate and cut: all token ids form one long row that is cut every
``length`` tokens, so only the last sequence needs padding. The position of a
document in that row follows from two passes of prefix sums: each task numbers
the tokens of its own documents, then the tasks' totals give every task its
offset. A document that crosses a cut gets a record on either side of it.
"""

from __future__ import annotations

import re
from array import array
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelake.llm.storage import stored
from tradelake.llm.words import LOWER, Words, blocks

#: A run of lower-case Latin letters, each in its shortest form, or of
#: punctuation that no tokenizer joins to letters.
_PLAIN = re.compile("[a-zß-öø-ÿ]+|[.,;:!?]+")
_MARKS = np.zeros(256, bool)
_MARKS[list(b".,;:!?")] = True
_KEPT_WORDS = 1 << 19


class Parts(Words):
    """Words of a block, Latin letters in lower case, with closing punctuation
    behind such a letter as a part of its own."""

    def __init__(self, texts: pa.Array):
        super().__init__(texts)
        if b"<|" not in self.data.tobytes():  # special tokens are told by their case
            self.data = LOWER[self.data]
            accented = np.append(False, self.data[:-1] == 0xC3) if len(self.data) else np.zeros(0, bool)
            self.data[accented & (self.data < 0x9F) & (self.data != 0x97)] += 0x20  # À to Þ without ×
        if not len(self):
            return
        letter = np.maximum.accumulate(np.where(_MARKS[self.data], -1, np.arange(len(self.data))))[self.ends - 1]
        last, before = self.data[letter], self.data[letter - 1]
        latin = ((last >= 97) & (last <= 122)) | ((before == 0xC3) & (last >= 0x9F) & (last != 0xB7))  # a to z, ß to ÿ without ÷
        cut = (letter >= self.starts) & (letter < self.ends - 1) & latin
        middle = letter[cut] + 1
        self.starts, self.ends = np.sort(np.append(self.starts, middle)), np.sort(np.append(self.ends, middle))
        self.firsts = np.searchsorted(self.starts, self.at)


class WordIds:
    """Token ids of texts, each different word encoded once.

    For tokenizers that drop white space and lower-case words, so that a
    text's ids are those of its words in a row. tokenizer: its JSON text.
    """

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.whole = Tokenizer.from_str(tokenizer)
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        letters = "".join(map(chr, range(0xDF, 0x100))).replace("÷", "")
        self.letters = {ord(c): as_bytes.pre_tokenize_str(c)[0][0] for c in letters}
        self.tokenize = self.whole.model.tokenize
        self.forget()

    def forget(self) -> None:
        self.slots: dict[int, int] = {}
        self.ids, self.ends = array("I"), array("q", [0])

    def word(self, text: str) -> list[int]:
        if _PLAIN.fullmatch(text):
            return [t.id for t in self.tokenize(text if text.isascii() else text.translate(self.letters))]
        return self.whole.encode(text, add_special_tokens=False).ids

    def of(self, words: Parts) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a block's words, and how many each word has."""
        if len(self.slots) > _KEPT_WORDS:
            self.forget()
        different, first, which = np.unique(words.hashes(), return_index=True, return_inverse=True)
        slots = np.array([self.slots.get(h, -1) for h in different.tolist()], np.int64)
        new, data = np.flatnonzero(slots < 0), words.data.tobytes()
        at = first[new]
        for h, start, end in zip(different[new].tolist(), words.starts[at].tolist(), words.ends[at].tolist()):
            self.slots[h] = len(self.ends) - 1
            self.ids.extend(self.word(data[start:end].decode()))
            self.ends.append(len(self.ids))
        slots[new] = len(self.ends) - 1 - len(new) + np.arange(len(new))
        ids, ends = np.array(self.ids, np.uint32), np.array(self.ends, np.int64)
        begin, count = ends[slots][which], (ends[slots + 1] - ends[slots])[which]
        return ids[np.arange(count.sum()) + np.repeat(begin - np.cumsum(count) + count, count)], count


def encoded(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Per document: doc_id, part (the task that encoded it), before (tokens
    of earlier documents of that part), tokens and ids, 32-bit little-endian
    numbers with ``end_id`` last."""

    def encode(batches):
        words_of, before = WordIds(tokenizer), 0
        for batch in batches:
            for i, texts in blocks(batch.column(1)):
                words = Parts(texts)
                ids, count = words_of.of(words)
                total = np.concatenate([[0], np.cumsum(count)])[words.firsts] + np.arange(len(texts) + 1)
                row = np.full(total[-1], end_id, "<u4")
                row[np.arange(len(ids)) + np.repeat(words.text_of(), count)] = ids
                column = pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer((4 * total).astype(np.int32)), pa.py_buffer(row)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(i, len(texts)), pa.array(before + total[:-1]), pa.array(np.diff(total)), column],
                    ["doc_id", "before", "tokens", "ids"],
                )
                before += int(total[-1])

    kind = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, before long, tokens long, ids binary"
    return docs.select("doc_id", "text").mapInArrow(encode, kind).withColumn("part", F.spark_partition_id())


def _power_of_two(n: Column) -> Column:
    """The smallest power of two that is at least ``n``."""
    return F.expr("1L") * F.pow(F.lit(2), F.length(F.bin(n - 1)) * (n > 1).cast("int")).cast("long")


def pack(docs: DataFrame, tokenizer_file: str, length: int = 4096, end_id: int = 2) -> DataFrame:
    """One row per piece of a document in a sequence of ``length`` tokens.

    doc_id; start: tokens of the document before the piece; length; ids: the
    piece's ids as 32-bit little-endian numbers; doc_tokens: all tokens of the
    document, ``end_id`` after its text included; sequence_id; offset of the
    piece in its sequence; padded_length of that sequence, which is ``length``
    or, for the last, the smallest power of two that holds it.

    Null and empty texts consist of ``end_id`` alone. Every row of ``docs`` is
    packed, repeated ones and those without a doc_id too. An empty table gives
    no rows; columns other than doc_id and text are not read.
    """
    rows = stored(encoded(docs, Path(tokenizer_file).read_text(encoding="utf-8"), end_id), "token-ids", compression="zstd")
    totals = rows.groupBy("part").agg(F.sum("tokens").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = totals.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"), F.sum("n").over(Window.partitionBy()).alias("total"))
    # One row for each task that wrote documents, so small enough to send.
    placed = rows.join(F.broadcast(parts), "part").withColumn("at", F.col("first") + F.col("before"))
    cut = f"""transform(sequence(at div {length}, (at + tokens - 1) div {length}), s -> named_struct(
        'sequence_id', s, 'start', greatest(s * {length} - at, 0L), 'end', least((s + 1) * {length} - at, tokens)))"""
    pieces = f"""transform({cut}, p -> named_struct(
        'start', p.start, 'length', p.end - p.start, 'ids', substring(ids, cast(4 * p.start + 1 as int), cast(4 * (p.end - p.start) as int)),
        'sequence_id', p.sequence_id, 'offset', at + p.start - p.sequence_id * {length}))"""
    found = placed.select("doc_id", F.col("tokens").alias("doc_tokens"), "total", F.explode(F.expr(pieces)).alias("p"))
    filled = F.least(F.lit(length), F.col("total") - F.col("p.sequence_id") * length)
    padded = F.when(filled == length, length).otherwise(_power_of_two(filled))
    return found.select("doc_id", "p.start", "p.length", "p.ids", "doc_tokens", "p.sequence_id", "p.offset", padded.cast("long").alias("padded_length"))
