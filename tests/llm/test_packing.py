"""Packing: ids equal those of whole texts, and sequences have no gaps."""

import os
from collections import defaultdict

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tradelake.llm import packing

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
WHOLE = Tokenizer.from_file(FILE)
BY_WORD = packing.WordIds(WHOLE.to_str())
PARTS = ["don't", "'s", "<|endoftext|>", "<|ENDOFTEXT|>", "été", "é", "́", "ÉTÉ", "Σας", "İ", "ſ", "ß", " ", " ", "12", "a.b", "…", "😀", "the", ".", ",", "!?", " ", "\n", "\x1c", "K", "÷", "×", "À.", "Þ,", "÷.", "ÿ!", "É"]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(PARTS) | st.text(max_size=5), max_size=12).map("".join))
def test_ids_of_words_are_those_of_the_text(text):
    ids, count = BY_WORD.of(packing.Parts(pa.array([text])))
    assert ids.tolist() == WHOLE.encode(text, add_special_tokens=False).ids and count.sum() == len(ids)


def test_every_token_lies_in_one_piece(spark):
    texts = [None, "", " ", "a", "The café. " * 40, "x" * 3000, "one two three four five"] * 3 + ["word " * 700]
    docs = spark.createDataFrame([(i if i != 2 else None, t, 1, 2) for i, t in enumerate(texts)], "doc_id long, text string, part int, tokens int")
    rows = packing.pack(docs.repartition(4), FILE, length=64).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for row in rows:
        by_doc[row["doc_id"]].append(row)
        by_sequence[row["sequence_id"]].append((row["offset"], row["length"], row["padded_length"]))
    for i, text in enumerate(texts):
        pieces = sorted(by_doc[i if i != 2 else None], key=lambda row: row["start"])
        ids = WHOLE.encode(text or "", add_special_tokens=False).ids + [2]
        assert np.frombuffer(b"".join(row["ids"] for row in pieces), "<u4").tolist() == ids
        assert [row["start"] for row in pieces] == [sum(p["length"] for p in pieces[:k]) for k in range(len(pieces))]
        assert {row["doc_tokens"] for row in pieces} == {len(ids)}
    assert sorted(by_sequence) == list(range(len(by_sequence)))
    for number, pieces in by_sequence.items():
        pieces.sort()
        assert [p[0] for p in pieces] == [sum(p[1] for p in pieces[:k]) for k in range(len(pieces))]
        filled = sum(p[1] for p in pieces)
        assert {p[2] for p in pieces} == {64 if number < len(by_sequence) - 1 else 1 << (filled - 1).bit_length()}
        assert number == len(by_sequence) - 1 or filled == 64


def test_no_documents_give_no_pieces(spark):
    assert packing.pack(spark.createDataFrame([], "doc_id long, text string"), FILE).count() == 0
