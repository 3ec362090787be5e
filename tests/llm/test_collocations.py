"""Phrase mining against a plain count of every phrase."""

import random
import re
from collections import Counter

import numpy as np

from tradelake.llm import collocations


def plain(rows, least, top):
    counts, words = {}, Counter()
    for lang, text in rows:
        lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        count = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", lowered):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(found)
            count.update(tuple(found[i : i + k]) for k in range(1, 6) for i in range(len(found) - k + 1))
    out = []
    for lang, count in counts.items():
        phrases = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        inside = {q[i:j] for q, b in phrases.items() for i in range(len(q)) for j in range(i + 2, len(q) + 1) if j - i < len(q) and b >= phrases[q[i:j]]}
        scored = []
        for p in phrases.keys() - inside:
            score, k = min((1000 * count[p] * words[lang] // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -count[p], " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, words[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top])]
    return sorted(out)


def test_phrases_equal_a_plain_count(spark, monkeypatch):
    r = random.Random(3)
    words = ["the", "The", "a", "été", "Éa", "x\x1cy", "new york", "new york city hall now", "Ω", "rare%d"]
    rows = [(None, None), ("en", ""), ("en", " \n.,"), (None, "a a a a a a a")] + [
        (r.choice(["en", "en", "fr", None]), "".join(r.choice(words).replace("%d", str(r.randint(0, 99))) + r.choice([" ", " ", " \t", ". ", "\n", ",", "\x0b"]) for _ in range(r.randint(0, 60))))
        for _ in range(300)
    ]
    rows += rows[50:60]
    monkeypatch.setattr(collocations, "_BLOCK_BYTES", 2000)
    # Columns that the operator might name itself.
    docs = spark.createDataFrame([(*row, 1, "p", 2) for row in rows], "lang string, text string, n long, phrase string, part int")
    for least, top in ((4, 1000), (20, 5)):
        got = collocations.collocations(docs, least=least, top=top)
        assert sorted(map(tuple, got.collect())) == plain(rows, least, top)


def test_no_documents_give_no_phrases(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_stripes_merge_word_by_word(spark):
    # Two stripes in each row of bucket 1, and a wide prefix that also fills bucket 2.
    rows = [(1, [1, 3], [2, 1], [10, 11, 10], [1, 2, 3])] * 5 + [(2, [1], [1], [12], [4])] * 2
    stripes = spark.createDataFrame(rows, "bucket long, prefix array<long>, many array<long>, next array<long>, n array<long>")
    got = sorted((r["prefix"], r["next"], r["n"]) for r in collocations.merged(stripes, least=8).collect())
    assert got == [(1, 11, 10), (1, 12, 8), (3, 10, 15)]


def test_the_filter_passes_every_key(spark):
    keys = np.random.default_rng(1).integers(-(1 << 63), 1 << 63, 5000, dtype=np.int64)
    keys[:3] = 0, -1, 1
    bits = collocations.key_filter(spark.createDataFrame([(int(k),) for k in keys], "phrase long"))
    assert collocations._passes(bits, keys.view(np.uint64)).all()
    assert not collocations._passes(bits, np.arange(1000, dtype=np.uint64) << np.uint64(45)).all()
