"""Near-duplicate documents: a Jaccard self-join on word shingles.

A grouped prefix join. Each document's shingles are put in one global order,
common ones last; two sets that overlap enough must share one of their first
shingles. Documents with equal sets collapse into a class, classes with equal
prefixes and sizes into a group, and only groups that share a prefix shingle
are compared. Their members are then verified on whole texts.

Copies come in groups of thousands, so pairs are found in two passes: first
each group is held against one other group per shared shingle, which joins
most copies; then every remaining pair is held that still lies in different
components. No link between components is lost, and none within is needed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelake.llm.membership import perhaps_among
from tradelake.llm.storage import stored
from tradelake.llm.words import Words, blocks, mix, run_hashes

_COUNTER_BITS = 22
_SLICES = 256


class Shingles:
    """Distinct shingles of each text of a block, sorted within each text.

    A text with fewer words than a shingle is one shingle; one without words
    has none. values: hashes; firsts: index of each text's first.
    """

    def __init__(self, texts: pa.Array, size: int):
        words = Words(texts, lower=True)
        hashes, counts = words.hashes(), words.counts()
        runs = run_hashes(hashes, size)
        text = words.text_of()[: len(runs)]
        inside = np.arange(len(runs)) + size <= words.firsts[1:][text]
        values, owner = [runs[inside]], [text[inside]]
        for n in range(1, size):
            few = np.flatnonzero(counts == n)
            values.append(mix(run_hashes(hashes, n)[words.firsts[few]] + np.uint64(n)) if len(few) else runs[:0])
            owner.append(few)
        values, owner = np.concatenate(values), np.concatenate(owner)
        order = np.lexsort((values, owner))
        values, owner = values[order], owner[order]
        new = np.ones(len(values), bool)
        new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
        self.values, self.owner = values[new], owner[new]
        self.firsts = np.searchsorted(self.owner, np.arange(len(texts) + 1))


def shingle_levels(docs: DataFrame, size: int) -> np.ndarray:
    """How common shingles are, by the first bits of their hash, from 0.

    Every task counts its documents' shingles in a row of counters of fixed
    size, and the rows are added up, so a shingle counts wherever its documents
    lie. A level stands for an eighth of a doubling above the mean counter.
    Only the order of the join depends on it, never its result.
    """

    def count(batches):
        counters = np.zeros(1 << _COUNTER_BITS, np.int64)
        for batch in batches:
            for _, part in blocks(batch.column(0)):
                place = Shingles(part, size).values >> np.uint64(64 - _COUNTER_BITS)
                counters += np.bincount(place.astype(np.int64), minlength=len(counters))
        if counters.any():
            rows = np.minimum(counters, 65535).astype("<u2").reshape(_SLICES, -1)
            yield pa.RecordBatch.from_arrays([pa.array(range(_SLICES), pa.int32()), pa.array([r.tobytes() for r in rows], pa.binary())], ["slice", "n"])

    def add(batches):
        sums = {}
        for batch in batches:
            for k, n in zip(batch.column(0).to_pylist(), batch.column(1)):
                sums[k] = sums.get(k, 0) + np.frombuffer(n.as_buffer(), "<u2").astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([n.tobytes() for n in sums.values()], pa.binary())], ["slice", "n"])

    kind = "slice int, n binary"
    total = np.zeros((_SLICES, (1 << _COUNTER_BITS) // _SLICES), np.int64)
    for row in docs.select("text").mapInArrow(count, kind).repartition("slice").mapInArrow(add, kind).collect():
        total[row["slice"]] = np.frombuffer(row["n"], np.int64)
    return np.clip(8 * np.log2(np.maximum(total.ravel(), 1) / max(1.0, total.mean())), 0, 255).astype(np.uint8)


def set_profiles(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Per document: doc_id, n_shingles, whole and start (hashes of the set
    and of its prefix) and prefix, its first shingles in the global order."""
    levels = shingle_levels(docs, size)

    def profile(texts: pa.Array) -> pa.Array:
        parts = []
        for _, part in blocks(texts):
            sets = Shingles(part, size)
            values, n = sets.values, np.diff(sets.firsts)
            level = levels[values >> np.uint64(64 - _COUNTER_BITS)].astype(np.uint64)
            key = (level << np.uint64(56)) | (mix(values + np.uint64(3)) >> np.uint64(8))
            order = np.lexsort((key, sets.owner))
            spread = mix(values + np.uint64(1))
            total = np.concatenate([[np.uint64(0)], np.cumsum(spread)])
            first = n - (percent * n + 99) // 100 + (n > 0)
            ends = np.cumsum(first)
            take = np.arange(first.sum()) - np.repeat(ends - first, first) + np.repeat(sets.firsts[:-1], first)
            prefix = values[order][take]
            begun = np.concatenate([[np.uint64(0)], np.cumsum(mix(prefix + np.uint64(2)))])
            parts.append(pa.StructArray.from_arrays([
                pa.array(n, pa.int64()),
                pa.array((total[sets.firsts[1:]] - total[sets.firsts[:-1]]).view(np.int64)),
                pa.array((begun[ends] - begun[ends - first]).view(np.int64)),
                pa.ListArray.from_arrays(np.concatenate([[0], ends]).astype(np.int32), pa.array((prefix >> np.uint64(16)).view(np.int64))),
            ], ["n_shingles", "whole", "start", "prefix"]))
        return pa.concat_arrays(parts or [pa.array([], kind_of)])

    kind_of = pa.struct([("n_shingles", pa.int64()), ("whole", pa.int64()), ("start", pa.int64()), ("prefix", pa.list_(pa.int64()))])
    kind = "struct<n_shingles:bigint,whole:bigint,start:bigint,prefix:array<bigint>>"
    return docs.select("doc_id", F.arrow_udf(profile, kind)(F.col("text")).alias("p")).select("doc_id", "p.*")


def verified(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs a, b of ``pairs`` whose texts' shingle sets overlap enough."""

    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        out, i = np.zeros(len(left), bool), 0
        for i, part in blocks(left):
            one, other = Shingles(part, size), Shingles(right.slice(i, len(part)), size)
            for k in range(len(part)):
                a = one.values[one.firsts[k] : one.firsts[k + 1]]
                b = other.values[other.firsts[k] : other.firsts[k + 1]]
                both = len(np.intersect1d(a, b, assume_unique=True))
                out[i + k] = both > 0 and 100 * both >= percent * (len(a) + len(b) - both)
        return pa.array(out)

    texts = docs.select("doc_id", "text").where(perhaps_among(pairs.select(F.explode(F.array("a", "b")))))
    with_texts = pairs.join(texts.toDF("b", "_right"), "b").join(texts.toDF("a", "_left"), "a")
    return with_texts.where(F.arrow_udf(similar, "boolean")("_left", "_right")).select("a", "b")


def components(links: DataFrame) -> DataFrame:
    """Every node of the links a, b with the smallest node it reaches: node,
    component.

    Alternates two steps that hang each node's larger, then smaller
    neighbours on the smallest one, until the links are stars around it.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        large = stored(large, "links")
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
        edges = stored(small.where("u != v").distinct(), "links")
        state = edges.agg(F.count("u"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(edges.select("v", "v").distinct())
        before = state


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Per document: doc_id, n_shingles and component_id, the smallest doc_id
    that links reach from it.

    Texts are lower-cased (A-Z) and split at white space. Two documents link
    when their sets of shingles have at least ``percent`` of their union in
    common. A text shorter than a shingle is one shingle; null and empty texts
    have none and link with nothing. Repeated rows are returned each; rows
    without a doc_id link with nothing and have no component.
    """
    profiles = stored(set_profiles(docs, shingle_words, percent), "shingle-sets")
    sets = profiles.where("n_shingles > 0 and doc_id is not null")
    # Documents with equal sets are one class, known by its smallest doc_id.
    classes = sets.groupBy("whole", "n_shingles").agg(F.min("doc_id").alias("id"), F.min("start").alias("start"))
    classes = stored(classes, "shingle-classes")
    groups = classes.groupBy("start", "n_shingles").agg(F.min("id").alias("grp"))
    members = stored(classes.join(groups, ["start", "n_shingles"]).select("id", "grp", F.col("n_shingles").alias("n")), "shingle-groups")

    # One document stands for its group. Others that slip in add pairs to verify, no more.
    heads = sets.where(perhaps_among(members.where("id = grp").select("grp"))).withColumnRenamed("doc_id", "grp")
    postings = heads.select("grp", F.col("n_shingles").alias("n"), F.posexplode("prefix").alias("pos", "token"))
    # The first shingle a similar pair shares leaves enough behind it on both
    # sides; rows of later ones may go.
    early = f"(100 + {percent}) * least(n - pos, {{m}} - {{pos2}}) >= {percent} * (n + {{m}})"
    # Few shingles are shared, so all others are dropped in the one shuffle that
    # finds them. It also names the group that the others are first held against.
    same = Window.partitionBy("token")
    postings = postings.repartition("token").withColumns({"hub": F.min(F.struct("grp", "n", "pos")).over(same), "hi": F.max("grp").over(same)}).where("hub.grp < hi")
    hub = F.when(F.expr("hub.grp < grp and " + early.format(m="hub.n", pos2="hub.pos")), F.col("hub.grp"))
    postings = stored(postings.withColumn("hub", hub).drop("hi"), "shared-shingles")

    first = postings.where("hub is not null").select("hub", "grp").union(members.where("id != grp").select("grp", "id")).toDF("a", "b").distinct()
    first = stored(first, "first-pairs")
    texts = docs.select("doc_id", "text").where("doc_id is not null")
    links = stored(verified(first, texts, shingle_words, percent), "first-links")
    reached = components(links)

    # What is left: groups that share a shingle and are not all in one component.
    placed = members.join(reached, F.col("id") == F.col("node"), "left")
    placed = stored(placed.select("id", "grp", "n", F.coalesce("component", "id").alias("c")), "first-components")
    spans = placed.groupBy("grp").agg(F.min("c").alias("c0"), F.max("c").alias("c1"))
    open_ = postings.drop("hub").join(spans, "grp").withColumns({"lo": F.min("c0").over(same), "hi": F.max("c1").over(same)})
    open_ = stored(open_.where("lo < hi").drop("lo", "hi"), "open-shingles")
    other = open_.select("token", *(F.col(c).alias(d) for c, d in (("grp", "grp2"), ("n", "m"), ("pos", "pos2"), ("c0", "d0"), ("c1", "d1"))))
    met = open_.join(other, "token").where("grp < grp2 and (c0 != d0 or c1 != d1 or c0 != c1) and " + early.format(m="m", pos2="pos2"))
    met = stored(met.select("grp", "grp2", "n", "m").distinct(), "open-pairs")
    # All they can share are common prefix shingles and one side's remainder.
    prefixes = sets.where(perhaps_among(met.select(F.explode(F.array("grp", "grp2"))))).select(F.col("doc_id").alias("grp"), "prefix")
    prefixes = stored(prefixes, "open-prefixes")
    met = met.join(prefixes, "grp").join(prefixes.toDF("grp2", "prefix2"), "grp2").where(
        f"(100 + {percent}) * (size(array_intersect(prefix, prefix2)) + greatest(n - size(prefix), m - size(prefix2)))"
        f" >= {percent} * (n + m)"
    ).select("grp", "grp2")
    inner = spans.where("c0 != c1").select("grp", F.col("grp").alias("grp2"))
    left, right = placed.select("grp", F.col("id").alias("a"), F.col("c").alias("ca")), placed.select(F.col("grp").alias("grp2"), F.col("id").alias("b"), F.col("c").alias("cb"))
    rest = met.union(inner).join(left, "grp").join(right, "grp2").where("ca != cb and (grp != grp2 or a < b)").select("a", "b")
    rest = stored(rest.join(first, ["a", "b"], "left_anti"), "other-pairs")
    reached = components(links.union(verified(rest, texts, shingle_words, percent)))

    by_class = classes.join(reached, F.col("id") == F.col("node"), "left").select(
        "whole", F.col("n_shingles").alias("_n"), F.coalesce("component", "id").alias("component")
    )
    own = (profiles["whole"] == by_class["whole"]) & (F.col("n_shingles") == F.col("_n"))
    return profiles.select("doc_id", "n_shingles", "whole").join(by_class, own, "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id")
    )


def one_of_each(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each near-duplicate component: the one
    with the smallest doc_id.

    Rows that share a doc_id are one document: one of them stays, or none if
    any is a copy of an earlier document. Rows without a doc_id all stay.
    """
    found = near_duplicates(docs, shingle_words, percent)
    copies = stored(found.where("component_id != doc_id").select("doc_id").distinct(), "copies")
    perhaps = perhaps_among(copies)
    kept = docs.where(~perhaps).union(docs.where(perhaps).join(copies, "doc_id", "left_anti").select(*docs.columns))
    repeated = stored(found.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*docs.columns)
    return kept.join(repeated, "doc_id", "left_anti").select(*docs.columns).union(once)
