"""Near-duplicate documents by weighted MinHash.

A document is the set of its runs of five words, each weighted by how often it
stands there and by how rare its words are in the corpus.  Improved consistent
weighted sampling draws ``rows * bands`` runs from it, so that two documents
draw the same run with a probability equal to their weighted Jaccard
similarity.  Documents that agree on all rows of a band share a bucket.  In
each bucket the most widely shared document leads, the others are compared with
it exactly, and another leader follows for those out of its reach, as long as
links are found in the bucket.  What is left then is compared pair by pair, but for pairs that cannot be
similar by their distances from the first leader or by their profiles.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.llm.common import documents, mix, shingles, slices, stored, words_of
from sunledger.llm.graph import components, joined_classes

_DRAWS = 1 << 14
_WORD_BITS = 18


def word_rarity(docs: DataFrame) -> np.ndarray:
    """Inverse document frequency of words, hashed into 2**18 places, over all texts."""

    def count(parts):
        seen, texts = np.zeros(1 << _WORD_BITS, np.int64), 0
        for part in slices(parts, "text"):
            words = words_of(part["text"])
            place = (words.key >> np.uint64(64 - _WORD_BITS)).astype(np.int64)
            once = np.unique(words.text_of << _WORD_BITS | place)
            seen += np.bincount(once & (1 << _WORD_BITS) - 1, minlength=1 << _WORD_BITS)
            texts += len(part)
        at = np.append(np.flatnonzero(seen), -1)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(np.append(seen[at[:-1]], texts))], ["place", "texts"])

    found = docs.select("text").mapInArrow(count, "place long, texts long").groupBy("place").agg(F.sum("texts").alias("texts"))
    found = found.toPandas().set_index("place")["texts"]  # 2**18 + 1 rows at most
    held = found.reindex(range(1 << _WORD_BITS), fill_value=0).to_numpy()
    return (1 + np.log((1 + found.get(-1, 0)) / (1 + held))).astype(np.float32)


def weighted_runs(texts: pa.Array, rarity: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct runs of ``size`` words in each text: text, hash (48 bits), weight; sorted by both."""
    words = words_of(texts)
    key, at = shingles(words, size)
    rare = np.concatenate([[0], np.cumsum(rarity[words.key >> np.uint64(64 - _WORD_BITS)], dtype=np.float64)])
    end = np.minimum(at + size, words.first[1:][words.text_of[at]])
    weight = (rare[end] - rare[at]) / (end - at)
    both = words.text_of[at].astype(np.uint64) << np.uint64(48) | key >> np.uint64(16)
    order = np.argsort(both)
    both, weight = both[order], weight[order]
    first = np.flatnonzero(np.append(True, both[1:] != both[:-1])[: len(both)])
    times = np.diff(np.append(first, len(both)))
    # Equal runs must weigh the same to the last bit wherever they stand.
    weight = np.round(weight[first] * 64) / 64 * times
    both = both[first]
    return (both >> np.uint64(48)).astype(np.int64), both & np.uint64((1 << 48) - 1), weight


def _signer(bands: int, rows: int):
    """Draws of improved consistent weighted sampling, as one hash for each band and text."""
    dice = np.random.default_rng(11)
    rate = dice.gamma(2, 1, _DRAWS).astype(np.float32)
    height = np.log(dice.gamma(2, 1, _DRAWS)).astype(np.float32)
    shift = dice.random(_DRAWS).astype(np.float32)
    turns = dice.integers(1, 1 << 63, bands * rows, dtype=np.uint64) | np.uint64(1)

    def sign(text: np.ndarray, run: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first = np.flatnonzero(np.append(True, text[1:] != text[:-1])[: len(text)])
        out, level = np.zeros((bands, len(first)), np.uint64), np.log(weight).astype(np.float32)
        if len(first):
            for i, turn in enumerate(turns):
                mixed = run * turn
                at = (mixed >> np.uint64(50)).astype(np.int32)
                r = rate[at]
                step = np.floor(level / r + shift[at])
                value = height[at] - r * (step - shift[at] + 1)
                # One number orders by value and tells the run and its step: floats as ordered integers, then a hash.
                bits = value.view(np.int32)
                ordered = (bits ^ (bits >> 31 & 0x7FFFFFFF)).astype(np.int64) + (1 << 31)
                name = (mixed ^ mixed >> np.uint64(29)) + step.astype(np.int64).astype(np.uint64) * np.uint64(0x9E3779B1) & np.uint64(0xFFFFFFFF)
                drawn = np.minimum.reduceat(ordered.astype(np.uint64) << np.uint64(32) | name, first)
                out[i // rows] = mix(out[i // rows] * np.uint64(31) + (drawn & np.uint64(0xFFFFFFFF)) + np.uint64(i))
        return text[first], out.T

    return sign


def _similarity(pairs: DataFrame, texts: DataFrame, rarity) -> DataFrame:
    """The pairs (a, b) with the weighted Jaccard similarity of their texts."""

    def compare(parts):
        for part in slices(slices(parts, "left"), "right"):
            sides = [weighted_runs(part[side], rarity.value) for side in ("left", "right")]
            keys = [text.astype(np.uint64) << np.uint64(48) | run for text, run, _ in sides]
            total = sum(np.bincount(text, weight, minlength=len(part)) for text, _, weight in sides)
            _, i, j = np.intersect1d(*keys, assume_unique=True, return_indices=True)
            shared = np.bincount(sides[0][0][i], np.minimum(sides[0][2][i], sides[1][2][j]), minlength=len(part))
            score = shared / np.maximum(total - shared, 1e-9)
            yield pa.RecordBatch.from_arrays([part["a"], part["b"], pa.array(score)], ["a", "b", "similarity"])

    left, right = (texts.select(F.col("node").alias(n), F.col("text").alias(side)) for n, side in (("a", "left"), ("b", "right")))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInArrow(compare, "a long, b long, similarity double")


def _profiles(texts: DataFrame, rarity, groups: int = 128) -> DataFrame:
    """(node, profile): the weight of each text's runs, summed by groups of run hashes."""

    def profile(parts):
        for part in slices(parts, "text"):
            text, run, weight = weighted_runs(part["text"], rarity.value)
            sums = np.bincount(text * groups + (run % np.uint64(groups)).astype(np.int64), weight, minlength=len(part) * groups)
            offsets = pa.array(np.arange(len(part) + 1, dtype=np.int32) * groups)
            yield pa.RecordBatch.from_arrays([part["node"], pa.ListArray.from_arrays(offsets, pa.array(sums))], ["node", "profile"])

    return texts.select("node", "text").mapInArrow(profile, "node long, profile array<double>")


def _undecided(members: DataFrame, leaders: DataFrame, scores: DataFrame, label: DataFrame, texts: DataFrame, rarity, least: float) -> DataFrame:
    """The pairs (a, b) that share a bucket but no class and may be similar.

    One minus the similarity is a metric: texts within ``1 - least`` of each
    other differ by no more in their distance from the bucket's leader.  And the
    weight that only one of two texts holds is at least the difference of their
    profiles, which bounds their similarity from above.
    """
    reach = 1 - least + 1e-6
    classes = label.select(F.col("node").alias("_n"), F.col("label").alias("_l"))
    heads = leaders.join(classes, F.col("leader") == F.col("_n"), "left")
    heads = heads.select("band", "bucket", "leader", F.coalesce("_l", "leader").alias("head"))
    placed = members.join(classes, F.col("node") == F.col("_n"), "left").join(heads, ["band", "bucket"])
    placed = placed.withColumns({"a": F.least("node", "leader"), "b": F.greatest("node", "leader"), "class": F.coalesce("_l", "node")})
    away = 1 - F.coalesce("similarity", F.lit(1.0))  # the leader itself has no score
    placed = placed.join(scores, ["a", "b"], "left").select("band", "bucket", "node", "weight", "class", "head", away.alias("away"))
    placed = stored(placed.withColumn("ring", F.floor(F.col("away") / reach)), "placed")
    mixed = placed.join(placed.filter("class != head").select("band", "bucket").distinct(), ["band", "bucket"], "left_semi")
    profiles = _profiles(texts.join(mixed.select("node").distinct(), "node", "left_semi"), rarity)
    mixed = stored(mixed.join(profiles, "node"), "mixed")
    # One of two classes is not the leader's, so it is enough to start from the texts outside that.
    apart = mixed.filter("class != head").withColumn("ring", F.explode(F.sequence(F.col("ring") - 1, F.col("ring") + 1)))
    apart = apart.select("band", "bucket", "ring", *[F.col(c).alias(f"_{c}") for c in ("node", "weight", "class", "away", "profile")])
    differ = F.aggregate(F.zip_with("profile", "_profile", lambda x, y: F.abs(x - y)), F.lit(0.0), lambda x, y: x + y)
    near = (F.abs(F.col("away") - F.col("_away")) <= reach) & (differ <= reach / (2 - reach) * (F.col("weight") + F.col("_weight")))
    pairs = mixed.join(apart, ["band", "bucket", "ring"]).filter((F.col("class") != F.col("_class")) & near)
    return pairs.select(F.least("node", "_node").alias("a"), F.greatest("node", "_node").alias("b")).distinct()


def near_duplicates(docs: DataFrame, least: float = 0.8, bands: int = 10, rows: int = 3) -> DataFrame:
    """(id, class_id) for each row of (id, text): the smallest id among the documents it is connected with.

    Exact copies always share a class, empty and null texts among them.  Other
    texts are linked from a similarity of ``least``.  Rows that share an id
    share a class; rows without an id stay alone and have no class.
    """
    spark = docs.sparkSession
    rarity = spark.sparkContext.broadcast(word_rarity(docs))  # of fixed size

    def signatures(parts):
        sign = _signer(bands, rows)
        for part in slices(parts, "text"):
            runs = weighted_runs(part["text"], rarity.value)
            text, found = sign(*runs)
            lists = pa.array([None] * len(part), pa.list_(pa.int64())).to_pylist()
            for t, row in zip(text, found.view(np.int64).tolist()):
                lists[t] = row
            weight = pa.array(np.bincount(runs[0], runs[2], minlength=len(part)))
            columns = [part["id"], part["copy"], pa.array(lists, pa.list_(pa.int64())), weight]
            yield pa.RecordBatch.from_arrays(columns, ["id", "copy", "bands", "weight"])

    known = docs.filter(F.col("id").isNotNull()).select(F.col("id").cast("long"), "text", F.md5(F.coalesce("text", F.lit("")).cast("binary")).alias("copy"))
    signed = stored(known.mapInArrow(signatures, "id long, copy string, bands array<long>, weight double"), "signatures")
    texts = signed.groupBy("copy").agg(F.min("id").alias("node"), F.first("bands").alias("bands"), F.first("weight").alias("weight"))
    copies = signed.join(texts.select("copy", "node"), "copy").filter("id != node").select(F.col("node").alias("a"), F.col("id").alias("b"))
    buckets = texts.select("node", "weight", F.posexplode("bands").alias("band", "bucket"))
    held = buckets.groupBy("band", "bucket").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    members = stored(buckets.join(held, ["band", "bucket"]), "members")
    shared = members.groupBy("node").agg(F.sum("size").alias("shared"))
    members = stored(members.join(shared, "node"), "members")
    candidates = stored(known.join(shared, F.col("id") == F.col("node"), "left_semi").select(F.col("id").alias("node"), "text").dropDuplicates(["node"]), "candidates")
    label, tested, first = components(copies), None, None

    def compared(pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
        fresh = pairs if tested is None else pairs.join(tested, ["a", "b"], "left_anti")
        scores = stored(_similarity(stored(fresh, "pairs"), candidates, rarity), "scores")
        return scores, scores.filter(F.col("similarity") >= least - 1e-9).select("a", "b")

    left = members
    while True:
        # Every bucket gets a new leader; those that are not yet in its class are compared with it.
        leaders = left.groupBy("band", "bucket").agg(F.max_by("node", F.struct("shared", -F.col("node"))).alias("leader"))
        led = left.join(leaders, ["band", "bucket"])
        mine = label.select(F.col("node").alias("_n"), F.col("label").alias("_l"))
        yours = label.select(F.col("node").alias("_m"), F.col("label").alias("_k"))
        apart = F.coalesce("_l", "node") != F.coalesce("_k", "leader")
        led = led.join(mine, F.col("node") == F.col("_n"), "left").join(yours, F.col("leader") == F.col("_m"), "left").filter(apart)
        led = stored(led.select(*left.columns, F.least("node", "leader").alias("a"), F.greatest("node", "leader").alias("b")), "apart")
        scores, found = compared(led.select("a", "b").distinct())
        first = first or (members, leaders, scores)
        tested = scores.select("a", "b") if tested is None else tested.unionByName(scores.select("a", "b"))
        if found.isEmpty():
            break
        label = joined_classes(label, found)
        # Another leader follows where this one found links, among those that it did not reach.
        fruitful = led.join(found, ["a", "b"], "left_semi").select("band", "bucket").distinct()
        left = stored(led.join(found, ["a", "b"], "left_anti").join(fruitful, ["band", "bucket"], "left_semi").drop("a", "b"), "left")
    _, found = compared(_undecided(*first, label, candidates, rarity, least))
    if not found.isEmpty():
        label = joined_classes(label, found)
    return docs.select("id").join(label, F.col("id") == F.col("node"), "left").select("id", F.coalesce("label", "id").alias("class_id"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of each document: the smallest id among its exact and near copies."""
    docs = documents(spark, data_dir).select(F.col("doc_id").alias("id"), "text")
    return near_duplicates(docs).withColumnRenamed("id", "doc_id")


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents with their columns, one of each class: the one with the smallest id."""
    classes = near_duplicates(docs.select(F.col("doc_id").alias("id"), "text"))
    gone = classes.filter("id != class_id").select(F.col("id").alias("doc_id")).distinct()
    known = docs.join(gone, "doc_id", "left_anti")
    return known.filter("doc_id is not null").dropDuplicates(["doc_id"]).unionByName(known.filter("doc_id is null")).select(*docs.columns)
