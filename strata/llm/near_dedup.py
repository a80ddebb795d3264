"""Near duplicates by fast similarity sketches, banding and exact verification.

A document is its set of word shingles.  Its sketch has a fixed number of bins:
in each round every shingle is thrown into one bin with a random value, bins keep
the first round's smallest, and later rounds only reach bins that are still
empty; the last rounds aim at every bin in turn, so all are filled.  The share of
equal bins of two sketches estimates the similarity of the sets, with the
concentration of full min-wise hashing at the cost of a single pass.

Documents that agree in a whole band of bins are compared on their full sets.
Only connections count, so a band's bucket is not paired up: one member is held
against those of other components, drops out, and the rest follows in further
rounds until every bucket lies within one component.  What is still open after a few
rounds has much in common without being similar enough.  It is dealt anew by its rarest
shingles: two sets can only be similar when they share one of those.  There the join
itself compares sizes, sketches and parity maps.  The maps count, from below, the
shingles that only one of two sets has, so that texts just short of being similar
do not leave the join as pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.hashing import Stretches, mix
from strata.llm.text import read_documents
from strata.operators.graph import components
from strata.session import materialize

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Texts at a similarity of 0.85 share a band with a probability of 0.99999, of 0.8 with 0.999 and of 0.5 with 0.2.
BANDS, BAND_BINS = 30, 7
BINS = BANDS * BAND_BINS
#: Sketches this much below the wanted similarity are six standard deviations off.
SLACK = 0.17
BAND_ROUNDS = 3
#: Bits of a set's parity map.  It tells sets of up to about 3,000 shingles with three quarters in common from similar ones.
PARITY_BITS = 2048
#: Shingles, of eight bytes each, in the sets that are sent to all tasks instead of the pairs to the sets.
BROADCAST_SHINGLES = 4_000_000
_UPPER = np.arange(256, dtype=np.uint8)
_UPPER[65:91] += 32
_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``words`` words, A-Z lower-cased.
    A shorter text is one run; a text without words has none."""
    data = _UPPER[np.frombuffer((text or "").encode(), np.uint8)]
    inside = np.concatenate([[False], ~_SPACE[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    single = Stretches(data).hashes(starts, ends)
    n = min(words, len(single))
    runs = np.full(len(single) - n + 1, n, np.uint64)
    for i in range(n):
        runs = mix(runs * np.uint64(31) + single[i:len(single) - n + 1 + i])
    return np.unique(runs)


def sketch(items: np.ndarray, bins: int = BINS) -> np.ndarray:
    """For each bin the smallest of round number (upper bits) and random value."""
    found = np.full(bins, np.iinfo(np.uint64).max, np.uint64)
    low = np.uint64(48)
    step = max(1, min(bins, 6 * bins // len(items)))
    for first in range(0, bins, step):
        rounds = np.arange(first, min(first + step, bins), dtype=np.uint64)[:, None]
        drawn = mix(items[None, :] + (rounds + np.uint64(1)) * np.uint64(0xD1342543DE82EF95))
        np.minimum.at(found, (drawn % np.uint64(bins)).ravel(), (rounds << low | drawn >> np.uint64(16)).ravel())
        if found.max() < np.iinfo(np.uint64).max:
            return found
    for i in np.flatnonzero(found == np.iinfo(np.uint64).max):
        drawn = mix(items + np.uint64((bins + int(i) + 1) * 0xD1342543DE82EF95 % (1 << 64)))
        found[i] = np.uint64(bins + i) << low | drawn.min() >> np.uint64(16)
    return found


def parity(items: np.ndarray, bits: int = PARITY_BITS) -> np.ndarray:
    """A map with a bit set wherever an odd number of ``items`` falls, in words of 64 bits.
    Two maps never differ in more bits than their sets do in items."""
    odd = np.bincount((items % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _sketches(docs: DataFrame, words: int) -> DataFrame:
    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weights = np.random.default_rng(3).integers(1, 1 << 63, BAND_BINS, np.uint64) | np.uint64(1)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                items = shingles(text, words)
                if not len(items):
                    rows.append((0, 0, [], b""))
                    continue
                bins = sketch(items)
                bands = mix((bins.reshape(BANDS, BAND_BINS) * weights).sum(1) + np.arange(BANDS, dtype=np.uint64))
                rows.append((len(items), int(mix(items).sum().view(np.int64)), bands.view(np.int64),
                             mix(bins).astype(np.uint8).tobytes()))
            yield pd.DataFrame(rows, columns=["n", "all", "bands", "bins"]).assign(doc_id=batch["doc_id"].array)

    return docs.select("doc_id", "text").mapInPandas(measure, "n long, all long, bands array<long>, bins binary, doc_id long")


def _alike(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([float(np.mean(np.frombuffer(x, np.uint8) == np.frombuffer(y, np.uint8))) for x, y in zip(a, b)], dtype=float)


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` (the smallest id that links
    lead to) and ``kept`` (it is its own) for every row of ``docs``.

    Documents are linked when their sets' intersection is at least ``similarity``
    of the union.  A NULL, empty or wordless text is linked with nothing.  Rows
    that repeat an id are that id's document; a NULL id links with nothing."""
    share = F.lit(round(similarity * 100)).cast("long")
    found = materialize(_sketches(docs, words))
    usable = found.filter("n > 0 and doc_id is not null")
    # Equal sets are one class, named by its smallest id.
    classes = materialize(usable.groupBy("n", "all").agg(
        F.min("doc_id").alias("id"), F.min_by("bands", "doc_id").alias("bands"), F.min_by("bins", "doc_id").alias("bins")))
    keys = classes.select("id", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.count(F.lit(1)).alias("c")).filter("c > 1").select("key")
    open_ = materialize(keys.join(shared, "key").select("key", "id", F.col("id").alias("label")))
    sets = materialize(_sets(docs, open_.select(F.col("id").alias("doc_id")).distinct(), words))
    signs = classes.select("id", "n", "bins")
    labels = None
    for rounds in range(1, BAND_ROUNDS + 1):
        # The pivot comes from the bucket's smallest component: a stray is done with in one round.
        sizes = open_.groupBy("key", "label").agg(F.count(F.lit(1)).alias("c"), F.min("id").alias("pivot"))
        pivots = sizes.groupBy("key").agg(
            F.min_by(F.struct("pivot", "label"), F.struct("c", "pivot")).alias("p"), F.count(F.lit(1)).alias("labels"))
        # A bucket within one component is settled and falls out with the join.
        pivots = materialize(pivots.filter("labels > 1").select("key", "p.pivot", F.col("p.label").alias("pivot_label")))
        if pivots.isEmpty():
            break
        held = open_.join(pivots, "key")
        pairs = held.filter("label != pivot_label").select(
            F.least("id", "pivot").alias("a"), F.greatest("id", "pivot").alias("b"))
        links = materialize(_confirmed(pairs.distinct(), signs, sets, share, similarity))
        if not links.isEmpty():
            labels = _merged(labels, links)
        open_ = held.filter("id != pivot").select("key", "id", "label")
        if labels is not None:
            open_ = open_.drop("label").join(labels.withColumnRenamed("node", "id"), "id", "left").select(
                "key", "id", F.coalesce("label", "id").alias("label"))
        if rounds == BAND_ROUNDS:
            rest = _by_rare_shingles(open_.select("id", "label").distinct(), sets, share)
            pairs = materialize(_likely(materialize(rest), signs.join(sets.select("id", "odd"), "id"), share, similarity))
            links = materialize(_similar_sets(pairs, _sets_of(pairs, sets), share))
            labels = labels if links.isEmpty() else _merged(labels, links)
            break
        open_ = materialize(open_)
    named = classes.select("n", "all", "id")
    if labels is not None:
        named = named.join(labels.withColumnRenamed("node", "id"), "id", "left").select(
            "n", "all", F.coalesce("label", "id").alias("id"))
    own = F.when(F.col("n") > 0, F.coalesce("id", "doc_id")).otherwise(F.col("doc_id"))
    return found.select("doc_id", "n", "all").join(named, ["n", "all"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("doc_id").isNotNull(), own).alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def _merged(labels: DataFrame | None, links: DataFrame) -> DataFrame:
    """Component labels once ``links`` are added.  Only the components that they join are walked again."""
    if labels is None:
        return components(links)
    for end in ("a", "b"):
        own = labels.select(F.col("node").alias(end), "label")
        links = links.join(own, end, "left").withColumn(end, F.coalesce("label", end)).drop("label")
    joined = components(links)
    later = joined.select(F.col("node").alias("label"), F.col("label").alias("later"))
    moved = labels.join(later, "label", "left").select("node", F.coalesce("later", "label").alias("label"))
    return materialize(moved.unionByName(joined))


def _sets(docs: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """(``id``, ``items``, ``odd``): the full sets, and their parity maps, of the documents that share a band with another."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                some = batch.iloc[at:at + 500]
                items = [shingles(t, words) for t in some["text"]]
                yield pd.DataFrame({"id": some["doc_id"].array, "items": [x.view(np.int64) for x in items],
                                    "odd": [parity(x) for x in items]})

    texts = docs.select("doc_id", "text").join(wanted, "doc_id", "left_semi")
    return texts.mapInPandas(read, "id long, items array<long>, odd array<long>").dropDuplicates(["id"])


def _by_rare_shingles(open_: DataFrame, sets: DataFrame, share: Column) -> DataFrame:
    """Buckets (``key``, ``id``, ``label``) of the sets that share one of their rarest shingles.  A set looks at as many
    as it could lack in common with a similar one, and one more."""
    items = open_.join(sets, "id").select("id", "label", F.size("items").alias("n"), F.explode("items").alias("key"))
    seen = items.groupBy("key").agg(F.count(F.lit(1)).alias("sets"))
    ordered = (items.join(seen, "key").groupBy("id", "label", "n")
               .agg(F.sort_array(F.collect_list(F.struct("sets", "key"))).alias("rarest")))
    enough = F.col("n") - F.ceil(share * F.col("n") / 100) + 1
    return (ordered.select("id", "label", F.explode(F.slice("rarest", F.lit(1), enough.cast("int"))).alias("item"))
            .filter("item.sets > 1").select("item.key", "id", "label"))


def _likely(buckets: DataFrame, signs: DataFrame, share: Column, similarity: float) -> DataFrame:
    """Pairs (``a``, ``b``, with their sizes) of different components within a bucket whose sizes, parity maps and sketches
    allow them to be similar.  Of the sketches four bits of each bin are compared, sixteen bins at a time."""
    words = range(-(-BINS // 16))
    nibbles = F.hex("bins")  # two digits a bin, of which the second one is kept
    packed = [F.conv(F.regexp_replace(F.substring(nibbles, 32 * i + 1, 32), ".(.)", "$1"), 16, -10).cast("long") for i in words]
    known = materialize(signs.join(buckets.select("id").distinct(), "id", "left_semi").select("id", "n", "odd", F.array(*packed).alias("bits")))
    rows = buckets.join(known, "id")
    a = rows.select("key", F.col("id").alias("a"), F.col("label").alias("la"), F.col("n").alias("na"), F.col("odd").alias("oa"), F.col("bits").alias("ba"))
    b = rows.select("key", F.col("id").alias("b"), F.col("label").alias("lb"), F.col("n").alias("nb"), F.col("odd").alias("ob"), F.col("bits").alias("bb"))
    ones = F.lit(0x1111111111111111)
    different = F.lit(0)
    for i in words:
        x = F.col("ba")[i].bitwiseXOR(F.col("bb")[i])
        any_bit = x
        for step in (1, 2, 3):
            any_bit = any_bit.bitwiseOR(F.shiftrightunsigned(x, step))
        different = different + F.bit_count(any_bit.bitwiseAND(ones))
    sizes = F.least("na", "nb") * 100 >= share * F.greatest("na", "nb")
    apart = sum((F.bit_count(F.col("oa")[i].bitwiseXOR(F.col("ob")[i])) for i in range(PARITY_BITS // 64)), F.lit(0))
    # Sets that differ in d items have (na + nb - d) / 2 in common, and a union of (na + nb + d) / 2.
    close = apart * (100 + share) <= (100 - share) * (F.col("na") + F.col("nb"))
    return (a.join(b, (a["key"] == b["key"]) & (F.col("a") < F.col("b")) & (F.col("la") != F.col("lb")) & sizes & close
                   & (different <= int(BINS * (1 - similarity + SLACK)))).select("a", "b", "na", "nb").distinct())


def _sets_of(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The sets of all ``pairs``; few small ones are marked for broadcast, since each may be in very many pairs."""
    ids = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
    wanted = materialize(sets.select("id", "items").join(ids, "id", "left_semi"))
    size = wanted.agg(F.sum(F.size("items"))).first()[0] or 0
    return F.broadcast(wanted) if size <= BROADCAST_SHINGLES else wanted


def _confirmed(pairs: DataFrame, signs: DataFrame, sets: DataFrame, share: Column, similarity: float) -> DataFrame:
    """The pairs whose full sets are similar enough.  Sizes and sketches that rule it out spare the sets the way."""
    alike = F.pandas_udf(_alike, "double")
    a = signs.select(F.col("id").alias("a"), F.col("n").alias("na"), F.col("bins").alias("sa"))
    b = signs.select(F.col("id").alias("b"), F.col("n").alias("nb"), F.col("bins").alias("sb"))
    likely = (pairs.join(a, "a").join(b, "b")
              .filter(F.least("na", "nb") * 100 >= share * F.greatest("na", "nb"))
              .filter(alike("sa", "sb") >= similarity - SLACK).select("a", "b", "na", "nb"))
    return _similar_sets(likely, sets, share)


def _similar_sets(pairs: DataFrame, sets: DataFrame, share: Column) -> DataFrame:
    """Those of ``pairs`` whose full sets have ``share`` percent of their union in common."""
    both = F.size(F.array_intersect("xa", "xb")).cast("long")
    return (pairs.join(sets.select(F.col("id").alias("a"), F.col("items").alias("xa")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("items").alias("xb")), "b")
            .filter(both * 100 >= share * (F.col("na") + F.col("nb") - both)).select("a", "b"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Links at a similarity of 0.85 over runs of three words."""
    return near_duplicates(read_documents(spark, folder), words=3, similarity=0.85)
