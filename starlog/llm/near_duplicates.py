"""Near-duplicate documents by SimHash fingerprints.

Every document gets a 64-bit fingerprint of its word shingles; documents whose
fingerprints differ in few bits are linked, and linked documents form a group.
Equal fingerprints are folded into one first. A small vantage-point tree, grown from
a sample, deals the distinct fingerprints to shards, those near a boundary to both
sides; each shard finds its exact links with a tree of its own; and links that meet
across shards are merged until every group has one label. The sample only balances
the shards: whatever it holds, no link is lost.

A shard that is still too large for one task is dealt again by a fresh tree, as often as
that makes it smaller. Many near copies of one text lie so close together that no vantage
point parts them. Only such a shard is dealt out by variants instead:
each fingerprint goes to all values within half the allowed bits of it, where it meets
every fingerprint it is linked to, in groups of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlog.llm.hamming_tree import components, grow, leaves
from starlog.llm.tables import free_name, store

SHINGLE_WORDS = 3
MAX_BITS = 2

# Fingerprints that steer the dealing, and how many a shard should hold. Shards of more
# than twice that many are linked by variants.
SAMPLE = 16_384
SHARD_SIZE = 8_192

# A crowded shard that kept most of the fingerprints it was cut from is no longer divided.
_STUCK = "size > 0.8 * origin"

# Odd factor that numbers the parts of a shard.
_MIX = np.int64(6_364_136_223_846_793_005)

_SEED = 42
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text, as an unsigned 64-bit integer.

    A-Z are lower-cased and words are separated by ASCII white space. A bit is set if
    it is set in more than half of the shingles' XXH64 hashes, repeats included. A
    text with fewer words is one shingle; a text without words gives 0.
    """
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    count = len(words) - width + 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(b" ".join(s), _SEED) for s in zip(*(words[i:] for i in range(width)), strict=False)),
        dtype="<u8",
        count=count,
    )
    lanes = hashes.view(np.uint8).reshape(count, 8)
    ones = [np.bincount(lanes[:, k], minlength=256) @ _BITS_OF_BYTE for k in range(8)]
    majority = 2 * np.concatenate(ones) > count
    return int(np.packbits(majority, bitorder="little").view("<u8")[0])


def fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Per row of ``docs``: key, row_hash (of id and text) and print (the signed
    64-bit form of the fingerprint)."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        prints = np.fromiter((fingerprint(t, shingle_words) for t in texts), np.uint64, len(texts))
        return pd.Series(prints.view(np.int64))

    return docs.select(
        F.col(key).alias("key"),
        F.xxhash64(F.col(key), F.col(text)).alias("row_hash"),
        simhash(F.col(text)).alias("print"),
    )


def links_by_variants(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b), a > b, that connect the same fingerprints as all pairs within
    ``max_bits`` do, however close together they lie.

    Halfway between two such fingerprints lies a value that one reaches by flipping at
    most half of ``max_bits``, rounded down, and the other by at most half, rounded up.
    At every value, all that reach it are linked to the smallest of the first sort. For
    2 bits that makes 65 rows per fingerprint, and at most 65 fingerprints per value.
    """
    flips = [
        (int(np.uint64(sum(1 << bit for bit in bits)).view(np.int64)), n <= max_bits // 2)
        for n in range((max_bits + 1) // 2 + 1)
        for bits in combinations(range(64), n)
    ]
    masks = prints.sparkSession.createDataFrame(flips, "mask long, near boolean")
    nearest = F.min(F.when(F.col("near"), F.col("print"))).over(Window.partitionBy("variant"))
    return (
        prints.repartition("print")
        .crossJoin(F.broadcast(masks))
        .select("print", "near", F.col("print").bitwiseXOR(F.col("mask")).alias("variant"))
        .select("print", nearest.alias("nearest"))
        .where("print != nearest")
        .select(F.greatest("print", "nearest").alias("a"), F.least("print", "nearest").alias("b"))
    )


def _deal(rows: DataFrame, largest: int, max_bits: int) -> DataFrame:
    """Divide the shards of ``rows`` (shard, print, room) by one tree, grown from a sample.

    The tree has so many leaves that they would cut the largest shard to size. ``room`` is
    kept: the size of the shard that a fingerprint comes from.
    """
    first = rows.select("print").orderBy(F.xxhash64("print")).limit(SAMPLE).toPandas()["print"]
    sample = np.unique(first.to_numpy(np.int64))
    leaf_size = max(1, len(sample) * SHARD_SIZE // largest)
    tree = grow(sample.view(np.uint64), max_bits, leaf_size, depth=12)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            points, shard = batch["print"].to_numpy(np.int64), batch["shard"].to_numpy(np.int64)
            everywhere = np.arange(len(points))
            for leaf, at in leaves(tree, points.view(np.uint64), everywhere, max_bits):
                # Shards that get the same number by chance are merely searched together.
                own = shard[at] * _MIX + leaf
                yield pd.DataFrame({"shard": own, "print": points[at], "room": batch["room"].to_numpy()[at]})

    return rows.mapInPandas(deal, "shard long, print long, room long")


def linked_prints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b), a > b, that connect the same distinct fingerprints as all pairs
    within ``max_bits`` do."""

    def link(shard: pd.DataFrame) -> pd.DataFrame:
        points = np.sort(shard["print"].to_numpy(np.int64))
        first = points[components(points.view(np.uint64), max_bits)]
        return pd.DataFrame({"a": points, "b": first})[points != first]

    largest = prints.count()
    waiting = prints.select(F.lit(0).cast("long").alias("shard"), "print", F.lit(largest).alias("room"))
    found = []
    while largest:
        dealt = store(_deal(waiting, largest, max_bits), "dealt")
        sizes = dealt.groupBy("shard").agg(F.count(F.lit(1)).alias("size"), F.max("room").alias("origin"))
        crowded = store(sizes.where(F.col("size") > 2 * SHARD_SIZE), "crowded")
        largest = crowded.where(f"NOT ({_STUCK})").agg(F.max("size")).first()[0]
        fitting = dealt
        if not crowded.isEmpty():
            fitting = dealt.join(crowded, "shard", "left_anti")
            close = dealt.join(crowded.where(_STUCK), "shard", "left_semi").select("print").distinct()
            found.append(links_by_variants(close, max_bits))
            waiting = dealt.join(crowded.where(f"NOT ({_STUCK})"), "shard").select(
                "shard", "print", F.col("size").alias("room")
            )
        found.append(fitting.groupBy("shard").applyInPandas(link, "a long, b long"))
    return reduce(DataFrame.unionByName, found, prints.sparkSession.createDataFrame([], "a long, b long"))


def merge_links(links: DataFrame) -> DataFrame:
    """One row (a, b) per linked value: b is the smallest value that a reaches.

    Each round first points the larger neighbours of every value at its smallest
    neighbour and then does the same among the smaller ones, until nothing changes.
    """

    def smallest(edges: DataFrame) -> DataFrame:
        lows = edges.groupBy("a").agg(F.min("b").alias("low"))
        return edges.join(lows, "a").select("a", "b", F.least("a", "low").alias("low"))

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % 1_000_003)).first())

    edges = store(links.distinct(), "links")
    before, after = None, state(edges)
    while before != after:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        inward = smallest(large.distinct())
        small = inward.select("a", F.col("low").alias("b")).unionByName(
            inward.where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        )
        edges = store(small.distinct(), "links")
        before, after = after, state(edges)
    return edges


def _groups(rows: DataFrame, max_bits: int) -> DataFrame:
    """Per distinct fingerprint its group's first document: print, first."""
    first = F.min(F.struct(F.isnull("key").alias("unnamed"), "key", "row_hash")).alias("first")
    prints = store(rows.groupBy("print").agg(first), "fingerprints")
    labels = merge_links(linked_prints(prints.select("print"), max_bits))
    labelled = prints.join(labels, F.col("print") == F.col("a"), "left").select(
        "print", F.coalesce("b", "print").alias("label"), "first"
    )
    firsts = labelled.groupBy("label").agg(F.min("first").alias("first"))
    return labelled.drop("first").join(firsts, "label").select("print", "first")


def near_duplicate_groups(
    docs: DataFrame,
    max_bits: int = MAX_BITS,
    shingle_words: int = SHINGLE_WORDS,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """One row per row of ``docs``: its key, fingerprint (16 hexadecimal digits) and
    component_id, the smallest key in its group.

    Groups are the connected components of documents whose fingerprints differ in at
    most ``max_bits`` bits. Null and blank texts have fingerprint 0 and are linked
    like any other. The component of documents without any key is null. Other columns
    are ignored.
    """
    rows = store(fingerprints(docs, shingle_words, key, text), "simhash")
    return rows.join(_groups(rows, max_bits), "print").select(
        F.col("key").alias(key),
        F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.col("first.key").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    max_bits: int = MAX_BITS,
    shingle_words: int = SHINGLE_WORDS,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """``docs`` with one row of every near-duplicate group: the one with the smallest
    key, whole and with all columns. Of fully repeated rows one stays."""
    rows = store(fingerprints(docs, shingle_words, key, text), "simhash")
    row_hash = free_name(docs, "row_hash")
    kept = _groups(rows, max_bits).select(F.col("first.row_hash").alias(row_hash)).distinct()
    hashed = docs.withColumn(row_hash, F.xxhash64(F.col(key), F.col(text)))
    return (
        hashed.join(kept, row_hash, "left_semi")
        .dropDuplicates([row_hash, key, text])
        .drop(row_hash)
    )
