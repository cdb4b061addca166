"""Cutting a corpus into contiguous shards of equal size in bytes.

Documents are put in one global order, by a hash of their text and then by id, so
equal texts stand together and everything else is shuffled. Range partitions of that
order are summed, the partition totals give each partition's offset, and running
sums within the partitions give every document's place on one line of bytes. The
line is cut at equal distances. Only narrow rows are sorted: a cut is remembered as
the (hash, id) at which the next shard starts, so the texts themselves are assigned
to shards where they lie, without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlog.llm.tables import store
from starlog.llm.text import whole

# Bytes that storing a document costs beside its text.
ROW_OVERHEAD = 16

# How far a cut may move to fall between different texts, as a share of a shard.
MOVABLE = 0.01


def document_size(text: Column) -> Column:
    """Bytes a document takes: its text in UTF-8 (none for null) and a fixed overhead."""
    return (F.octet_length(whole(text)) + ROW_OVERHEAD).cast("long")


def text_hash(text: Column) -> Column:
    return F.xxhash64(whole(text))


@dataclass(frozen=True)
class Cuts:
    """Where shards 1, 2, ... start in the order (text hash, id).

    A start without an id lies before all documents with its hash. Null ids come
    first within a hash.
    """

    starts: tuple[tuple[int, int | None], ...]

    def shard_of(self, hashed: Column, key: Column) -> Column:
        """The shard of a document: how many shards start at or before its place."""
        shard = F.lit(0)
        for start_hash, start_key in self.starts:
            reached = hashed > start_hash
            if start_key is None:
                reached = hashed >= start_hash
            else:
                reached = reached | (
                    (hashed == start_hash) & F.coalesce(key >= start_key, F.lit(False))
                )
            shard = shard + reached.cast("int")
        return shard


def _placed(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Id, hash, size and checksum of each document with its row number and byte
    offset in the global order."""
    order = ("text_hash", "key")
    rows = docs.select(
        F.col(key).alias("key"),
        text_hash(F.col(text)).alias("text_hash"),
        document_size(F.col(text)).alias("size"),
        F.crc32(F.encode(whole(F.col(text)), "UTF-8")).alias("text_crc32"),
    )
    parts = store(
        store(rows, "document-sizes")
        .repartitionByRange(*order)
        .withColumn("part", F.spark_partition_id()),
        "document-order",
    )
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        parts.groupBy("part")
        .agg(F.sum("size").alias("part_bytes"), F.count(F.lit(1)).alias("part_rows"))
        .select(
            "part",
            F.coalesce(F.sum("part_bytes").over(earlier), F.lit(0)).alias("bytes_before"),
            F.coalesce(F.sum("part_rows").over(earlier), F.lit(0)).alias("rows_before"),
        )
    )
    within = Window.partitionBy("part").orderBy(*order)
    return parts.join(offsets, "part").select(
        *rows.columns,
        (F.col("rows_before") + F.row_number().over(within) - 1).alias("row"),
        (
            F.col("bytes_before")
            + F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0))
            - F.col("size")
        ).alias("offset"),
    )


def _find_cuts(placed: DataFrame, shards: int) -> Cuts:
    """Cut the line of bytes at equal distances; reads a few values per shard."""
    total = placed.agg(F.sum("size")).first()[0]
    if not total:
        return Cuts(())
    middle = F.col("offset") + F.col("size") / 2
    firsts = (
        placed.groupBy(F.floor(middle * shards / total).alias("shard"))
        .agg(F.min(F.struct("text_hash", "key")).alias("start"))
        .collect()
    )
    starts = {row["shard"]: tuple(row["start"]) for row in firsts}
    hashes = {start[0] for start in starts.values()}
    groups = {
        row["text_hash"]: row
        for row in placed.where(F.col("text_hash").isin(*hashes))
        .groupBy("text_hash")
        .agg(F.min("offset").alias("begin"), F.max(F.col("offset") + F.col("size")).alias("end"))
        .collect()
    }
    cuts: list[tuple[int, int | None]] = []
    for shard in range(shards - 1, 0, -1):
        if shard in starts:
            start = starts[shard]
            group = groups[start[0]]
            cut = shard * total / shards
            nearer_end = cut - group["begin"] > group["end"] - cut
            edge = group["end"] if nearer_end else group["begin"]
            if abs(edge - cut) <= MOVABLE * total / shards:
                start = (start[0] + nearer_end, None)
            cuts.append(start)
        elif cuts:
            cuts.append(cuts[-1])
    return Cuts(tuple(reversed(cuts)))


def assign_shards(
    docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Every document's shard and its slot there, without the text.

    Returns the key column, size (bytes), text_crc32 (checksum of the UTF-8 text),
    shard (0 to ``shards`` - 1) and slot (from 0 without gaps). Shards hold nearly
    equal bytes, as far as single documents allow; with fewer documents than shards
    some stay empty. Equal texts stand together. A cut that would part them moves to the
    nearer edge of their group if that is at most ``MOVABLE`` of a shard away; otherwise
    it parts them, whatever the size of the group. Null texts count as empty. Rows equal in id and text share a
    shard and get their slots in any order. Other columns are ignored.
    """
    placed = store(_placed(docs, key, text), "document-places")
    shard = _find_cuts(placed, shards).shard_of(F.col("text_hash"), F.col("key"))
    assigned = placed.withColumn("shard", shard)
    firsts = assigned.groupBy("shard").agg(F.min("row").alias("first_row"))
    return assigned.join(F.broadcast(firsts), "shard").select(
        F.col("key").alias(key),
        "size",
        "text_crc32",
        "shard",
        (F.col("row") - F.col("first_row")).alias("slot"),
    )


def shard_documents(
    docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``docs`` with a column ``shard``, as by ``assign_shards``.

    All columns and rows are kept; a column already named ``shard`` is replaced. The
    documents are not moved: write the result partitioned by ``shard`` to get one
    folder each.
    """
    cuts = _find_cuts(store(_placed(docs, key, text), "document-places"), shards)
    return docs.withColumn("shard", cuts.shard_of(text_hash(F.col(text)), F.col(key)))


def shard_report(docs: DataFrame, shards: int = 40) -> DataFrame:
    """Per document: its size, checksum, shard and slot under the equal-bytes law."""
    return assign_shards(docs, shards).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
