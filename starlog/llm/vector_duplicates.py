"""Near-duplicate embeddings: vectors of one label whose cosine reaches a threshold.

Equal vectors are folded into one that counts for all. The distinct ones are hashed to
cells of the E8 lattice (see ``lattice``) in several tables; each is compared with the
vectors at home in its own cell and in the closest cells around it, and every pair found
is verified by its cosine. Only cells where vectors meet are sent their members, so
vectors without neighbours are moved once.

A pair often meets in several cells. Every vector carries the numbers of its cells, which
tell where a pair meets first, and only there it counts. So links can be counted inside
the tasks, and no list of pairs is ever written. Crowded cells are split into blocks, and
each pair of blocks is a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlog.llm.hamming_tree import join_labels
from starlog.llm.lattice import LatticeHash
from starlog.llm.near_duplicates import merge_links
from starlog.llm.tables import store

MIN_COSINE = 0.98

# Members of a cell that are compared as one block.
BLOCK_SIZE = 2_048

# Pairs whose vectors are looked up at once; bounds memory.
_PAIRS = 50_000


def _comparable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite entry, and not all zero."""
    finite = F.forall(
        vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))
    )
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _unit(vectors: pd.Series) -> np.ndarray:
    """Vectors of one length as rows of length 1, in double precision."""
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _cells(hashing: LatticeHash):
    @F.pandas_udf("array<long>")
    def cells(vectors: pd.Series, labels: pd.Series) -> pd.Series:
        found = pd.Series([None] * len(vectors), dtype=object)
        for _, at in vectors.groupby(vectors.map(len)).indices.items():
            own = hashing.cells(_unit(vectors.iloc[at]), labels.iloc[at].to_numpy(np.int64))
            found.iloc[at] = list(own.reshape(len(at), -1))
        return found

    return cells


def _distinct_vectors(rows: DataFrame, hashing: LatticeHash) -> DataFrame:
    """Per distinct label and vector: a node number, the smallest key, the number of copies
    and the cells it visits."""
    folded = rows.groupBy("hash_1", "hash_2").agg(
        F.min("key").alias("first_key"),
        F.count(F.lit(1)).alias("copies"),
        F.any_value("label").alias("label"),
        F.any_value("vector").alias("vector"),
    )
    return store(
        folded.withColumns(
            {
                "node": F.monotonically_increasing_id(),
                "cells": _cells(hashing)("vector", F.xxhash64("label", F.size("vector"))),
            }
        ).drop("label"),
        "distinct-vectors",
    )


def _meetings(nodes: DataFrame, per_table: int) -> DataFrame:
    """One row per vector and task: the vectors of a cell that is some vector's own and
    visited by others. ``low`` and ``high`` number the two blocks that the task compares."""
    visits = nodes.select("node", F.posexplode("cells").alias("place", "cell")).select(
        "node",
        "cell",
        F.floor(F.col("place") / per_table).cast("int").alias("table"),
        (F.col("place") % per_table == 0).alias("own"),
    )
    shared = (
        visits.groupBy("cell")
        .agg(F.count(F.lit(1)).alias("members"), F.max("own").alias("inhabited"))
        .where("members > 1 AND inhabited")
        .select("cell", F.ceil(F.col("members") / BLOCK_SIZE).alias("blocks"))
    )
    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    return (
        visits.join(shared, "cell")
        .withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
        .select("node", "cell", "table", "own", "block", "low", "high")
    )


def _whole_tasks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The same rows, but no task is divided between two frames."""
    rest = None
    for batch in batches:
        rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        task = rows[["cell", "low", "high"]].to_numpy()
        last = int(np.flatnonzero((task != task[-1]).any(axis=1)).max(initial=-1)) + 1
        rest = rows.iloc[last:]
        if last:
            yield rows.iloc[:last]
    if rest is not None:
        yield rest


def _candidates(rows: pd.DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs to compare: a vector in its own cell with any later one of its
    task. Vectors at home come first within a task."""
    task = rows[["cell", "low", "high"]].to_numpy()
    starts = np.flatnonzero(np.append(True, (task[1:] != task[:-1]).any(axis=1)))
    sizes = np.diff(starts, append=len(rows))
    end = np.repeat(starts + sizes, sizes)
    partners = np.where(rows["own"], end - np.arange(len(rows)) - 1, 0)
    block, divided = rows["block"].to_numpy(), (rows["low"] != rows["high"]).to_numpy()
    done = np.cumsum(partners)
    first = 0
    while first < len(rows):
        last = max(first + 1, int(np.searchsorted(done, done[first] - partners[first] + _PAIRS)))
        count = partners[first:last]
        a = np.repeat(np.arange(first, last), count)
        b = a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(count) - count, count)
        # A task over two blocks leaves the pairs within a block to that block's own task.
        compared = ~divided[a] | (block[a] != block[b])
        yield a[compared], b[compared]
        first = last


def _meet_first(cells: np.ndarray, table: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether a[i] and b[i] meet in no earlier cell than a[i]'s own in this table.

    Cells are ordered by table and then by number.
    """
    a_cells, b_cells = cells[a], cells[b]
    in_a_home = (a_cells[:, :, :1] == b_cells).any(axis=2)
    in_b_home = (b_cells[:, :, :1] == a_cells).any(axis=2)
    at = np.arange(len(a)), table[a]
    earlier = ((in_a_home | in_b_home) & (np.arange(cells.shape[1]) < table[a][:, None])).any(axis=1)
    other = in_b_home[at] & (b_cells[:, :, 0][at] < a_cells[:, :, 0][at])
    return ~earlier & ~other


def _link(per_table: int, min_cosine: float):
    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _whole_tasks(batches):
            cells = np.stack(rows["cells"].to_numpy()).reshape(len(rows), -1, per_table)
            table, copies = rows["table"].to_numpy(), rows["copies"].to_numpy()
            length = rows["vector"].map(len).to_numpy()
            vectors = np.zeros((len(rows), length.max()))
            for size in np.unique(length):
                vectors[length == size, :size] = _unit(rows["vector"][length == size])
            links, labels = np.zeros(len(rows), np.int64), np.arange(len(rows))
            for a, b in _candidates(rows):
                near = np.einsum("ij,ij->i", vectors[a], vectors[b]) >= min_cosine
                a, b = a[near], b[near]
                new = _meet_first(cells, table, a, b)
                a, b = a[new], b[new]
                np.add.at(links, a, copies[b])
                np.add.at(links, b, copies[a])
                labels = join_labels(labels, a, b)
            node = rows["node"].to_numpy()
            yield pd.DataFrame({"node": node, "links": links, "label": node[labels]})[links > 0]

    return link


def near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """One row per row of ``vectors``: its key, n_links (other rows of the same label whose
    cosine is at least ``min_cosine``), component_id (the smallest key reachable over
    links) and kept, whether that is its own.

    A pair right at the threshold is found with a chance of over 99.9 percent, closer ones
    more surely; none below it counts. Rows with a null label, and vectors that are null,
    empty, zero or hold null or non-finite entries, have no links and are their own
    component. Vectors of different lengths are never linked. Repeated rows are linked
    with each other. The component of rows without any key is null, and they are not kept.
    Other columns are ignored.
    """
    hashing = LatticeHash(radius=float(np.sqrt(2 - 2 * min_cosine)))
    per_table = hashing.probes + 1
    usable = F.col(label).isNotNull() & _comparable(F.col(vector))
    # Two independent hashes of 64 bits stand for label and vector.
    rows = vectors.select(
        F.col(key).alias("key"),
        F.col(label).alias("label"),
        F.col(vector).alias("vector"),
        F.when(usable, F.xxhash64(label, vector)).alias("hash_1"),
        F.when(usable, F.xxhash64(F.lit(1), label, vector)).alias("hash_2"),
    )
    nodes = _distinct_vectors(rows.where("hash_1 IS NOT NULL"), hashing)
    task = ["cell", "low", "high"]
    found = store(
        _meetings(nodes, per_table)
        .join(nodes.select("node", "copies", "vector", "cells"), "node")
        .repartition(*task)
        .sortWithinPartitions(*task, F.desc("own"))
        .mapInPandas(_link(per_table, min_cosine), "node long, links long, label long"),
        "vector-links",
    )
    edges = found.where("node != label").select(
        F.greatest("node", "label").alias("a"), F.least("node", "label").alias("b")
    )
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    grouped = (
        nodes.select("node", "hash_1", "hash_2", "first_key", "copies")
        .join(links, "node", "left")
        .join(merge_links(edges), F.col("node") == F.col("a"), "left")
        .withColumn("component", F.coalesce("b", "node"))
    )
    firsts = grouped.groupBy("component").agg(F.min("first_key").alias("component_id"))
    known = grouped.join(firsts, "component").select(
        "hash_1",
        "hash_2",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        "component_id",
    )
    component = F.when(F.col("hash_1").isNull(), F.col("key")).otherwise(F.col("component_id"))
    return (
        rows.drop("label", "vector")
        .join(known, ["hash_1", "hash_2"], "left")
        .select(
            F.col("key").alias(key),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            component.alias("component_id"),
            F.coalesce(F.col("key") == component, F.lit(False)).alias("kept"),
        )
    )
