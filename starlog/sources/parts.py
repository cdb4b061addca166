"""Stored tables kept in parts, of which a change reads or rewrites only those it touches.

Every change writes one version folder. ``merge`` stores the parts it touched whole, merged
with what they held before; ``add`` stores the new rows alone and merges a part only now and
then. The commit log names the parts of each version, and a part's content is its last whole
version with all that was added since. Readers never see a half-written change, and writing
the same version again replaces it, which makes a replayed batch harmless.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlog.sources.store import table_sink
from starlog.sources.versions import version_path

_LOG = "version long, tag string, part long, whole boolean"

# The part of rows whose own part is null.
_NO_PART = -1

# A part read from so many folders is merged into one by the next addition.
MERGE_AFTER = 16

_PART_FOLDER = re.compile(r"/part=(-?\d+)/[^/]+$")


def _placed(part: Column) -> Column:
    return F.coalesce(part.cast("long"), F.lit(_NO_PART).cast("long"))


@dataclass(frozen=True)
class PartedTable:
    """A stored table with the given columns, laid out by a whole number computed from
    each row, such as a month or a hash bucket."""

    spark: SparkSession
    root: str
    schema: str

    @property
    def _log_path(self) -> str:
        return f"{self.root.rstrip('/')}/_parts"

    def _log(self) -> DataFrame:
        try:
            return self.spark.read.schema(_LOG).parquet(self._log_path)
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], _LOG)

    def has_tag(self, tag: str) -> bool:
        """True when a committed change recorded ``tag``."""
        return not self._log().where(F.col("tag") == tag).isEmpty()

    def next_version(self) -> int:
        last = self._log().agg(F.max("version")).first()[0]
        return 0 if last is None else last + 1

    def _pieces(self, parts: Iterable[int] | None, below: int | None) -> dict[int, list[int]]:
        """Per part the versions that make up its content."""
        log = self._log().where(F.col("part").isNotNull())
        if parts is not None:
            log = log.where(F.col("part").isin(list(parts)))
        if below is not None:
            log = log.where(F.col("version") < below)
        is_whole = F.coalesce("whole", F.lit(True))
        last_whole = F.max(F.when(is_whole, F.col("version"))).alias("last_whole")
        pieces = log.groupBy("part").agg(last_whole, F.collect_set("version").alias("versions"))
        current = F.filter("versions", lambda version: version >= F.col("last_whole"))
        return {r[0]: r[1] for r in pieces.select("part", F.sort_array(current)).collect()}

    def _read_pieces(self, pieces: dict[int, list[int]]) -> DataFrame:
        folders = [
            f"{version_path(self.root, version)}/part={part}"
            for part in sorted(pieces)
            for version in pieces[part]
        ]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def read(self, parts: Iterable[int] | None = None, below: int | None = None) -> DataFrame:
        """The current rows: of all parts or the given ones, now or before version ``below``.

        Rows that were added, not merged, may still need to be combined."""
        return self._read_pieces(self._pieces(parts, below))

    def parts_of(self, rows: DataFrame, part: Column) -> list[int]:
        """The parts that ``rows`` belong to."""
        return sorted(r[0] for r in rows.select(_placed(part)).distinct().collect())

    def _write(self, rows: DataFrame, part: Column, version: int) -> None:
        # Rebalancing gives each part few files, yet divides a part too large for one task.
        table_sink(
            rows.withColumn("part", _placed(part)).hint("rebalance", F.col("part")),
            version_path(self.root, version),
            partition_by=["part"],
        )

    def _record(self, version: int, tag: str | None, whole: dict[int, bool]) -> None:
        entries = [(version, tag, part, is_whole) for part, is_whole in whole.items()]
        log = self.spark.createDataFrame(entries or [(version, tag, None, None)], _LOG)
        log.coalesce(1).write.mode("append").parquet(self._log_path)

    def merge(
        self,
        changes: DataFrame,
        part: Column,
        combine: Callable[[DataFrame], DataFrame],
        version: int,
        tag: str | None = None,
    ) -> DataFrame:
        """Add rows to the table as ``version`` and return the touched parts' new rows.

        ``combine`` reduces old and new rows together to the table's content; it must keep
        at least one row of every part and must not move rows to another part.
        """
        touched = self.parts_of(changes, part)
        self._write(combine(self.read(touched, below=version).unionByName(changes)), part, version)
        self._record(version, tag, dict.fromkeys(touched, True))
        return self._read_pieces({part: [version] for part in touched})

    def add(
        self,
        changes: DataFrame,
        part: Column,
        touched: Iterable[int] | None,
        combine: Callable[[DataFrame], DataFrame],
        version: int,
        combined: bool = False,
    ) -> DataFrame:
        """Add rows to the table as ``version``, leave what it holds, and return what was written.

        ``touched`` are the parts that ``changes`` may belong to, None for any part. Those in
        many pieces are merged on this occasion. ``combine`` reduces rows to as few as say the
        same and is applied to whatever is written; readers apply it too. Changes that are
        ``combined`` already are written as they are, which saves a shuffle, unless a part is
        merged.
        """
        pieces = self._pieces(touched, below=version)
        crowded = {part: versions for part, versions in pieces.items() if len(versions) >= MERGE_AFTER}
        if crowded:
            changes = self._read_pieces(crowded).unionByName(changes)
        self._write(combine(changes) if crowded or not combined else changes, part, version)
        stored = self.spark.read.schema(f"{self.schema}, part long").parquet(version_path(self.root, version))
        # The names of the folders tell which parts were written; no row needs to be read for it.
        written = sorted({int(found) for file in stored.inputFiles() for found in _PART_FOLDER.findall(file)})
        self._record(version, None, {part: part in crowded or part not in pieces for part in written})
        return stored.drop("part")
