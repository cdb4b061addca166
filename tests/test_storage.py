"""Stored tables: the idempotent load, merges in batches, the incremental
dimension, validation tables and CSV round trips."""

from __future__ import annotations

import os
import shutil
import tempfile
import threading

import pytest
from pyspark.sql import functions as F
from starlog.plans import incremental
from starlog.plans.upsert import merge_latest
from starlog.plans.validation import quarantine, valid_rows, validate_and_store
from starlog.sources import csv as csv_io
from starlog.sources import parts
from starlog.sources.parts import PartedTable
from starlog.sources.schemas import TABLE_NAMES
from starlog.sources.store import load_tables, stored_tables
from starlog.sources.tables import Tables, read_table

from tests.conftest import scale_dir
from tests.helpers import links_df, movies_df, ratings_df, sorted_rows


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _rows(df):
    return sorted_rows(df)


def test_load_skips_when_complete_and_rebuilds_all_when_one_is_missing(spark):
    src, target = scale_dir("sf0.001"), os.path.join(_scratch(), "tables")
    first = {r["table_name"]: (r["action"], r["n_rows"]) for r in load_tables(spark, src, target).collect()}
    t = Tables(spark, src)
    assert first == {n: ("loaded", t[n].count()) for n in first} and len(first) == 6
    second = load_tables(spark, src, target).collect()
    assert {r["action"] for r in second} == {"skipped"}
    os.remove(os.path.join(target, "tags", "_SUCCESS"))
    third = load_tables(spark, src, target).collect()
    assert {r["action"] for r in third} == {"loaded"}
    assert {r["table_name"]: r["n_rows"] for r in third} == {n: c for n, (_, c) in first.items()}
    shutil.rmtree(os.path.join(target, "movies"))
    assert {r["action"] for r in load_tables(spark, src, target).collect()} == {"loaded"}
    stored = spark.read.parquet(os.path.join(target, "ratings"))
    assert stored.columns == ["user_id", "movie_id", "rating", "rated_at"]


def test_load_from_csv_equals_load_from_parquet(spark):
    t, root = Tables(spark, scale_dir("odd")), _scratch()
    for name in TABLE_NAMES:
        csv_io.csv_sink(t[name], f"{root}/{name}.csv", name)
    load_tables(spark, scale_dir("odd"), f"{root}/from-parquet")
    load_tables(spark, root, f"{root}/from-csv", read=csv_io.read_csv_table)
    direct, through_csv = stored_tables(spark, f"{root}/from-parquet"), stored_tables(spark, f"{root}/from-csv")
    for name in TABLE_NAMES:
        assert direct[name].schema == through_csv[name].schema
        assert direct[name].exceptAll(through_csv[name]).isEmpty()
        assert through_csv[name].exceptAll(direct[name]).isEmpty()


def test_a_load_stopped_part_way_is_done_again(spark):
    target = os.path.join(_scratch(), "tables")
    load_tables(spark, scale_dir("sf0.001"), target)

    def failing(spark, root, name):
        if name == "links":
            raise OSError("the export cannot be read")
        return read_table(spark, root, name)

    shutil.rmtree(os.path.join(target, "movies"))
    with pytest.raises(OSError):
        load_tables(spark, scale_dir("odd"), target, read=failing)
    assert {r["action"] for r in load_tables(spark, scale_dir("odd"), target).collect()} == {"loaded"}


def test_a_batch_rewrites_only_the_buckets_of_its_users(spark):
    target = os.path.join(_scratch(), "latest")

    def merge(rows, tag):
        return _rows(merge_latest(spark, target, ratings_df(spark, rows), tag, buckets=8).drop("rated_at"))

    merge([(user, 10, 3.0, "2001-01-01 00:00:00") for user in range(40)], "first")
    changed = merge([(7, 10, 5.0, "2002-01-01 00:00:00"), (7, 11, None, "2003-01-01 00:00:00")], "second")
    assert changed == [(user, 10, 5.0 if user == 7 else 3.0) for user in range(40)]
    assert merge([(1, 10, None, "2004-01-01 00:00:00")], "third") == changed
    written = [
        sum(name.startswith("part=") for name in os.listdir(os.path.join(target, version)))
        for version in sorted(os.listdir(target))
        if version.startswith("version-")
    ]
    assert written == [8, 1, 0]


def test_a_repeated_change_counts_once(spark):
    table = PartedTable(spark, os.path.join(_scratch(), "counts"), "key long, n long")

    def add(rows, version):
        changes = spark.createDataFrame(rows, table.schema)
        total = F.sum("n").alias("n")
        return _rows(table.merge(changes, F.col("key") % 2, lambda r: r.groupBy("key").agg(total), version))

    assert _rows(table.read()) == []
    add([(1, 1), (2, 1), (None, 1)], 0)
    assert add([(1, 5), (3, 1)], 1) == [(1, 6), (3, 1)]
    assert add([(1, 5), (3, 1)], 1) == [(1, 6), (3, 1)]
    assert _rows(table.read()) == [(None, 1), (1, 6), (2, 1), (3, 1)]
    assert _rows(table.read(below=1)) == [(None, 1), (1, 1), (2, 1)]


def test_additions_leave_parts_alone_until_they_are_in_many_pieces(spark, monkeypatch):
    monkeypatch.setattr(parts, "MERGE_AFTER", 3)
    table = PartedTable(spark, os.path.join(_scratch(), "counts"), "key long, n long")
    part = F.col("key") % 2

    def total(rows):
        return rows.groupBy("key").agg(F.sum("n").alias("n"))

    def add(rows, version):
        return _rows(table.add(spark.createDataFrame(rows, table.schema), part, [0, 1], total, version))

    assert add([(1, 1), (2, 1), (3, 1), (3, 1)], 0) == [(1, 1), (2, 1), (3, 2)]
    assert add([(1, 5)], 1) == [(1, 5)]
    assert add([(1, 5)], 1) == [(1, 5)]
    assert add([], 2) == []
    assert add([(1, 1)], 3) == [(1, 1)]
    assert _rows(total(table.read())) == [(1, 7), (2, 1), (3, 2)]
    # The odd keys are in three pieces by now, so this addition merges them.
    assert add([(5, 1)], 4) == [(1, 7), (3, 2), (5, 1)]
    assert add([(2, 1)], 5) == [(2, 1)]
    assert _rows(table.read([1])) == [(1, 7), (3, 2), (5, 1)]
    assert _rows(total(table.read())) == [(1, 7), (2, 2), (3, 2), (5, 1)]
    assert _rows(total(table.read(below=1))) == [(1, 1), (2, 1), (3, 2)]


def test_combined_additions_are_combined_again_only_with_old_rows(spark, monkeypatch):
    monkeypatch.setattr(parts, "MERGE_AFTER", 2)
    table = PartedTable(spark, os.path.join(_scratch(), "counts"), "key long, n long")
    combined = []

    def total(rows):
        combined.append(rows)
        return rows.groupBy("key").agg(F.sum("n").alias("n"))

    for version, want in enumerate([[(None, 1), (1, 1)], [(None, 1), (1, 1)], [(None, 3), (1, 3)]]):
        changes = spark.createDataFrame([(None, 1), (1, 1)], table.schema)
        assert _rows(table.add(changes, F.col("key"), [-1, 1], total, version, combined=True)) == want
        assert len(combined) == (version == 2)
    assert _rows(table.read()) == [(None, 3), (1, 3)]


def test_validation_tables_cover_the_input(spark):
    t = Tables(spark, scale_dir("odd"))
    target = os.path.join(_scratch(), "checked")
    everything = validate_and_store(spark, t.ratings, t.movies, target)
    n = t.ratings.count()
    assert everything.count() == n
    assert valid_rows(spark, target).count() + quarantine(spark, target).count() == n
    assert quarantine(spark, target).where(F.col("reason").isNull()).count() == 0


def test_csv_round_trip_keeps_text(spark):
    # Made-up catalog rows exercising quoting, accents, blanks and empty fields.
    movies = movies_df(
        spark,
        [
            (1, 'Harbor, The (1994)', "Drama|Comedy"),
            (2, 'She said "hi", twice (2001)', "Action"),
            (3, "Überland  (1990-1992) ", ""),
            (4, "Line\nbreak", "(no genres listed)"),
            (5, "", "Sci-fi"),
        ],
    )
    links = links_df(spark, [(1, "0000007", 862), (2, "0114709", None), (3, "0000000", 5)])
    root = _scratch()
    csv_io.csv_sink(movies, f"{root}/movies.csv", "movies")
    csv_io.csv_sink(links, f"{root}/links.csv", "links")
    got = csv_io.catalog_with_links(
        csv_io.csv_scan(spark, f"{root}/movies.csv", "movies"),
        csv_io.csv_scan(spark, f"{root}/links.csv", "links"),
    )
    assert _rows(got) == _rows(csv_io.catalog_with_links(movies, links))


def test_audit_run_resumes(spark):
    from starlog.plans.audit import AUDIT_STEPS, run_audit

    out = os.path.join(_scratch(), "audit")
    first = {r["table_name"]: r["n_rows"] for r in run_audit(spark, scale_dir("sf0.001"), out).collect()}
    assert set(first) == set(AUDIT_STEPS)
    os.remove(os.path.join(out, "results", "most_rated", "_SUCCESS"))
    marker = os.path.join(out, "results", "log_profile", "_SUCCESS")
    stamp = os.path.getmtime(marker)
    again = {r["table_name"]: r["n_rows"] for r in run_audit(spark, scale_dir("sf0.001"), out).collect()}
    assert again == first
    assert os.path.getmtime(marker) == stamp
    assert os.path.exists(os.path.join(out, "results", "most_rated", "_SUCCESS"))


def test_audit_steps_run_side_by_side(spark, monkeypatch):
    from starlog.plans import audit

    both = threading.Barrier(2, timeout=60)

    def step(session, tables):
        both.wait()
        return session.range(3)

    monkeypatch.setattr(audit, "AUDIT_STEPS", {"one": step, "other": step})
    done = audit.run_audit(spark, scale_dir("sf0.001"), os.path.join(_scratch(), "audit"))
    assert [(r["table_name"], r["n_rows"]) for r in done.collect()] == [("one", 3), ("other", 3)]


def test_a_folder_of_text_files_is_read_by_several_tasks(spark, tmp_path):
    """Titles with line ends inside quotes stay whole, and every file has a task of its own."""
    for part in range(4):
        lines = "".join(f'{10 * part + i},"One,\n""two"" {i}",Drama\n' for i in range(5))
        (tmp_path / f"part-{part}.csv").write_text("movieId,title,genres\n" + lines, encoding="utf-8")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64")
    try:
        rows = csv_io.csv_scan(spark, str(tmp_path), "movies").withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert {r["title"] for r in rows} == {f'One,\n"two" {i}' for i in range(5)}
    assert len(rows) == 20 and len({r["task"] for r in rows}) == 4
