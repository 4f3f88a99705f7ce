"""Ledger commits and batch names when runs fail or streams start anew."""

import pytest
from pyspark.sql import functions as F

from bytemeter.operators.ordering import with_global_position
from bytemeter.sources import commits, fs
from bytemeter.sources.tables import read_table


def ledger_rows(spark, *rows):
    return spark.createDataFrame([("a", y, m, None, r, b) for y, m, r, b in rows],
                                 "agreement_id string, year int, month int, recorded_at timestamp, internal_record_id string, recorded_bytes long")


def test_global_positions_have_no_gaps(spark):
    rows = spark.range(300_000).select(F.xxhash64("id").alias("key"), F.lit("kept").alias("more"))
    found = with_global_position(rows, ["key"], partitions=7)
    assert found.agg(F.countDistinct("position"), F.min("position"), F.max("position")).first()[:] == (300_000, 1, 300_000)


def test_a_long_list_of_commits_is_read_from_a_summary(spark, scratch, monkeypatch):
    monkeypatch.setattr(commits, "FOLDER", 10)
    log = commits.CommitLog(spark, f"{scratch}/log")
    fs.write_text(spark, f"{scratch}/log/{0:012d}.create..", "")    # as written before there were folders
    for version in range(1, 47):
        log.add(version, "ingest", f"batch {version}", f"a{version}")
    listed = []
    monkeypatch.setattr(fs, "list_names", lambda spark, path, real=fs.list_names: listed.append(path) or real(spark, path))
    found = log.entries()
    assert [c.version for c in found] == list(range(47)) and found[33] == commits.Commit(33, "ingest", "batch 33", "a33")
    assert len(listed) == 2    # the list itself and its last folder


def with_files(spark, number, write):
    """``write()`` with so many shuffle partitions that stay apart however small they are."""
    held = {"spark.sql.shuffle.partitions": str(number), "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in held}
    try:
        for key, value in held.items():
            spark.conf.set(key, value)
        write()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
