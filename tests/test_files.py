import datetime as dt
import os

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from bytemeter.operators import decoding
from bytemeter.plans.file_jobs import export_usage_files, import_envelopes, import_lines, start_import_stream
from bytemeter.schemas import ENVELOPE
from bytemeter.sources import files, fs
from bytemeter.sources.topics import publish_batch, published, read_topic, read_topic_stream

LINES = "file_name string, line_no int, line string, file_modified_at timestamp"
GOOD = "ca9681a2-d5fd-47bc-91bc-34ca6d26b6c5;2020-01-01T07:00+01:00[Europe/Warsaw];48000000001;4124"


def lines_df(spark, rows):
    return spark.createDataFrame([(f, n, l, dt.datetime(2020, 1, 1)) for f, n, l in rows], LINES)


def test_only_the_name_decides_eligibility(spark):
    names = ["a.csv", "t.csv", "noext", "TMP_x", "tmp_1", "tmpx.csv", ".h", "_u", "b._COPYING_"]
    df = lines_df(spark, [(n, 1, GOOD) for n in names])
    got = {r.file_name: r.eligible for r in files.skip_incomplete_files(df).collect()}
    assert got == {"a.csv": True, "t.csv": True, "noext": True, "TMP_x": True, "tmp_1": False,
                   "tmpx.csv": False, ".h": False, "_u": False, "b._COPYING_": False}


def test_line_parsing_and_reasons(spark):
    # Lines made up for the test; most are deliberately bad.
    df = lines_df(spark, [
        ("f", 1, GOOD),
        ("f", 2, "id;2020-01-01T07:00Z;48"),                    # three fields
        ("f", 3, ""),                                           # blank line
        ("f", 4, "id;2020-01-01T07:00Z;48;x"),                  # bytes not a number
        ("f", 5, "id;2020-01-01T07:00Z;48;5;extra"),            # five fields: extra ignored
        ("f", 6, "id;2020-01-01T07:00Z;48;5\r"),                # carriage return
        ("f", 7, "id;2020-13-01T07:00Z;48;5"),                  # impossible month
        ("f", 8, " id;2020-01-01T07:00Z;+48;3000000000"),       # spaces kept in text fields
        ("tmp_f", 1, "garbage"),                                # not eligible: no row at all
    ])
    good = {r.line_no: r for r in files.parse_usage_lines(df).collect()}
    bad = {r.line_no: r.reason for r in files.quarantine_usage_lines(df).collect()}
    assert set(good) == {1, 5, 8}
    assert bad == {2: "fields", 3: "fields", 4: "bytes", 6: "bytes", 7: "time"}
    assert good[8].external_id == " id" and good[8].msisdn == "+48" and good[8].recorded_bytes == 3000000000
    assert good[1].recorded_zone == "Europe/Warsaw"


def test_reads_real_files_with_odd_lines(spark, scratch):
    folder = os.path.join(scratch, "incoming")
    os.makedirs(folder)
    # Made-up file contents for the test: a byte-order mark, a blank line, CRLF endings.
    contents = {"idr_1_2020-01-01_a.csv": "﻿" + GOOD + "\n\n" + GOOD + "\r\n",
                "idr_2_2020-01-01_b.csv": GOOD,
                "tmp_idr_3.csv": GOOD + "\n" + "partial;li",
                ".hidden.csv": GOOD + "\n",
                "_underscore.csv": GOOD + "\n",
                "idr_4.csv._COPYING_": GOOD + "\n"}
    for name, text in contents.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
            f.write(text)
    got = sorted((r.file_name, r.line_no, r.line) for r in files.read_usage_files(spark, folder).collect())
    assert got == [("idr_1_2020-01-01_a.csv", 1, "﻿" + GOOD), ("idr_1_2020-01-01_a.csv", 2, ""),
                   ("idr_1_2020-01-01_a.csv", 3, GOOD + "\r"), ("idr_2_2020-01-01_b.csv", 1, GOOD)]


def test_a_file_read_in_many_splits_keeps_its_line_numbers(spark, scratch):
    folder, topic = os.path.join(scratch, "incoming"), os.path.join(scratch, "topic")
    os.makedirs(folder)
    # Made-up lines of uneven length, some blank; one file starts with a byte-order mark.
    texts = {name: [GOOD if i == 0 else f"{name};{'x' * (i * 7 % 90)}" if i % 5 else "" for i in range(n)]
             for name, n in (("a.csv", 3000), ("b.csv", 1), ("c.csv", 700))}
    texts["c.csv"][0] = "\ufeff" + GOOD
    for name, lines in texts.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
            f.write("\n".join(lines) + ("\n" if name != "a.csv" or not lines[-1] else ""))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        read = files.read_usage_files(spark, folder)
        start_import_stream(spark, folder, topic, os.path.join(scratch, "bad"), os.path.join(scratch, "ck"), on_bad="divert",
                            trigger={"availableNow": True}).awaitTermination()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    want = sorted((name, i + 1, line) for name, lines in texts.items() for i, line in enumerate(lines))
    assert sorted((r.file_name, r.line_no, r.line) for r in read.collect()) == want
    bad = spark.read.parquet(os.path.join(scratch, "bad")).collect()
    assert sorted((r.file_name, r.line_no, r.line) for r in bad) == [w for w in want if GOOD not in w[2]]


def test_bad_lines_fail_the_import_by_default(spark):
    # A deliberately broken line, made up for the test.
    df = lines_df(spark, [("f", 1, GOOD), ("f", 2, "broken")])
    with pytest.raises(Exception, match="bad usage line"):
        import_envelopes(files.classify_usage_lines(df)).collect()
    diverted = import_envelopes(files.classify_usage_lines(df), on_bad="divert").collect()
    assert [r.line_no for r in diverted] == [1]


def test_export_then_import_round_trips(spark, scratch):
    rows = [("e1", dt.datetime(2020, 1, 1, 6), "Europe/Warsaw", "48000000001", 4124),
            ("e2", dt.datetime(2024, 3, 5, 10, 15, 7, 500000), "Z", "+48 1", -5),
            ("e3", dt.datetime(2024, 3, 5, 14, 15, 7, 123456), "-04:00", "48", 3000000000),
            ("e4", dt.datetime(2024, 10, 27, 0, 30), "Europe/London", "48", 0)]
    usage = spark.createDataFrame(rows, "external_id string, recorded_at timestamp, recorded_zone string, "
                                        "msisdn string, recorded_bytes long")
    folder = os.path.join(scratch, "out")
    names = export_usage_files(usage, folder, files_count=2)
    assert all(n.startswith("idr_") and n.endswith(".csv") for n in names)
    assert sorted(n for n in os.listdir(folder) if not n.startswith(".")) == sorted(names)
    back = files.parse_usage_lines(files.read_usage_files(spark, folder))
    assert sorted(back.select(*usage.columns).collect()) == sorted(usage.collect())


def test_import_stream_reads_each_new_file_once(spark, scratch):
    folder, topic = os.path.join(scratch, "in"), os.path.join(scratch, "topic")
    quarantine, checkpoint = os.path.join(scratch, "q"), os.path.join(scratch, "ckpt")
    os.makedirs(folder)
    with open(os.path.join(folder, "idr_1.csv"), "w") as f:
        f.write(GOOD + "\nbroken\n")
    start_import_stream(spark, folder, topic, quarantine, checkpoint, on_bad="divert",
                        trigger={"availableNow": True}).awaitTermination()
    with open(os.path.join(folder, "idr_2.csv"), "w") as f:
        f.write(GOOD + "\n")
    start_import_stream(spark, folder, topic, quarantine, checkpoint, on_bad="divert",
                        trigger={"availableNow": True}).awaitTermination()
    assert sorted(r.file_name for r in published(spark, topic).collect()) == ["idr_1.csv", "idr_2.csv"]
    assert [r.reason for r in spark.read.parquet(quarantine).collect()] == ["fields"]


def test_imported_messages_have_positions_and_decode(spark, scratch):
    topic = os.path.join(scratch, "topic")
    for batch, first in (("a", 0), ("b", 50)):
        lines = [("f", i, f"e{i};2020-01-01T07:{i % 60:02}Z;4800000000{i % 7};{i}") for i in range(first, first + 50)]
        import_lines(spark, lines_df(spark, lines), topic, os.path.join(scratch, "bad"), batch)
    usage = decoding.decode_usage_messages(read_topic(spark, topic)).collect()
    assert sorted(r.recorded_bytes for r in usage) == list(range(100))
    assert len({(r.msg_partition, r.msg_offset) for r in usage}) == 100
    # A subscriber stays in one partition, where the later batch comes later.
    assert len({(r.msisdn, r.msg_partition) for r in usage}) == 7
    for a in usage:
        for b in usage:
            if a.msg_partition == b.msg_partition and a.recorded_bytes < 50 <= b.recorded_bytes:
                assert a.msg_offset < b.msg_offset


def test_an_unknown_zone_keeps_the_time(spark, scratch):
    # "Mars/Base" is made up for the test.
    rows = [("e1", dt.datetime(2020, 1, 1, 6), "Mars/Base", "48", 1)]
    usage = spark.createDataFrame(rows, "external_id string, recorded_at timestamp, recorded_zone string, "
                                        "msisdn string, recorded_bytes long")
    export_usage_files(usage, os.path.join(scratch, "out"), files_count=1)
    line = files.read_usage_files(spark, os.path.join(scratch, "out")).first().line
    assert line == "e1;2020-01-01T06:00Z;48;1"


def test_a_stopped_import_gives_every_line_once(spark, scratch, monkeypatch):
    topic, bad = os.path.join(scratch, "topic"), os.path.join(scratch, "bad")
    lines = lines_df(spark, [("f", i, f"e{i};2020-01-01T07:{i % 60:02}Z;48{i % 7};{i}") for i in range(500)]).repartition(5)
    for failing, name in ((fs, "write_text"), (DataFrameWriter, "parquet")):    # before the batch is listed, and while it is written
        with monkeypatch.context() as m, pytest.raises(OSError, match="stopped"):
            m.setattr(failing, name, lambda *args: (_ for _ in ()).throw(OSError("stopped")))
            import_lines(spark, lines, topic, bad, "b")
        assert not fs.exists(spark, os.path.join(topic, "batches"))
    for _ in range(2):    # the second run adds nothing
        import_lines(spark, lines.repartition(3), topic, bad, "b")
        assert sorted(r.line_no for r in published(spark, topic).collect()) == list(range(500))


def test_a_stream_follows_whole_batches(spark, scratch):
    topic, sink = os.path.join(scratch, "topic"), os.path.join(scratch, "sink")

    def follow():
        query = (read_topic_stream(spark, topic, max_files_per_trigger=1).writeStream.format("parquet").option("path", sink)
                 .option("checkpointLocation", os.path.join(scratch, "c")).trigger(availableNow=True).start())
        query.awaitTermination()
        return sorted((r.msg_offset, r.msg_value, r.msg_time) for r in spark.read.parquet(sink).collect())
    at = dt.datetime(2020, 1, 1, 5, 0, 0, 1000)
    first = spark.createDataFrame([(0, i, b"k", str(i).encode(), at) for i in range(50)], ENVELOPE)
    assert publish_batch(spark, first.repartition(4), topic, "a")
    spark.createDataFrame([(0, 99, b"k", b"unlisted", at)], ENVELOPE).write.parquet(os.path.join(topic, "attempt-lost"))
    assert follow() == [(i, str(i).encode(), at) for i in range(50)]
    publish_batch(spark, first.limit(1).selectExpr("msg_partition", "50L msg_offset", "msg_key", "null msg_value", "msg_time"), topic, "b")
    publish_batch(spark, first.limit(0), topic, "c")
    assert not publish_batch(spark, first, topic, "a")
    assert len(follow()) == 51 == read_topic(spark, topic).count()


def test_records_that_no_line_can_hold_are_not_exported(spark, scratch):
    # Ids made up for the test, with a separator and a line break in them.
    rows = [(i, dt.datetime(2020, 1, 1, 6), "Z", "48", 1) for i in ("fine", "a;b", "a\nb", None)]
    usage = spark.createDataFrame(rows, "external_id string, recorded_at timestamp, recorded_zone string, msisdn string, recorded_bytes long")
    with pytest.raises(Exception, match="cannot export a record"):
        export_usage_files(usage, os.path.join(scratch, "failed"), files_count=1)
    folder, rejected = os.path.join(scratch, "out"), os.path.join(scratch, "rejected")
    export_usage_files(usage, folder, files_count=2, quarantine=rejected)
    assert [r.external_id for r in files.parse_usage_lines(files.read_usage_files(spark, folder)).collect()] == ["fine"]
    assert {(r.external_id, r.reason) for r in spark.read.parquet(rejected).collect()} == {("a;b", "separator"), ("a\nb", "line break"), (None, "missing")}


def test_an_export_reads_its_records_once(spark, scratch):
    read = spark.sparkContext.accumulator(0)

    def counted(msisdn: str) -> str:
        read.add(1)
        return msisdn
    # Made-up records; the last one cannot stand in a line.
    usage = spark.createDataFrame([(f"e{n}", dt.datetime(2024, 1, 1 + n), "Europe/Warsaw", "48;1" if n == 9 else "481", n) for n in range(10)],
                                  "external_id string, recorded_at timestamp, recorded_zone string, msisdn string, recorded_bytes long")
    export_usage_files(usage.withColumn("msisdn", F.udf(counted, "string")("msisdn")), f"{scratch}/out", files_count=2,
                                 quarantine=f"{scratch}/rejected")
    assert files.read_usage_files(spark, f"{scratch}/out").count() == 9
    assert spark.read.parquet(f"{scratch}/rejected").count() == 1
    assert read.value == 10
