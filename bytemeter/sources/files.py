"""Usage files in a watched import folder.

Files are headerless lines ``externalId;recordedAt;msisdn;bytes``. A file is
eligible unless its name starts with 'tmp', '.' or '_' (still being written,
or hidden) or ends with '._COPYING_'. Only the name counts and case matters.

Eligibility is applied when files are listed, so an incomplete file is never
opened: Spark's file index already hides names starting with '.' or '_' and
ending with '._COPYING_', and a glob filter drops names starting with 'tmp'.
A streaming read remembers every file it has taken, so a file is read once
even if it changes later.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from bytemeter.functions.zoned_time import _col, parse_zoned_time
from bytemeter.session import checkpointed, configure

# Glob for names that do not start with 'tmp'.
NOT_TMP_GLOB = "{[!t]*,t,t[!m]*,tm,tm[!p]*}"
COMPRESSED = r"\.(gz|bz2|deflate|lz4|snappy|zst)$"
MOST_SPLITS_SENT = 100_000    # more splits than these are joined by shuffling
LINE_COLUMNS = ["file_name", "line_no", "line"]
PARSED_COLUMNS = ["file_name", "line_no", "external_id", "recorded_at", "recorded_zone",
                  "msisdn", "recorded_bytes"]


def is_eligible_file(name) -> Column:
    n = _col(name)
    return ~(n.startswith("tmp") | n.startswith(".") | n.startswith("_") | n.endswith("._COPYING_"))


def _split_lines(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    """Lines of eligible files, with the split that each was read from."""
    lines = reader.format("text").option("lineSep", "\n").option("pathGlobFilter", NOT_TMP_GLOB).load(folder)
    return lines.select(
        F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.file_modification_time").alias("file_modified_at"),
        F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_block_start").alias("_split"),
        F.col("_metadata.file_size").alias("_file_size"), F.col("value").alias("line"))


def number_lines(lines: DataFrame) -> DataFrame:
    """Usage-file lines with their number in the file, from lines that know only their split.

    A file of any size is read by as many tasks as it has splits. Lines are
    counted per split, and a split's first number follows from the counts of the
    splits before it. The lines are stored once on the way, as a second scan of
    the folder could cut the same files elsewhere.
    """
    rows = checkpointed(lines.withColumn("_row", F.monotonically_increasing_id()))
    of_file = Window.partitionBy("_path")
    splits = checkpointed(
        rows.groupBy("_path", "_split", "_file_size")
        .agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_lines"),
             F.sum(F.octet_length("line").cast("long") + 1).alias("_bytes"))
        .select("_path", "_split", (F.sum("_lines").over(of_file.orderBy("_split")) - F.col("_lines") - F.col("_first") + 1).alias("_shift"),
                (F.col("_file_size") - F.sum("_bytes").over(of_file)).isin(2, 3).alias("_marked")))
    if splits.count() <= MOST_SPLITS_SENT:
        splits = F.broadcast(splits)
    line_no = (F.col("_row") + F.col("_shift")).cast("int")
    # Spark's line reader takes the three bytes of a byte order mark off a file's first line.
    cut = F.col("_marked") & (line_no == 1) & ~F.col("file_name").rlike(COMPRESSED)
    return rows.join(splits, ["_path", "_split"]).select(
        "file_name", line_no.alias("line_no"), F.when(cut, F.concat(F.lit("\ufeff"), "line")).otherwise(F.col("line")).alias("line"),
        "file_modified_at")


def read_usage_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every eligible file in the folder (batch), read when this is called."""
    configure(spark)
    return number_lines(_split_lines(spark.read, folder))


def read_usage_files_stream(spark: SparkSession, folder: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of eligible files as they appear in the folder (streaming).

    Each micro-batch gets its line numbers from ``number_lines``.
    """
    configure(spark)
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _split_lines(reader, folder)


def scan_usage_files(lines: DataFrame) -> DataFrame:
    """Lines of eligible files exactly as stored, from a table of folder lines."""
    return lines.where(is_eligible_file("file_name")).select(*LINE_COLUMNS)


def skip_incomplete_files(lines: DataFrame) -> DataFrame:
    """Per file in the folder: whether the importer may read it, and its line count."""
    return (lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines"))
            .select("file_name", is_eligible_file("file_name").alias("eligible"), "lines"))


def classify_usage_lines(lines: DataFrame) -> DataFrame:
    """Lines of eligible files with parsed fields and ``reason`` (null for good lines).

    Fields split on ';' without trimming; fields past the fourth are ignored.
    A line is bad with fewer than four fields ('fields'), a time that is not
    zoned time ('time') or bytes that are not a decimal BIGINT ('bytes').
    """
    parts = F.split(F.col("line"), ";", -1)
    time_text = F.get(parts, 1)
    instant, zone = parse_zoned_time(time_text)
    bytes_text = F.get(parts, 3)
    parsed_bytes = F.when(bytes_text.rlike(r"^[+-]?[0-9]+\z"), bytes_text.try_cast("bigint"))
    staged = scan_usage_files(lines).select(
        "file_name", "line_no", "line",
        F.size(parts).alias("_fields"),
        F.get(parts, 0).alias("external_id"),
        instant.alias("recorded_at"), zone.alias("recorded_zone"),
        F.get(parts, 2).alias("msisdn"),
        parsed_bytes.alias("recorded_bytes"),
    )
    reason = (F.when(F.col("_fields") < 4, F.lit("fields"))
              .when(F.col("recorded_at").isNull(), F.lit("time"))
              .when(F.col("recorded_bytes").isNull(), F.lit("bytes")))
    return staged.withColumn("reason", reason).drop("_fields")


def parse_usage_lines(lines: DataFrame) -> DataFrame:
    """Typed usage records of the good lines of eligible files."""
    return classify_usage_lines(lines).where(F.col("reason").isNull()).select(*PARSED_COLUMNS)


def quarantine_usage_lines(lines: DataFrame) -> DataFrame:
    """Bad lines of eligible files, unchanged, with the first failing test."""
    return (classify_usage_lines(lines).where(F.col("reason").isNotNull())
            .select("file_name", "line_no", "line", "reason"))


def copied_files(lines: DataFrame) -> DataFrame:
    """Eligible files that hold the same lines as an earlier one.

    Of equal files the original was modified first, or has the lowest name. Files
    are compared by their number of lines and 128 bits that each line's number and
    text have changed, so that no file is ever held in one place. Returns
    file_name, copy_of, lines, and records and recorded_bytes of the good lines.
    """
    def mark(*salt):
        return F.bit_xor(F.xxhash64("line_no", "line", *salt))
    content = ["lines", "_a", "_b"]
    files = (lines.where(is_eligible_file("file_name")).groupBy("file_name")
             .agg(F.count(F.lit(1)).alias("lines"), mark().alias("_a"), mark(F.lit("b")).alias("_b"), F.max("file_modified_at").alias("_at")))
    first = (files.groupBy(*content).agg(F.min(F.struct("_at", "file_name")).alias("_first"), F.count(F.lit(1)).alias("_files"))
             .where("_files > 1").select(*content, F.col("_first.file_name").alias("copy_of")))
    copies = files.join(first, content).where("file_name != copy_of").select("file_name", "copy_of", "lines")
    good = parse_usage_lines(lines).groupBy("file_name").agg(F.count(F.lit(1)).alias("records"), F.sum("recorded_bytes").alias("recorded_bytes"))
    return copies.join(good, "file_name", "left").select(
        "file_name", "copy_of", "lines", F.coalesce("records", F.lit(0)).alias("records"), F.coalesce("recorded_bytes", F.lit(0)).alias("recorded_bytes"))


def assign_internal_ids(usage: DataFrame) -> DataFrame:
    """Adds internal_id, a copy of external_id (case kept)."""
    return usage.withColumn("internal_id", F.col("external_id"))
