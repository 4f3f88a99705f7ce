"""Reading the service's stored tables from a folder of Parquet datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bytemeter.session import configure, join_path

USAGE_MESSAGES = "usage_messages"
AGREEMENT_MESSAGES = "agreement_messages"
LATER_AGREEMENT_MESSAGES = "later_agreement_messages"
USAGE_LINES = "usage_lines"
LEDGER_ROWS = "ledger_rows"
LEDGER_CORRECTIONS = "ledger_corrections"
USAGE_REQUESTS = "usage_requests"


def read_table(spark: SparkSession, base_dir: str, name: str, spread: tuple[str, ...] = ()) -> DataFrame:
    """The dataset ``<base_dir>/<name>.parquet``; filters and projections reach the scan.

    With ``spread`` (identity columns), a table that the scan splits into
    fewer partitions than the session has cores (for example one large row
    group) is hash-partitioned on those columns, so CPU-heavy decoding uses
    every core and a retried task sees the same rows. Large tables of many
    files and row groups already scan in parallel and are left as they are.
    """
    configure(spark)
    df = spark.read.parquet(join_path(base_dir, f"{name}.parquet"))
    if spread:
        cores = spark.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() < cores:
            df = df.repartition(cores, *spread)
    return df


def table_path(base_dir: str, name: str) -> str:
    return join_path(base_dir, f"{name}.parquet")
