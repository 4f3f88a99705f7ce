"""Pieces shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bytemeter.session import checkpointed, configure, join_path

# Words are runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The dataset ``<base_dir>/<name>.parquet``.

    Texts can be long, so rows go to Python in batches of a few hundred.
    """
    configure(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "500")
    return spark.read.parquet(join_path(base_dir, f"{name}.parquet"))


def if_small(rows: DataFrame, most: int) -> DataFrame:
    """``rows`` stored, and marked for broadcasting if there are at most ``most``; larger ones are joined by shuffling."""
    rows = checkpointed(rows)
    return F.broadcast(rows) if rows.count() <= most else rows


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it.

    Inside array functions the optimizer would otherwise copy ``value`` into
    the lambda and compute it again for every element.
    """
    return F.transform(F.array(value), body)[0]


def numbered(rows: DataFrame, keys: list[str], id_col: str, name: str, buckets: int) -> DataFrame:
    """Add ``name``: positions 0, 1, 2, ... without gaps among the rows that share ``keys``.

    Rows are ordered by a hash of ``id_col``. Each key is cut into ``buckets``
    by that hash and a bucket starts where the counts of the earlier ones end,
    so that a key holding most of the rows is still numbered by many tasks.
    """
    hashed = F.xxhash64(id_col)
    rows = rows.withColumn("_bucket", F.pmod(hashed, F.lit(buckets)))
    starts = (rows.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_start", F.sum("_n").over(Window.partitionBy(*keys).orderBy("_bucket")) - F.col("_n"))
              .select(*[F.col(k).alias(f"_{k}") for k in keys], F.col("_bucket").alias("_same_bucket"), "_start"))
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys] + [F.col("_bucket") == F.col("_same_bucket")]
    joined = rows.join(starts, same).select(*rows.columns, "_start")
    place = F.row_number().over(Window.partitionBy(*keys, "_bucket").orderBy(hashed, id_col))
    return joined.withColumn(name, (F.col("_start") + place - 1).cast("long")).drop("_bucket", "_start")
