"""Global positions without funnelling all rows through one task.

A window with ``orderBy`` and no ``partitionBy`` runs in a single task. To
number rows 1..n in a global order instead, the rows are range-partitioned
on the order (Spark samples the keys to cut even ranges), numbered within
each range, and shifted by the row counts of the ranges before them. Only
the per-range counts, one row per partition, are combined in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bytemeter.session import checkpointed


def with_global_position(df: DataFrame, order: list[Column | str], name: str = "position",
                         partitions: int | None = None) -> DataFrame:
    """Adds ``name``: the 1-based position of each row in the total order ``order``.

    ``order`` must be a total order (ties broken) for positions to be stable.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Range borders are sampled, so the ranges are stored once for both uses below.
    ranged = checkpointed(df.repartitionByRange(n, *order_cols).withColumn("_range", F.spark_partition_id()))
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_range").orderBy(*order_cols)))
    counts = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_count"))
    # One row per range: a bounded table, safe to broadcast.
    offsets = counts.select(
        "_range",
        F.coalesce(F.sum("_count").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_before"))
    return (local.join(F.broadcast(offsets), "_range")
            .withColumn(name, (F.col("_before") + F.col("_local")).cast("long"))
            .drop("_range", "_local", "_before"))


def chunk_prefix(chunk_totals: DataFrame, group: list[str], sum_column: str | None = None) -> DataFrame:
    """Per chunk, the rows (and sum) of the group's earlier chunks.

    ``chunk_totals`` has the group columns, ``_chunk``, ``_chunk_rows`` and,
    with ``sum_column``, ``_chunk_sum``. The window runs on this small table
    only: one row per chunk.
    """
    before = Window.partitionBy(*group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    cols = [F.coalesce(F.sum("_chunk_rows").over(before), F.lit(0)).alias("_rows_before")]
    if sum_column:
        cols.append(F.coalesce(F.sum("_chunk_sum").over(before), F.lit(0)).alias("_sum_before"))
    return chunk_totals.select(*group, "_chunk", *cols)


def positions_from_prefix(rows: DataFrame, prefix: DataFrame, group: list[str], order: list[Column],
                          sum_column: str | None = None, position: str = "position",
                          running: str = "running_sum") -> DataFrame:
    """Positions (and running sums) of ``rows`` (with ``_chunk``) from a chunk prefix."""
    within = Window.partitionBy(*group, "_chunk").orderBy(*order)
    out = (rows.join(prefix, [*group, "_chunk"])
           .withColumn(position, (F.col("_rows_before") + F.row_number().over(within)).cast("long")))
    if sum_column:
        out = out.withColumn(running, (F.col("_sum_before") + F.sum(sum_column).over(
            within.rowsBetween(Window.unboundedPreceding, Window.currentRow))).cast("long"))
        out = out.drop("_sum_before")
    return out.drop("_chunk", "_rows_before")


def with_group_positions(df: DataFrame, group: list[str], order: list[Column], chunk: Column,
                         sum_column: str | None = None, position: str = "position",
                         running: str = "running_sum") -> DataFrame:
    """Adds the 1-based ``position`` of each row within ``group`` in ``order``.

    With ``sum_column``, also adds ``running``: the sum of that column over
    the group's rows up to and including this one.

    ``chunk`` must never decrease along ``order`` within a group (for
    example a time bucket of the leading order column). A group is worked on
    chunk by chunk: per-chunk counts and sums are aggregated map side, the
    prefix over a group's chunks runs on that small chunk table, and
    positions within a chunk come from a window partitioned by (group,
    chunk). So a group holding a large share of all rows is spread over
    many tasks instead of one.
    """
    rows = df.withColumn("_chunk", chunk)
    aggs = [F.count(F.lit(1)).alias("_chunk_rows")]
    if sum_column:
        aggs.append(F.sum(sum_column).alias("_chunk_sum"))
    prefix = chunk_prefix(rows.groupBy(*group, "_chunk").agg(*aggs), group, sum_column)
    return positions_from_prefix(rows, prefix, group, order, sum_column, position, running)


def with_running_max(df: DataFrame, group: list[str], order: list[str], value: str, name: str,
                     chunk_rows: int = 100_000, inclusive: bool = True) -> DataFrame:
    """Adds ``name``: the maximum of ``value`` over the group's rows up to this one.

    ``order`` is a list of columns whose last entry is a long (such as a
    topic offset); rows are chunked by that number divided by ``chunk_rows``
    so that one long group (a whole topic partition) is spread over many
    tasks. With ``inclusive=False`` only earlier rows count.
    """
    last = order[-1]
    rows = df.withColumn("_chunk", F.floor(F.col(last) / F.lit(chunk_rows)))
    chunk_max = rows.groupBy(*group, "_chunk").agg(F.max(value).alias("_chunk_max"))
    before = Window.partitionBy(*group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    prefix = chunk_max.select(*group, "_chunk", F.max("_chunk_max").over(before).alias("_max_before"))
    frame_end = Window.currentRow if inclusive else -1
    within = (Window.partitionBy(*group, "_chunk").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, frame_end))
    return (rows.join(prefix, [*group, "_chunk"])
            .withColumn(name, F.greatest(F.col("_max_before"), F.max(value).over(within)))
            .drop("_chunk", "_max_before"))
