"""Dealing documents into shards that are alike in bytes, words and rows at once.

Documents with the same text travel together as one group. Every group is a
vector of loads (bytes, words, rows) in units of a shard's fair share, and goes
to the shard where the dot product of that vector with the remaining capacity
is highest, largest groups first. Exchanges between the fullest and the emptiest
shard then even out what is left between them in bytes.

The number of placements stays bounded at any corpus size: groups above a
thousandth of a shard are placed one by one (there can be no more than
``1000 * shards * 3`` of them); smaller groups are first gathered into a fixed
number of bundles of falling size, the last of which only level out what the
larger ones left. A group too large for one shard is dealt out row by row.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bytemeter.llm.common import WORD, numbered, read_table
from bytemeter.session import checkpointed

LOADS = ("size", "words", "rows")
OWN_PLACE = 1 / 1000     # groups above this part of a shard are placed by themselves
BUNDLES_PER_SHARD = 8    # of each bundle size
BUNDLE_SIZES = 11        # each half as large as the one before
EVEN = 1 / 1000          # difference in bytes between shards, in fair shares, that needs no exchange
ROWS_PER_TASK = 100_000


def place(loads: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each load vector (one row each, in units of a shard's fair share)."""
    left = np.ones((shards, loads.shape[1]))
    shard_of = np.empty(len(loads), dtype=np.int64)
    for i in np.argsort(-loads.sum(axis=1), kind="stable"):
        best = int(np.argmax(left @ loads[i]))
        left[best] -= loads[i]
        shard_of[i] = best
    return shard_of


def even_out(sizes: np.ndarray, shard_of: np.ndarray, shards: int) -> np.ndarray:
    """``shard_of`` after exchanges that bring the shards' sizes (one load only) closer together.

    The fullest shard gives an item to the emptiest one and takes a smaller one, or
    none, for it: the pair whose difference is nearest to half the gap. This ends
    when the gap is a thousandth of a fair share, or no exchange narrows it.
    """
    shard_of, full = shard_of.copy(), np.bincount(shard_of, sizes, shards)
    for _ in range(100 * shards):
        high, low = int(np.argmax(full)), int(np.argmin(full))
        gap = full[high] - full[low]
        given, taken = np.flatnonzero(shard_of == high), np.flatnonzero(shard_of == low)
        if gap <= EVEN or not len(given):
            break
        taken = np.append(taken[np.argsort(sizes[taken], kind="stable")], -1)    # the last place stands for taking none
        sorted_sizes = np.append(sizes[taken[:-1]], 0.0)
        at = np.searchsorted(sorted_sizes[:-1], sizes[given] - gap / 2)
        pairs = np.stack([np.maximum(at - 1, 0), np.minimum(at, len(taken) - 1), np.full(len(at), len(taken) - 1)])
        moved = sizes[given] - sorted_sizes[pairs]
        way, i = np.unravel_index(np.argmin(np.abs(moved - gap / 2)), moved.shape)
        if not 1e-9 < moved[way, i] < gap - 1e-9:
            break
        shard_of[given[i]] = low
        if taken[pairs[way, i]] >= 0:
            shard_of[taken[pairs[way, i]]] = high
        full[high] -= moved[way, i]
        full[low] += moved[way, i]
    return shard_of


def pack_documents(docs: DataFrame, shards: int) -> DataFrame:
    """One row per document: doc_id, size, text_crc32, shard, slot.

    ``size`` is the UTF-8 length of the text plus 8. A null text counts as an
    empty one; an empty table gives an empty result; extra columns are ignored.
    ``slot`` numbers the documents of a shard from 0 without gaps.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = checkpointed(docs.select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("unit"),
        F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long").alias("words"),
        F.lit(1).cast("long").alias("rows")))
    totals = rows.agg(*[F.sum(c).alias(c) for c in LOADS]).first()
    if totals["rows"] is None:
        return rows.select("doc_id", "size", "text_crc32", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    fair = {c: max(totals[c], 1) / shards for c in LOADS}
    load = F.greatest(*[F.col(c) / F.lit(fair[c]) for c in LOADS])

    def by_unit(df: DataFrame) -> DataFrame:
        return df.groupBy("unit").agg(*[F.sum(c).alias(c) for c in LOADS]).withColumn("load", load)

    # At most shards * 3 groups exceed a whole shard in some load.
    oversize = by_unit(rows).where("load > 1").select("unit", F.lit(True).alias("oversize"))
    rows = checkpointed(rows.join(F.broadcast(oversize), "unit", "left")
                        .withColumn("unit", F.when(F.col("oversize"), F.xxhash64("doc_id", F.lit(1))).otherwise(F.col("unit")))
                        .drop("oversize"))

    part = (F.pmod(F.col("unit"), F.lit(1 << 20)) + 1) / F.lit(1 << 20)
    step = F.least(F.lit(BUNDLE_SIZES - 1), F.floor(-F.log2(part))).cast("long")
    bundle = step * BUNDLES_PER_SHARD * shards + F.pmod(F.shiftrightunsigned("unit", 20), F.lit(BUNDLES_PER_SHARD * shards))
    items = (by_unit(rows).withColumn("alone", F.col("load") > OWN_PLACE)
             .withColumn("item", F.when(F.col("alone"), F.col("unit")).otherwise(bundle))
             .groupBy("alone", "item").agg(*[F.sum(c).alias(c) for c in LOADS])
             .orderBy("alone", "item").toPandas())
    loads = items[list(LOADS)].to_numpy(dtype=float) / [fair[c] for c in LOADS]
    items["shard"] = even_out(loads[:, 0], place(loads, shards), shards)
    spark = docs.sparkSession
    placed = spark.createDataFrame(items[["alone", "item", "shard"]], "alone boolean, item long, shard int")
    alone = placed.where("alone").select(F.col("item").alias("unit"), F.col("shard").alias("own_shard"))
    bundled = placed.where("not alone").select(F.col("item").alias("bundle"), F.col("shard").alias("bundle_shard"))
    rows = (rows.withColumn("bundle", bundle).join(F.broadcast(alone), "unit", "left")
            .join(F.broadcast(bundled), "bundle", "left")
            .select("doc_id", "size", "text_crc32", F.coalesce("own_shard", "bundle_shard").alias("shard")))
    buckets = 1 + totals["rows"] // (shards * ROWS_PER_TASK)
    return numbered(rows, ["shard"], "doc_id", "slot", buckets)


def shard_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 24 shards of near equal bytes, words and rows."""
    packed = pack_documents(read_table(spark, tables_dir, "documents"), 24)
    return packed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
