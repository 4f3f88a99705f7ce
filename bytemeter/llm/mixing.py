"""Mixing sources to target weights by entropy balancing.

Every document gets a rate, its expected number of copies. Among all rates that
give each source its target number of words, the chosen ones stay closest to 1
in relative entropy: ``rate = min(most, exp(multiplier * size))`` with one
multiplier per source. The multipliers solve a convex dual problem by Newton
steps, each a distributed sum over (source, size) counts. The rates are then
rounded to whole copies so that the words of a source still add up.

Per-source figures (one row per source of the mixture) are held on the driver;
documents never are.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bytemeter.llm.common import WORD, numbered, read_table
from bytemeter.session import checkpointed

SHARES = (3, 1, 2)       # weights of the sources in code point order, repeating
GROWTH = 1.5             # words of the mix per word of the corpus
MOST_COPIES = 2
NEWTON_STEPS = 60
CLOSE = 1e-6
ROWS_PER_TASK = 100_000


def target_words(sizes: dict[str | None, int], shares: tuple[int, ...], growth: float, most: float) -> dict[str | None, float]:
    """Words per source: shares of ``growth`` times all words, none above ``most`` times its own.

    What a source cannot take is shared anew among the others by weight. A null
    source comes last.
    """
    order = sorted(sizes, key=lambda source: (source is None, source or ""))
    weight = {source: shares[i % len(shares)] for i, source in enumerate(order)}
    left, open_, target = growth * sum(sizes.values()), list(order), {}
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = [s for s in open_ if unit * weight[s] > most * sizes[s]]
        for s in full or open_:
            target[s] = float(most * sizes[s]) if full else unit * weight[s]
            left -= target[s] if full else 0
        open_ = [s for s in open_ if s not in target]
    return target


def solve_multipliers(cells: DataFrame, sources: dict[str | None, tuple[int, int]], target: dict[str | None, float]) -> dict[str | None, float]:
    """The multiplier of each source, per mean document size, by guarded Newton steps.

    A step that leaves the interval known to hold the solution is replaced by
    its midpoint.
    """
    spark = cells.sparkSession
    mean = {s: total / n for s, (n, total) in sources.items() if total}
    low, high, at = dict.fromkeys(mean, -1e4), dict.fromkeys(mean, 1e4), dict.fromkeys(mean, 0.0)
    open_ = {s for s in mean if target[s] < MOST_COPIES * sources[s][1]}
    at |= {s: high[s] for s in mean if s not in open_}
    for _ in range(NEWTON_STEPS):
        if not open_:
            break
        tried = spark.createDataFrame([(s, at[s], mean[s]) for s in open_], "source string, at double, mean double")
        unit = F.col("size") / F.col("mean")
        power = F.col("at") * unit
        rate = F.when(power < math.log(MOST_COPIES), F.exp(power)).otherwise(F.lit(float(MOST_COPIES)))
        sums = (cells.join(F.broadcast(tried), cells["source"].eqNullSafe(tried["source"]))
                .groupBy(tried["source"]).agg(
                    F.sum(F.col("n") * F.col("size") * rate).alias("words"),
                    F.sum(F.when(power < math.log(MOST_COPIES), F.col("n") * F.col("size") * unit * rate).otherwise(0.0)).alias("slope"))
                .collect())
        for source, words, slope in sums:
            gap = target[source] - words
            if abs(gap) <= CLOSE * target[source]:
                open_.discard(source)
                continue
            (low if gap > 0 else high)[source] = at[source]
            step = at[source] + gap / slope if slope > 0 else math.inf
            at[source] = step if low[source] < step < high[source] else (low[source] + high[source]) / 2
    return at


def mix_documents(docs: DataFrame, shares: tuple[int, ...] = SHARES, growth: float = GROWTH) -> DataFrame:
    """One row per document: doc_id, source, size (words), source_size, target, rate, copies.

    Null texts and texts without words have size 0 and one copy, which adds no
    words. A null source is a source of its own. The same input gives the same
    copies each time.
    """
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long")
    rows = checkpointed(docs.select("doc_id", F.col("source").cast("string").alias("source"), size.alias("size")))
    cells = checkpointed(rows.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")))
    sources = {s: (n, total) for s, n, total in cells.groupBy("source").agg(F.sum("n"), F.sum(F.col("n") * F.col("size"))).collect()}
    target = target_words({s: total for s, (_, total) in sources.items()}, shares, growth, MOST_COPIES)
    at = solve_multipliers(cells, sources, target)
    solved = docs.sparkSession.createDataFrame(
        [(s, total, target[s], at.get(s, 0.0) / (total / n if total else 1.0)) for s, (n, total) in sources.items()],
        "source string, source_size long, target double, multiplier double")
    power = F.col("multiplier") * F.col("size")
    cells = (cells.join(F.broadcast(solved), cells["source"].eqNullSafe(solved["source"]))
             .select(cells["source"], "size", "n", "source_size", "target",
                     F.when(power < math.log(MOST_COPIES), F.exp(power)).otherwise(F.lit(float(MOST_COPIES))).alias("rate")))
    # Whole copies per (source, size): fractions are carried from larger to smaller sizes, and
    # what is still missing or too much at the end is settled with the smallest documents.
    falling = Window.partitionBy("source").orderBy(F.desc("size"))
    rising = Window.partitionBy("source").orderBy("size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = F.floor(F.sum(F.col("exact") - F.floor("exact")).over(falling) + 0.5)
    cells = (cells.withColumn("exact", F.round(F.col("n") * F.col("rate"), 6)).withColumn("carried", carried)
             .withColumn("whole", (F.floor("exact") + F.col("carried") - F.coalesce(F.lag("carried").over(falling), F.lit(0))).cast("long"))
             .withColumn("gap", F.col("target") - F.sum(F.col("whole") * F.col("size")).over(Window.partitionBy("source")))
             .withColumn("room", F.when(F.col("size") == 0, 0).when(F.col("gap") > 0, F.col("n") * MOST_COPIES - F.col("whole")).otherwise(F.col("whole")))
             .withColumn("before", F.sum(F.col("room") * F.col("size")).over(rising) - F.col("room") * F.col("size"))
             .withColumn("change", F.greatest(F.lit(0), F.least(F.col("room"), F.floor((F.abs("gap") - F.col("before")) / F.greatest("size", F.lit(1))))))
             .withColumn("whole", F.col("whole") + F.when(F.col("gap") > 0, F.col("change")).otherwise(-F.col("change")))
             .select("source", "size", "n", "source_size", "target", "rate", "whole"))
    total = sum(n for n, _ in sources.values())
    placed = numbered(rows, ["source", "size"], "doc_id", "place", 1 + total // ROWS_PER_TASK)
    cells = cells.withColumnsRenamed({"source": "cell_source", "size": "cell_size"})
    same = F.col("source").eqNullSafe(F.col("cell_source")) & (F.col("size") == F.col("cell_size"))
    copies = F.floor(F.col("whole") / F.col("n")) + F.when(F.col("place") < F.col("whole") % F.col("n"), 1).otherwise(0)
    return placed.join(cells, same).select("doc_id", "source", "size", "source_size", "target", "rate",
                                           copies.cast("int").alias("copies"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes from every document, with its source's size and target."""
    return mix_documents(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")
