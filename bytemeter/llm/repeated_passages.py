"""Removing passages that also stand elsewhere in the corpus, exactly and byte by byte.

A byte goes if any string of ``window`` bytes over it also starts at another
place, in the same document or another one.

Windows are first gathered into runs that share an anchor (see ``anchors``).
Equal windows have equal anchors, so an anchor found once settles its windows,
and so does a run whose whole content is found again. Only where different
contents share an anchor are the texts themselves compared: these pieces are
dealt into shards by anchor, and the suffix array and common prefixes of each
shard show which windows occur twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bytemeter.llm.anchors import window_runs
from bytemeter.llm.common import if_small, read_table
from bytemeter.llm.suffix_array import common_prefixes, suffix_array
from bytemeter.session import checkpointed

WINDOW = 200
SHARD_BYTES = 40_000     # text per suffix array, on average
SHARDS_PER_TASK = 20
MOST_PIECES = 5_000      # different contents of one anchor that go into one shard
SMALL = 2_000_000        # rows of a few numbers that may be broadcast; more are joined by shuffling


def runs_of(docs: DataFrame, window: int) -> DataFrame:
    """Columns doc_id, anchor, start, count and content: see ``window_runs``."""
    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            runs = [window_runs(text.encode(), window) for text in batch["text"]]
            ids = np.repeat(batch["doc_id"].to_numpy(), [len(r[0]) for r in runs])
            parts = [np.concatenate(column) for column in zip(*runs, strict=True)] if runs else [[]] * 4
            yield pd.DataFrame({"doc_id": ids} | dict(zip(("anchor", "start", "count", "content"), parts, strict=True)))
    return (docs.where(F.octet_length("text") >= window).select("doc_id", "text")
            .mapInPandas(split, "doc_id long, anchor long, start int, count int, content long"))


def repeats_in(pieces: list[bytes], counts: list[int], window: int) -> list[np.ndarray]:
    """For each piece, which of its first ``counts`` windows also start at another place in ``pieces``."""
    text = b"\x00".join(piece.translate(RAISED) for piece in pieces)
    order = suffix_array(np.frombuffer(text, dtype=np.uint8))
    shared = common_prefixes(text, order) >= window
    twice = shared.copy()
    ranked = np.asarray(order)
    twice[ranked[:-1][shared[ranked[1:]]]] = True
    starts = np.cumsum([0] + [len(piece) + 1 for piece in pieces[:-1]])
    return [twice[start:start + count] for start, count in zip(starts, counts, strict=True)]


# UTF-8 has no byte above 0xF4, so that all bytes can move up by one and leave 0 to part the pieces.
RAISED = bytes(min(i + 1, 254) for i in range(256))


def repeated_windows(docs: DataFrame, window: int) -> DataFrame:
    """Runs of windows that start at two places or more: doc_id, start, count."""
    runs = runs_of(docs, window)
    anchors = (runs.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.min("content").alias("low"), F.max("content").alias("high"))
               .where("n > 1").select("anchor", (F.col("low") != F.col("high")).alias("mixed")))
    met = checkpointed(runs.join(if_small(anchors, SMALL), "anchor"))
    whole = met.where("not mixed").select("doc_id", "start", "count")

    contents = met.where("mixed").groupBy("anchor", "content").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "start", "count")).alias("first"))
    contents = checkpointed(contents)
    again = met.where("mixed").join(contents.where("n > 1").select("anchor", "content"), ["anchor", "content"]).select("doc_id", "start", "count")

    wide = contents.groupBy("anchor").count().where(F.col("count") > MOST_PIECES).select("anchor", F.lit(True).alias("wide"))
    pieces = if_small(contents.join(wide, "anchor", "left").select("anchor", "n", "wide", "first.*"), SMALL)
    text = F.col("text").cast("binary")
    pieces = docs.select("doc_id", "text").join(pieces, "doc_id").select(
        "anchor", "n", "wide", "doc_id", "start", "count",
        F.substring(text, F.col("start") + 1, F.col("count") + F.lit(window - 1)).alias("piece"))
    size = contents.agg(F.sum(F.col("first.count") + window)).first()[0] or 0
    shards = int(size // SHARD_BYTES) + 1

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for n, doc_id, start, twice in zip(rows["n"], rows["doc_id"], rows["start"],
                                           repeats_in(rows["piece"].tolist(), rows["count"].tolist(), window), strict=True):
            if n == 1:
                edges = np.flatnonzero(np.diff(np.concatenate([[0], twice, [0]])))
                out += [(doc_id, start + a, b - a) for a, b in zip(edges[::2], edges[1::2], strict=True)]
        return pd.DataFrame(out, columns=["doc_id", "start", "count"])

    # Sorting takes far longer than reading, so a task gets a few shards only.
    sorted_ = (pieces.where("wide is null").withColumn("shard", F.pmod(F.xxhash64("anchor"), F.lit(shards)))
               .repartition(1 + shards // SHARDS_PER_TASK, "shard").groupBy("shard").applyInPandas(compare, "doc_id long, start int, count int"))
    # The contents around one very common anchor can exceed a shard: their windows are counted one by one.
    each = pieces.where("wide").select("doc_id", F.col("start"), "piece", F.explode(F.sequence(F.lit(0), F.col("count") - 1)).alias("i")).select(
        "doc_id", (F.col("start") + F.col("i")).alias("start"), F.sha2(F.substring("piece", F.col("i") + 1, F.lit(window)), 256).alias("bytes"))
    counted = each.join(each.groupBy("bytes").count().where("count > 1").select("bytes"), "bytes").select("doc_id", "start", F.lit(1).alias("count"))
    return whole.union(again).union(sorted_).union(counted)


def without(text: Column, spans: Column) -> Column:
    """Struct of the bytes of ``text`` outside ``spans`` (start, end) and the number of separate gaps."""
    @F.pandas_udf("kept binary, n_spans long")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        out = []
        for text, gone in zip(texts, spans, strict=True):
            data, kept, at, n = (text or "").encode(), [], 0, 0
            for start, end in sorted((x["start"], x["end"]) for x in gone) if gone is not None else ():
                if start > at or not n:
                    kept.append(data[at:start])
                    n += 1
                at = max(at, end)
            out.append((b"".join([*kept, data[at:]]), n))
        return pd.DataFrame(out, columns=["kept", "n_spans"])
    return cut(text, spans)


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_spans (removed runs) and ``kept``, the bytes left.

    All copies of a passage go, the first one too. A null text counts as an
    empty one. What is left need not be whole UTF-8 characters.
    """
    spans = (repeated_windows(docs, window).groupBy("doc_id")
             .agg(F.collect_list(F.struct("start", (F.col("start") + F.col("count") + F.lit(window - 1)).alias("end"))).alias("spans")))
    joined = docs.select("doc_id", "text").join(spans, "doc_id", "left")
    return joined.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                         without(F.col("text"), F.col("spans")).alias("cut")).select("doc_id", "n_bytes", "cut.*")


def corpus_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document once passages of 200 bytes found elsewhere are removed."""
    rows = remove_repeats(read_table(spark, tables_dir, "documents"))
    return rows.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), "n_spans",
                       F.sha2("kept", 256).alias("kept_sha256"))
