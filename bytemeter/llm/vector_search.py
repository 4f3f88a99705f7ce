"""Nearest neighbours by cosine, scanning each probed list a few dimensions at a time.

Vectors are scaled to length 1, rotated at random and dealt into lists around
centroids. A query visits the lists nearest to it. There it compares a block of
dimensions with all candidates, and gives up those whose distance so far makes
it unlikely, by a hypothesis test, that they beat the neighbours at hand. What
is left is scored exactly on the original vectors.

Centroids, rotation and the number of lists to visit come from a bounded
sample; every vector is indexed. The number of lists grows with the table, so that
a query compares an ever smaller share of it.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bytemeter.llm.common import read_table
from bytemeter.session import checkpointed

MOST_LISTS = 1_000       # there are as many lists as the square root of the table's size, up to this
PER_LIST = 40            # vectors per list that the index is fitted on
LEAST_SAMPLE = 8_000
WANTED_RECALL = 0.97     # on the sample; sets how many lists a query visits
COLUMNS = 16             # dimensions compared at a time
DOUBT = 2.1              # width of the hypothesis test in standard errors
BLOCK = 4_000            # candidates, and queries, that one task compares at a time
RESULT = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class Index:
    rotation: np.ndarray
    centroids: np.ndarray
    visits: int

    def rotated(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)) @ self.rotation

    def nearest_lists(self, vectors: np.ndarray, n: int) -> np.ndarray:
        return np.argsort(-(self.rotated(vectors) @ self.centroids.T), axis=1, kind="stable")[:, :n]


def nearest_centroid(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.concatenate([np.argmax(part @ centroids.T, axis=1) for part in np.array_split(x, 1 + len(x) // BLOCK)])


def lists_for(rows: int) -> int:
    """Lists for a table of this size: each grows as slowly as their number."""
    return max(1, min(MOST_LISTS, math.isqrt(rows)))


def fit_index(vectors: np.ndarray, k: int, lists: int, seed: int = 7) -> Index:
    """Spherical k-means on the sample, and the fewest visits that reach the wanted recall there."""
    rng = np.random.default_rng(seed)
    dims = vectors.shape[1]
    rotation = np.linalg.qr(rng.normal(size=(dims, dims)))[0]
    x = Index(rotation, np.zeros((0, dims)), 0).rotated(vectors)
    lists = max(1, min(lists, len(x) // PER_LIST))
    centroids = x[rng.choice(len(x), lists, replace=False)]
    for _ in range(12):
        own = nearest_centroid(x, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, own, x)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(norms > 0, sums / np.maximum(norms, 1e-12), centroids)
    own = nearest_centroid(x, centroids)
    asked = rng.choice(len(x), min(len(x), 400), replace=False)
    near = x[asked] @ x.T
    near[np.arange(len(asked)), asked] = -np.inf
    best = np.argsort(-near, axis=1)[:, :k]
    order = np.argsort(np.argsort(-(x[asked] @ centroids.T), axis=1), axis=1)
    needed = np.sort(np.take_along_axis(order, own[best], axis=1).ravel())
    visits = int(needed[min(len(needed) - 1, int(WANTED_RECALL * len(needed)))]) + 1
    return Index(rotation, centroids, visits)


def scan(query: np.ndarray, rows: np.ndarray, k: int) -> np.ndarray:
    """Places in ``rows`` that may be among the ``k`` nearest to ``query``."""
    dims = len(query)
    first = min(len(rows), max(4 * k, 64))
    begun = ((rows[:first] - query) ** 2).sum(axis=1)
    if first == len(rows):
        return np.arange(first)
    limit = np.partition(begun, k - 1)[k - 1]
    alive, far = np.arange(first, len(rows)), np.zeros(len(rows) - first)
    for at in range(0, dims, COLUMNS):
        far += ((rows[alive, at:at + COLUMNS] - query[at:at + COLUMNS]) ** 2).sum(axis=1)
        seen = min(at + COLUMNS, dims)
        margin = (1 + DOUBT / np.sqrt(seen)) ** 2 if seen < dims else 1 + 1e-9
        near = far * (dims / seen) <= limit * margin
        alive, far = alive[near], far[near]
    return np.concatenate([np.flatnonzero(begun <= limit * (1 + 1e-9)), alive])


def usable(vectors: DataFrame) -> DataFrame:
    """Rows whose embedding is neither null nor zero and holds only finite numbers, in the usual dimension."""
    x = F.col("embedding")
    finite = F.forall(x, lambda v: F.coalesce(~F.isnan(v) & (F.abs(v) < float("inf")), F.lit(False)))
    rows = vectors.where(x.isNotNull() & finite & F.exists(x, lambda v: v != 0)).select("vec_id", "embedding")
    dims = rows.agg(F.mode(F.size("embedding"), True)).first()[0]
    return rows.where(F.size("embedding") == F.lit(dims or 0))


def search(vectors: DataFrame, every: int = 50, k: int = 5) -> DataFrame:
    """The ``k`` nearest vectors of every row whose vec_id is divisible by ``every``.

    Columns query_id, rank, vec_id and score (the exact cosine); ties go to the
    smaller vec_id. Unusable vectors (see ``usable``) take no part.
    """
    vectors = usable(vectors)
    lists_wanted = lists_for(vectors.count())
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(max(LEAST_SAMPLE, PER_LIST * lists_wanted)).toPandas()
    if sample.empty:
        return vectors.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score"))
    index = fit_index(np.stack(sample["embedding"]).astype(float), k, lists_wanted)

    @F.pandas_udf("array<int>")
    def lists(x: pd.Series) -> pd.Series:
        return pd.Series(list(index.nearest_lists(np.stack(x).astype(float), index.visits).astype(np.int32)))

    dealt = checkpointed(vectors.withColumn("lists", lists("embedding")))
    own = dealt.select("vec_id", "embedding", F.get("lists", F.lit(0)).alias("list"))
    asked = dealt.where(F.col("vec_id") % every == 0).select(F.col("vec_id").alias("query_id"), F.col("embedding").alias("query"), F.explode("lists").alias("list"))
    # Long lists are compared block by block: each block of candidates meets each block of queries.
    blocks = (own.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("parts"))
              .join(asked.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("query_parts")), "list"))
    blocks = checkpointed(blocks)    # one row per list

    def part(key: str, parts: str) -> Column:
        return F.pmod(F.xxhash64(key), F.col(parts)).cast("int")

    def every_part(parts: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(parts) - 1))

    own = own.join(F.broadcast(blocks), "list").select(
        "list", part("vec_id", "parts").alias("part"), every_part("query_parts").alias("query_part"), "vec_id", "embedding")
    asked = asked.join(F.broadcast(blocks), "list").select(
        "list", every_part("parts").alias("part"), part("query_id", "query_parts").alias("query_part"), "query_id", "query")

    def compare(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(queries) and len(rows):
            ids, exact = rows["vec_id"].to_numpy(), np.stack(rows["embedding"]).astype(float)
            turned, norms = index.rotated(exact), np.linalg.norm(exact, axis=1)
            asked_for = np.stack(queries["query"]).astype(float)
            for query, vector, start in zip(queries["query_id"], asked_for, index.rotated(asked_for), strict=True):
                near = scan(start, turned, k + 1)    # the query itself may be among them
                near = near[ids[near] != query]
                scores = (exact[near] * vector).sum(axis=1) / (norms[near] * np.linalg.norm(vector))
                out += [(query, ids[near[i]], scores[i]) for i in np.lexsort((ids[near], -scores))[:k]]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    keys = ["list", "part", "query_part"]
    close = asked.groupBy(*keys).cogroup(own.groupBy(*keys)).applyInPandas(compare, RESULT)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return close.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return search(read_table(spark, tables_dir, "embeddings"))
