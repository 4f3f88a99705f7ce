"""Documents whose sets of word shingles are nearly equal (a Jaccard similarity join).

Two sets of similarity ``s`` share many elements, so they must meet early on in
any fixed order of the elements: among the first ``n - ceil(s * n) + m`` of each
there are at least ``m`` common ones. The join uses this twice.

1. All documents, in the order of the shingles' hashes: a document is dropped
   unless enough of its first shingles occur in another set.
2. The documents left, in an order that puts frequent shingles last: documents
   that meet in a shingle are candidates. A document whose first shingles are
   frequent gets a longer prefix and must share correspondingly more of it.

Equal sets are one class throughout. Within a group of many alike classes each
is first compared with the one it meets most often, its model. Classes still
apart after that are compared in pairs: those with the same model if they
differ from it in the same shingles, all others if they meet as above.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bytemeter.llm.common import if_small, read_table
from bytemeter.llm.graph import components
from bytemeter.session import checkpointed

FREQUENT = 200_000       # so many of the most frequent shingles are known by their count and come last
FREQUENT_FROM = 8        # sets that share a shingle before it can count as frequent
SMALL = 1_000_000        # rows of two ids that may be broadcast; more are joined by shuffling
MIX = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``width`` words; of all words if there are fewer.

    Words are separated by ASCII white space and compared with A-Z in lower case.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, dtype=np.int64)
    each = np.fromiter(map(xxhash.xxh64_intdigest, words), dtype=np.uint64, count=len(words))
    width = min(width, len(words))
    runs = np.zeros(len(words) - width + 1, dtype=np.uint64)
    for i in range(width):
        runs = (runs ^ (runs >> np.uint64(29))) * MIX + each[i:i + len(runs)]
    runs = (runs ^ (runs >> np.uint64(32))) * MIX
    return np.unique((runs ^ (runs >> np.uint64(29))).view(np.int64))


def prefix_length(n: int, percent: int, shared: int) -> int:
    """Elements among which a set of ``n`` must share ``shared`` with any set as similar as ``percent``."""
    return min(n, n - -(-percent * n // 100) + shared)


def link_classes(sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect all similar sets (columns id and shingles, no two sets equal)."""
    shingle = sets.select("id", F.explode("shingles").alias("shingle")).groupBy("shingle")
    # A set shares none of its lone shingles, which bounds how similar it can be to any other.
    lone = if_small(shingle.agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("id")).where("n = 1")
                    .groupBy("id").agg(F.count(F.lit(1)).alias("lone")), SMALL)
    counts = (shingle.agg(F.count(F.lit(1)).alias("n"))
              .where(F.col("n") >= FREQUENT_FROM).orderBy(F.desc("n"), "shingle").limit(FREQUENT).toPandas().sort_values("shingle"))
    frequent, count = counts["shingle"].to_numpy(), counts["n"].to_numpy()

    @F.pandas_udf("need int, prefix array<long>")
    def prefixes(column: pd.Series) -> pd.DataFrame:
        out = []
        for x in column:
            n = len(x)
            known = np.zeros(n, dtype=np.int64)
            if len(frequent):
                at = np.minimum(np.searchsorted(frequent, x), len(frequent) - 1)
                known = np.where(frequent[at] == x, count[at], 0)
            order = np.lexsort((x, known))
            cost = known[order[:prefix_length(n, percent, 1)]].sum()
            need = 1 + min(n // 10, int(cost).bit_length() // 4)
            out.append((need, x[order[:prefix_length(n, percent, need)]]))
        return pd.DataFrame(out, columns=["need", "prefix"])

    size, alone = F.size("shingles"), F.coalesce("lone", F.lit(0))
    met = (sets.join(lone, "id", "left").where((size - alone) * 100 >= size * percent)
           .select("id", size.alias("n"), (size - alone).alias("common"), prefixes("shingles").alias("p")))
    met = checkpointed(met.select("id", "n", "common", "p.need", F.explode("p.prefix").alias("shingle")))

    # First each class is compared with one that has few shingles of its own: of those that
    # come first for each of its shingles, the one it meets most often.
    first = met.groupBy("shingle").agg(F.min(F.struct(F.col("n") - F.col("common"), F.xxhash64("id"), F.col("id").alias("first")))["first"].alias("first"))
    often = (met.join(first, "shingle").where("id != first").groupBy("id", "first").count()
             .groupBy("id").agg(F.max_by("first", F.struct("count", "first")).alias("first")))
    change = F.array_union(F.array_except("x", "y"), F.array_except("y", "x"))
    compared = (side_by_side(often.select(F.col("first").alias("a"), F.col("id").alias("b")), sets)
                .select(F.col("b").alias("id"), F.col("a").alias("model"), F.size("y").alias("n"), F.size("x").alias("model_n"), change.alias("change"))
                .withColumn("changed", F.size("change"))
                .withColumn("linked", F.col("changed") * (100 + percent) <= (F.col("n") + F.col("model_n")) * (100 - percent)))
    # What differs from the model is of use only where most is the same.
    compared = checkpointed(compared.withColumn("change", F.when(F.col("changed") * 2 <= F.col("n"), F.col("change"))))
    links = compared.where("linked").select(F.col("model").alias("a"), F.col("id").alias("b"))
    groups = components(links)
    variants = compared.where("change is not null").join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))

    # Then the classes that meet but are in different groups so far, pair by pair.
    met = (met.join(groups, "id", "left").join(variants.select("id", "model"), "id", "left")
           .withColumns({"component": F.coalesce("component", "id"), "model": F.coalesce("model", "id")}))
    mixed = (met.groupBy("shingle").agg(*[f(c).alias(f"{f.__name__}_{c}") for f in (F.min, F.max) for c in ("component", "model")])
             .where("min_component != max_component and min_model != max_model").select("shingle"))
    met = checkpointed(met.join(mixed, "shingle"))
    others = met.groupBy("shingle", F.col("component").alias("other"), F.col("model").alias("other_model")).agg(
        F.max("common").alias("top"), F.min("n").alias("least_n"))
    most = F.least("common", "top")
    left = met.join(others, "shingle").where(
        (F.col("component") < F.col("other")) & (F.col("model") != F.col("other_model"))
        & (most * 100 >= (F.col("n") + F.col("least_n") - most) * percent)).drop("top", "least_n")
    right = met.select("shingle", F.col("component").alias("other"), F.col("model").alias("other_model"), F.col("id").alias("b"), F.col("n").alias("b_n"),
                       F.col("common").alias("b_common"), F.col("need").alias("b_need"))
    most = F.least("common", "b_common")
    pairs = (left.join(right, ["shingle", "other", "other_model"])
             .where(most * 100 >= (F.col("n") + F.col("b_n") - most) * percent)
             .groupBy(F.col("id").alias("a"), "b").agg(F.count(F.lit(1)).alias("shared"), F.min(F.least("need", "b_need")).alias("need"))
             .where("shared >= need").select("a", "b"))
    return links.union(similar(pairs.union(alike_variants(variants, percent)), sets, percent))


def alike_variants(variants: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) with the same model that may be similar though ``a`` is not similar to the model.

    Two sets differ in what only one of them changes in the model. If ``a``
    changes too much to be similar to the model, but not to ``b``, then ``b``
    shares about half of its own changes with ``a`` at least, so that one of
    them is among the rarer half of the changes in ``b``.
    """
    change = variants.select("id", "model", F.explode("change").alias("shingle"))
    again = change.groupBy("model", "shingle").agg(F.count(F.lit(1)).alias("times")).where("times > 1")
    own = Window.partitionBy("id")
    change = (change.join(again, ["model", "shingle"]).join(variants.drop("model", "change"), "id")
              .withColumn("common", F.count(F.lit(1)).over(own))
              .withColumn("place", F.col("changed") - F.col("common") + F.row_number().over(own.orderBy("times", "shingle"))))
    shared = F.floor((F.col("changed") * (100 + percent) + (F.col("model_n") - F.col("n")) * (100 - percent)) / (2 * (100 + percent))) + 1
    change = checkpointed(change.withColumn("early", F.col("place") <= F.col("changed") - shared + 1)
                          .select("model", "shingle", "id", "component", "n", "changed", "common", "linked", "early"))
    a, b = change.where("not linked").alias("a"), change.where("early").alias("b")
    apart = (F.col("a.component") != F.col("b.component")) & (F.col("b.linked") | (F.col("a.id") < F.col("b.id")))
    least = (F.col("a.changed") + F.col("b.changed")) * (100 + percent) - (F.col("a.n") + F.col("b.n")) * (100 - percent)
    enough = F.least("a.common", "b.common") * 2 * (100 + percent) >= least
    same = (F.col("a.model") == F.col("b.model")) & (F.col("a.shingle") == F.col("b.shingle"))
    return a.join(b, same & apart & enough).select(F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct()


def side_by_side(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) with the shingles of both, ``x`` and ``y``."""
    pairs = checkpointed(pairs)
    firsts = pairs.select("a").distinct()
    if pairs.count() <= SMALL:
        pairs, firsts = F.broadcast(pairs), F.broadcast(firsts)
    b = pairs.join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("y")), "b")
    a = firsts.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("x")), "a")
    return b.join(a, "a")


def similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are at least as similar as ``percent``, by their exact intersection."""
    both = F.size(F.array_intersect("x", "y"))
    return (side_by_side(pairs, sets).withColumn("both", both)
            .where(F.col("both") * 100 >= (F.size("x") + F.size("y") - F.col("both")) * percent).select("a", "b"))


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id.

    ``component_id`` is the smallest doc_id that links of at least ``percent``
    similarity lead to. Documents without words link with nothing.
    """
    @F.pandas_udf("n int, same binary, need int, prefix array<long>")
    def begin(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            x = shingles(text, width)
            need = 1 + len(x) // 20
            out.append((len(x), hashlib.blake2b(x.tobytes(), digest_size=16).digest(), need, x[:prefix_length(len(x), percent, need)]))
        return pd.DataFrame(out, columns=["n", "same", "need", "prefix"])

    begun = checkpointed(docs.select("doc_id", begin("text").alias("s")).select("doc_id", "s.*"))
    classes = begun.where("n > 0").groupBy("same").agg(F.min("doc_id").alias("id"))
    met = begun.select("doc_id", "need", F.xxhash64("same").alias("set"), F.explode("prefix").alias("shingle"))
    common = met.groupBy("shingle").agg(F.min("set").alias("low"), F.max("set").alias("high")).where("low != high").select("shingle")
    alike = met.join(common, "shingle").groupBy("doc_id").agg(F.count(F.lit(1)).alias("shared"), F.first("need").alias("need")).where("shared >= need")
    left = if_small(alike.select(F.col("doc_id").alias("id")).join(classes, "id").select("id"), SMALL)

    @F.pandas_udf("array<long>")
    def whole(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: shingles(text, width))

    texts = docs.select(F.col("doc_id").alias("id"), "text").join(left, "id")
    sets = checkpointed(texts.select("id", whole("text").alias("shingles")))
    groups = components(link_classes(sets, percent))
    classes = classes.join(groups, "id", "left").select("same", F.coalesce("component", "id").alias("component_id"))
    return begun.select("doc_id", F.when(F.col("n") > 0, F.col("same")).alias("same"), F.col("n").cast("long").alias("n_shingles")).join(
        classes, "same", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their runs of four words."""
    return similar_documents(read_table(spark, tables_dir, "documents"), width=4, percent=85)
