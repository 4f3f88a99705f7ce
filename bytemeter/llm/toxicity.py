"""Toxicity grades from a cumulative-link ordinal regression on hostile words.

The grades 0 to 3 are ordered: clean, then hostile with few, several or many
hostile words. One set of word weights serves all grades; they differ only in
their thresholds: ``P(grade > k) = sigmoid(weights . x - threshold_k)``, where
``x`` holds the logarithm of one plus each word's count.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bytemeter.llm.common import read_table
from bytemeter.session import checkpointed

TRAINING_DOCS = 8_000    # the model is fitted on so many labelled documents at most
LEAST_EVIDENCE = 6.0     # decimal digits of chance a word's link with the label must rule out
MOST_WORDS = 2_000
GRADE_HITS = (3, 6)      # hostile words from which a hostile document has grade 2, and 3
TOKEN = re.compile(r"\w+")


@dataclass(frozen=True)
class SeverityModel:
    words: dict[str, int]
    weights: np.ndarray
    thresholds: np.ndarray

    def exceeds(self, counts: np.ndarray) -> np.ndarray:
        """P(grade > k) for each row of word counts and each threshold k."""
        score = np.log1p(counts) @ self.weights
        return 1 / (1 + np.exp(np.clip(self.thresholds - score[:, None], -500, 500)))

    def counts(self, texts: list[str]) -> np.ndarray:
        found = np.zeros((len(texts), len(self.words)))
        for row, text in zip(found, texts, strict=True):
            for word, n in Counter(filter(self.words.__contains__, TOKEN.findall(text.lower()))).items():
                row[self.words[word]] = n
        return found


def fit_ordinal(counts: np.ndarray, grades: np.ndarray, steps: int = 600, decay: float = 1e-4) -> tuple[np.ndarray, np.ndarray]:
    """Word weights and rising thresholds of highest likelihood, by gradient ascent with momentum.

    The first threshold is free and each further one adds the exponential of a
    parameter, which keeps them in order.
    """
    x = np.log1p(counts)
    words, levels = x.shape[1], int(max(grades.max(initial=0), 1))
    p, mean, square = np.zeros(words + levels), np.zeros(words + levels), np.zeros(words + levels)
    p[words] = 2.0
    for step in range(1, steps + 1):
        gaps = np.exp(p[words + 1:])
        edges = np.concatenate([[-np.inf], p[words] + np.concatenate([[0.0], np.cumsum(gaps)]), [np.inf]])
        score = x @ p[:words]
        above, below = (1 / (1 + np.exp(np.clip(score - edges[grades + k], -500, 500))) for k in (1, 0))
        likely = np.maximum(above - below, 1e-12)
        to_edge = np.zeros(levels + 2)
        np.add.at(to_edge, grades + 1, above * (1 - above) / likely)
        np.add.at(to_edge, grades, -below * (1 - below) / likely)
        inner = np.cumsum(to_edge[1:-1][::-1])[::-1]
        slope = np.concatenate([x.T @ (above + below - 1), inner[:1], inner[1:] * gaps]) / len(grades)
        slope[:words] -= decay * p[:words]
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        p += 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return p[:words], p[words] + np.concatenate([[0.0], np.cumsum(np.exp(p[words + 1:]))])


def fit_severity(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCS) -> SeverityModel:
    """Fit on at most ``most`` labelled documents, picked by a hash of doc_id.

    A word counts as a feature if documents with it are toxic more often than
    chance explains (a large-deviation bound on the binomial). Without such
    words, or without labels, every document gets grade 0.
    """
    picked = (labels.where("toxic is not null and doc_id is not null").select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    sample = checkpointed(docs.where("text is not null").select("doc_id", "text").join(picked, "doc_id"))
    size, toxic = sample.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    none = SeverityModel({}, np.zeros(0), np.full(3, 50.0))
    if not 0 < toxic < size:
        return none
    share, rate = F.col("t") / F.col("n"), toxic / size
    evidence = F.col("n") * (share * F.log(share / rate) + F.when(share < 1, (1 - share) * F.log((1 - share) / (1 - rate))).otherwise(0))
    words = [row["word"] for row in
             sample.select("toxic", F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(?U)\w+"), F.lit(0)))).alias("word"))
             .groupBy("word").agg(F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("t"))
             .where(share > rate).select("word", (evidence / np.log(10)).alias("evidence"))
             .where(F.col("evidence") >= LEAST_EVIDENCE).orderBy(F.desc("evidence"), "word").limit(MOST_WORDS).collect()]
    if not words:
        return none
    model = SeverityModel({word: i for i, word in enumerate(words)}, none.weights, none.thresholds)

    @F.pandas_udf("array<int>")
    def counted(texts: pd.Series) -> pd.Series:
        return pd.Series(list(model.counts(texts.tolist()).astype(np.int32)))

    rows = sample.select("toxic", counted("text").alias("counts")).toPandas()
    counts = np.stack(rows["counts"])
    grades = rows["toxic"].to_numpy(int) * (1 + np.digitize(counts.sum(axis=1), GRADE_HITS))
    weights, thresholds = fit_ordinal(counts, grades)
    return SeverityModel(model.words, weights, thresholds)


def graded(text: Column, model: SeverityModel) -> Column:
    """Struct of ``severity`` (expected grade) and ``toxic`` (grade above 0 is likelier than not)."""
    @F.pandas_udf("severity double, toxic boolean")
    def grade(texts: pd.Series) -> pd.DataFrame:
        above = model.exceeds(model.counts([text or "" for text in texts]))
        return pd.DataFrame({"severity": above.sum(axis=1), "toxic": above[:, 0] >= 0.5})
    return grade(text)


def document_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected severity and verdict for every document (a null text is clean)."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit_severity(docs, read_table(spark, tables_dir, "labels"))
    return docs.select("doc_id", graded(F.col("text"), model).alias("grade")).select("doc_id", "grade.severity", "grade.toxic")
