"""From raw documents to token ids: five steps, each stored before the next begins.

Every step takes (spark, docs, tables_dir) and returns documents with the same
columns, but for the last, which returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bytemeter.llm import bpe, mixing, personal_data, similar_documents, toxicity
from bytemeter.llm.common import if_small, read_table
from bytemeter.session import new_work_path

SMALL = 2_000_000    # rows of an id and a number that may be broadcast


def one_row_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one row per doc_id; rows that share one are a single document, read from the least of them."""
    if not docs.groupBy("doc_id").count().where("count > 1").take(1):
        return docs
    rest = [c for c in docs.columns if c != "doc_id"]
    return docs.groupBy("doc_id").agg(F.min(F.struct(*rest)).alias("_rest")).select("doc_id", "_rest.*").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are likelier clean than hostile, by a model of the labelled ones."""
    model = toxicity.fit_severity(docs, read_table(spark, tables_dir, "labels"))
    graded = docs.withColumn("_grade", toxicity.graded(F.col("text"), model))
    return graded.where("not _grade.toxic").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document of each group that shares 80% of its runs of five words."""
    docs = one_row_each(docs)
    groups = similar_documents.similar_documents(docs, width=5, percent=80)
    copies = groups.where("doc_id != component_id").select("doc_id")
    return docs.join(if_small(copies, SMALL), "doc_id", "left_anti").select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by its kind."""
    # Other columns are packed up, so that none of them can clash with those of the search.
    packed = docs.select("text", F.struct(docs.columns).alias("_doc"))
    found = personal_data.find_personal_data(packed, personal_data.fit_spans(docs.select("doc_id", "text")))
    text = F.when(F.col("text").isNotNull(), personal_data.redacted(F.col("text"), F.col("spans")))
    return found.select("_doc", text.alias("text")).select(
        *[F.col("text") if c == "text" else F.length("text").cast("long").alias(c) if c == "n_chars" else F.col("_doc")[c].alias(c)
          for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document as many times as the mix of sources takes it."""
    docs = one_row_each(docs)
    copies = mixing.mix_documents(docs).select("doc_id", F.col("copies").alias("_copies"))
    return (docs.join(if_small(copies, SMALL), "doc_id").where("_copies > 0")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(docs.columns))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, packed as little-endian unsigned 32-bit integers."""
    ids = bpe.encoded(F.col("text"), bpe.vocabulary_path())
    return docs.select("doc_id", "lang", "source", ids.alias("ids")).withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All steps over the documents table; each result is stored as Parquet and read again."""
    docs = read_table(spark, tables_dir, "documents")
    for name, step in STAGES:
        path = new_work_path(spark, name)
        step(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
