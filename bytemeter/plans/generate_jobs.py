"""Load-test generators sized and shaped by the stored agreements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bytemeter.operators import generate
from bytemeter.plans import usage_jobs
from bytemeter.schemas import LEDGER_COLUMNS
from bytemeter.session import new_work_path
from bytemeter.sources.ledger_table import ledger_table

DEFAULT_SEED = 42


def generate_agreements(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """As many synthetic agreements as there are distinct subscribers with agreements."""
    n = usage_jobs.decoded_agreements(spark, base_dir).agg(F.count_distinct("msisdn")).first()[0]
    return generate.generate_agreements(spark, n, seed)


def generate_usage(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """A month of synthetic daily usage for every stored agreement, from 1 Jan 2024 UTC."""
    return generate.generate_usage(usage_jobs.decoded_agreements(spark, base_dir), seed=seed)


def generate_ledger(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Synthetic daily ledger rows for every stored agreement, upserted into a new ledger table."""
    rows = generate.generate_ledger(usage_jobs.decoded_agreements(spark, base_dir), seed=seed)
    table = ledger_table(spark, new_work_path(spark, "generated-ledger"))
    table.append(rows.select(*LEDGER_COLUMNS), batch=f"generated-{seed}", kind="generate")
    return table.read()
