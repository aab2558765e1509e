"""Steps that apply completed raw folders to a curated table (used by the folder stream).

A micro-batch's folders are applied with the one-job backfill logic: every
folder is refined and gated on its own. Curated rows remember the batch date
that last wrote them and only the same or a later date overwrites them, so the
result is that of applying all folders in date order, whenever they complete.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T

from curato.plans import customers as cu
from curato.plans import events as ev
from curato.schemas import RAW_CUSTOMER, RAW_EVENT
from curato.sources.json_files import scan_json_declared
from curato.sources.json_files import folder_date

# Customer files carry the arrival sequence number besides the declared columns.
CUSTOMER_FILE_SCHEMA = T.StructType(list(RAW_CUSTOMER.fields) + [T.StructField("seq", T.LongType())])


def event_folders_step(root: str, as_of: Column, now: Column):
    """Refine each event folder, run the five checks per folder and upsert the passing ones."""

    def step(spark: SparkSession, units: list, current: DataFrame, work: str, out: str) -> list[dict]:
        raw = (scan_json_declared(spark, [f for f, _ in units], RAW_EVENT, root=root)
               .withColumn("batch_date", folder_date()))
        result = ev.backfill_events(spark, raw, current, work, [d for _, d in units], as_of, now, out=out,
                                    traced=True)
        return result.report

    return step


def customer_folders_step(now: Column):
    """Refine each customer folder (an empty folder fails), gate it and upsert the passing ones."""

    def step(spark: SparkSession, units: list, current: DataFrame, work: str, out: str) -> list[dict]:
        batch = (spark.read.schema(CUSTOMER_FILE_SCHEMA).json([f for f, _ in units])
                 .withColumn("ingestion_date", folder_date()))
        result = cu.backfill_customers(spark, batch, current, work, [d for _, d in units], now, out=out, traced=True)
        return result.report

    return step
