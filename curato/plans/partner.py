"""Refining the partner channel's raw JSON lines.

Each line is parsed with a declared schema. A line is usable when it is a
JSON object whose event_id is a JSON integer, whose customer_id is a JSON
integer or a string of decimal digits, and whose event_timestamp is a
parsable string (as for the main channel) or a JSON number of epoch seconds.
Other lines go to a quarantine with their text and the reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curato.functions.time import parse_event_time, utc_date
from curato.operators.dedup import dedup_by_key

# Declared schema of a partner line; ids and times also read as text or
# numbers so the JSON type of each value can be judged.
PARTNER_TEXT_SCHEMA = "event_id bigint, customer_id string, event_type string, event_timestamp string"
PARTNER_NUMBER_SCHEMA = "customer_id bigint, event_timestamp double"

REFINED_PARTNER_COLUMNS = ("event_id", "customer_id", "event_type", "event_timestamp", "event_date",
                           "file_path", "line_no")


def parse_partner_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse lines and add the typed values plus ``reason`` (NULL for a usable line)."""
    text = F.from_json(F.col(line_col), PARTNER_TEXT_SCHEMA)
    num = F.from_json(F.col(line_col), PARTNER_NUMBER_SCHEMA)
    # As the only element of an array, so that text after the object is noticed.
    alone = F.size(F.from_json(F.concat(F.lit("["), F.col(line_col), F.lit("]")), "array<string>")) == 1
    is_object = F.json_object_keys(F.col(line_col)).isNotNull() & F.coalesce(alone, F.lit(False))
    cid_text, cid_num = text["customer_id"], num["customer_id"]
    customer_id = F.when(cid_num.isNotNull(), cid_num).when(
        cid_text.rlike(r"^[0-9]+\z"), cid_text.try_cast("bigint"))
    ts_num, ts_text = num["event_timestamp"], text["event_timestamp"]
    # Numbers outside the years 1 to 9999, and NaN, are no times.
    seconds = F.when(ts_num.between(-62_135_596_800, 253_402_300_799), ts_num)
    event_time = F.when(ts_num.isNotNull(), F.timestamp_micros(F.round(seconds * 1_000_000).try_cast("bigint"))) \
                  .otherwise(parse_event_time(ts_text))
    parsed = lines.withColumns({
        "_obj": is_object, "event_id": text["event_id"], "customer_id": customer_id,
        "event_type": text["event_type"], "event_timestamp": event_time})
    reason: Column = (F.when(~F.col("_obj"), F.lit("not_json_object"))
                      .when(F.col("event_id").isNull(), F.lit("bad_event_id"))
                      .when(F.col("customer_id").isNull(), F.lit("bad_customer_id"))
                      .when(F.col("event_timestamp").isNull(), F.lit("bad_timestamp")))
    return parsed.withColumn("reason", reason).drop("_obj")


def refine_partner_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(refined, quarantine) of partner lines with file_path, line_no and line columns.

    Refined: one row per usable event_id with event_date. Quarantine: every
    unusable line with file_path, line_no, line and reason.
    """
    parsed = parse_partner_lines(lines)
    valid = parsed.filter(F.col("reason").isNull()).withColumn("event_date", utc_date("event_timestamp"))
    refined = dedup_by_key(valid, ("event_id",)).select(*REFINED_PARTNER_COLUMNS)
    quarantine = parsed.filter(F.col("reason").isNotNull()).select("file_path", "line_no", "line", "reason")
    return refined, quarantine


def refine_partner_job(spark: SparkSession, lines: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write refined partner events by event_date and the quarantine; return both read back."""
    refined, quarantine = refine_partner_lines(lines)
    refined.write.mode("overwrite").partitionBy("event_date").parquet(f"{path}/refined")
    quarantine.write.mode("overwrite").parquet(f"{path}/quarantine")
    refined_back = spark.read.schema(refined.schema).parquet(f"{path}/refined")
    return refined_back.select(*REFINED_PARTNER_COLUMNS), spark.read.schema(quarantine.schema).parquet(f"{path}/quarantine")


def refine_partner_events_query(spark: SparkSession, root: str, run_date: str = "2026-03-14") -> DataFrame:
    """Refine one day of partner lines; quarantined lines are written beside the result."""
    from curato.functions.time import run_date_literal
    from curato.plans.common import table
    from curato.session import new_work_dir
    lines = table(spark, root, "event_lines").filter(F.col("batch_date") == run_date_literal(run_date))
    refined, _ = refine_partner_job(spark, lines, new_work_dir(spark, f"partner-{run_date}"))
    return refined


def partner_batch_reconciliation_query(spark: SparkSession, root: str) -> DataFrame:
    """Per partner batch: lines, quarantined lines by reason, usable lines and distinct usable event_ids.

    Laws: lines = quarantined + usable_lines; usable_lines = distinct_event_ids + duplicates_removed.
    One shuffle: lines are combined per (batch, event_id) before the per-batch totals.
    """
    from curato.plans.common import table
    parsed = parse_partner_lines(table(spark, root, "event_lines", spread=True))
    reasons = ("not_json_object", "bad_event_id", "bad_customer_id", "bad_timestamp")
    per_id = parsed.groupBy("batch_date", "event_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("reason").isNull()).alias("_usable"),
        *[F.count_if(F.col("reason") == r).alias(f"_{r}") for r in reasons])
    per_batch = per_id.groupBy("batch_date").agg(
        F.sum("_n").cast("long").alias("lines"),
        *[F.sum(f"_{r}").cast("long").alias(r) for r in reasons],
        F.sum("_usable").cast("long").alias("usable_lines"),
        F.count_if(F.col("_usable") > 0).alias("distinct_event_ids"))
    quarantined = sum((F.col(r) for r in reasons[1:]), F.col(reasons[0]))
    return per_batch.select(
        "batch_date", "lines", quarantined.alias("quarantined"), *reasons, "usable_lines", "distinct_event_ids",
        (F.col("usable_lines") - F.col("distinct_event_ids")).alias("duplicates_removed"))


# DuckDB statement of the partner line rules: a JSON object; event_id a JSON
# integer in the BIGINT range; customer_id a JSON integer or a string of
# digits; event_timestamp a JSON number or a string in the accepted format.
PARTNER_BATCH_RECONCILIATION_SQL = r"""
WITH p AS (
  SELECT batch_date,
         CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT' THEN line END AS obj
  FROM event_lines),
v AS (
  SELECT batch_date, obj,
         CASE WHEN obj IS NULL THEN 'not_json_object'
              WHEN json_type(obj, '$.event_id') IS DISTINCT FROM 'BIGINT'
                   AND NOT (json_type(obj, '$.event_id') = 'UBIGINT'
                            AND TRY_CAST(json_extract_string(obj, '$.event_id') AS BIGINT) IS NOT NULL)
                THEN 'bad_event_id'
              WHEN NOT (json_type(obj, '$.customer_id') IN ('BIGINT', 'UBIGINT')
                        AND TRY_CAST(json_extract_string(obj, '$.customer_id') AS BIGINT) IS NOT NULL)
                   AND NOT (json_type(obj, '$.customer_id') = 'VARCHAR'
                            AND regexp_full_match(json_extract_string(obj, '$.customer_id'), '[0-9]+')
                            AND TRY_CAST(json_extract_string(obj, '$.customer_id') AS BIGINT) IS NOT NULL)
                THEN 'bad_customer_id'
              WHEN json_type(obj, '$.event_timestamp') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN NULL
              WHEN json_type(obj, '$.event_timestamp') = 'VARCHAR'
                   AND regexp_full_match(json_extract_string(obj, '$.event_timestamp'),
                       '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?')
                   AND TRY_CAST(CASE WHEN regexp_matches(json_extract_string(obj, '$.event_timestamp'),
                                                          '(Z|[+-]\d{2}:\d{2})$')
                                     THEN json_extract_string(obj, '$.event_timestamp')
                                     ELSE json_extract_string(obj, '$.event_timestamp') || 'Z' END
                                AS TIMESTAMPTZ) IS NOT NULL THEN NULL
              ELSE 'bad_timestamp' END AS reason
  FROM p)
SELECT batch_date, count(*) AS lines,
       CAST(count_if(reason IS NOT NULL) AS BIGINT) AS quarantined,
       CAST(count_if(COALESCE(reason = 'not_json_object', false)) AS BIGINT) AS not_json_object,
       CAST(count_if(COALESCE(reason = 'bad_event_id', false)) AS BIGINT) AS bad_event_id,
       CAST(count_if(COALESCE(reason = 'bad_customer_id', false)) AS BIGINT) AS bad_customer_id,
       CAST(count_if(COALESCE(reason = 'bad_timestamp', false)) AS BIGINT) AS bad_timestamp,
       CAST(count_if(reason IS NULL) AS BIGINT) AS usable_lines,
       count(DISTINCT CASE WHEN reason IS NULL THEN CAST(json_extract_string(obj, '$.event_id') AS BIGINT) END)
         AS distinct_event_ids,
       CAST(count_if(reason IS NULL) - count(DISTINCT CASE WHEN reason IS NULL
            THEN CAST(json_extract_string(obj, '$.event_id') AS BIGINT) END) AS BIGINT) AS duplicates_removed
FROM v GROUP BY batch_date
"""


def publish_partner_events_query(spark: SparkSession, root: str, run_date: str = "2026-03-14",
                                 as_of: str = "2026-03-29 00:00:00") -> DataFrame:
    """Refine one day of partner lines and publish the usable events into the curated events.

    The refined partner batch goes through the same staging, five checks and
    upsert by event_id as the main channel's batch; on a failed check the
    curated table is returned unchanged.
    """
    from curato.functions.time import run_date_literal, timestamp_literal
    from curato.plans import events as ev
    from curato.plans.common import table
    from curato.session import new_work_dir
    work = new_work_dir(spark, f"partner-publish-{run_date}")
    lines = table(spark, root, "event_lines").filter(F.col("batch_date") == run_date_literal(run_date))
    refined, _ = refine_partner_job(spark, lines, work)
    result = ev.publish_events(spark, refined, table(spark, root, "event_target"), work, timestamp_literal(as_of))
    return result.table
