"""Named queries over the raw and curated customer tables.

Each ``*_query`` function takes a session and the folder holding the tables
and returns a DataFrame; ``*_SQL`` constants state the same result in DuckDB
SQL where it is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curato.functions.text import strip_spaces
from curato.functions.time import run_date_literal
from curato.operators import quality
from curato.operators.clean import clean_customers
from curato.operators.joins import bounded_broadcast
from curato.operators.quarantine import write_split
from curato.plans import customers as cu
from curato.plans.common import DEFAULT_END, DEFAULT_RUN_DATE, DEFAULT_START, date_range, table
from curato.session import new_work_dir
from curato.sources import sinks

FEED_COLUMNS = ("customer_id", "name", "email", "country", "updated_at", "ingestion_date", "seq")


def customer_feed(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "customer_feed")


def customer_target(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "customer_target")


def current_customers(spark: SparkSession, root: str) -> DataFrame:
    """Newest cleaned version of every customer over all batches (seq settles ties)."""
    return cu.latest_customers(customer_feed(spark, root), tiebreak=True)


# Cleaned customer records in DuckDB: only U+0020 spaces are stripped.
CLEAN_CUSTOMERS_CTE = """
clean AS (
  SELECT * FROM (
    SELECT trim(customer_id, ' ') AS customer_id, trim(name, ' ') AS name,
           lower(trim(email, ' ')) AS email, upper(trim(country, ' ')) AS country,
           updated_at, ingestion_date, seq
    FROM customer_feed) c
  WHERE customer_id IS NOT NULL AND customer_id <> '')"""

# Newest cleaned version per key, seq settling ties.
CURRENT_CUSTOMERS_CTE = CLEAN_CUSTOMERS_CTE + """,
current AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id
                                 ORDER BY updated_at DESC NULLS LAST, seq DESC) AS rn FROM clean) r
  WHERE rn = 1)"""


def clean_customer_records_query(spark: SparkSession, root: str) -> DataFrame:
    """Raw customer records cleaned; rows without a usable key dropped; no deduplication."""
    return clean_customers(customer_feed(spark, root)).select(*FEED_COLUMNS)


CLEAN_CUSTOMER_RECORDS_SQL = f"""
WITH {CLEAN_CUSTOMERS_CTE}
SELECT customer_id, name, email, country, updated_at AT TIME ZONE 'UTC' AS updated_at, ingestion_date, seq
FROM clean
"""


def latest_customer_version_query(spark: SparkSession, root: str) -> DataFrame:
    """Newest cleaned version per customer by updated_at (NULL lowest); any one among ties."""
    return cu.latest_customers(customer_feed(spark, root), tiebreak=False).select(*FEED_COLUMNS)


def latest_customer_version_tiebreak_query(spark: SparkSession, root: str) -> DataFrame:
    """Newest cleaned version per customer; ties on updated_at go to the greater seq."""
    return current_customers(spark, root).select(*FEED_COLUMNS)


LATEST_CUSTOMER_VERSION_TIEBREAK_SQL = f"""
WITH {CURRENT_CUSTOMERS_CTE}
SELECT customer_id, name, email, country, updated_at AT TIME ZONE 'UTC' AS updated_at, ingestion_date, seq
FROM current
"""


def customers_per_country_query(spark: SparkSession, root: str) -> DataFrame:
    """Current customers per cleaned country value (NULL and '' are groups of their own)."""
    return current_customers(spark, root).groupBy("country").agg(F.count(F.lit(1)).alias("customers"))


CUSTOMERS_PER_COUNTRY_SQL = f"""
WITH {CURRENT_CUSTOMERS_CTE}
SELECT country, count(*) AS customers FROM current GROUP BY country
"""


def check_customer_country_integrity_query(spark: SparkSession, root: str) -> DataFrame:
    """Country values of current customers that are not known country codes, with customer counts."""
    codes = table(spark, root, "country_codes")
    out = quality.values_outside(current_customers(spark, root), "country", codes, "country_code")
    return out.withColumnRenamed("rows", "customers")


CHECK_CUSTOMER_COUNTRY_INTEGRITY_SQL = f"""
WITH {CURRENT_CUSTOMERS_CTE}
SELECT country, count(*) AS customers FROM current
WHERE country IS NOT NULL AND country NOT IN (SELECT country_code FROM country_codes)
GROUP BY country
"""


def customer_quality_metrics_query(spark: SparkSession, root: str) -> DataFrame:
    """Per ingestion date: rows, missing-value percentages, repeated keys, newest update time."""
    df = customer_feed(spark, root).withColumn("_k", strip_spaces("customer_id"))
    missing = F.col("_k").isNull() | (F.col("_k") == "")
    per_key = df.groupBy("ingestion_date", "_k").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("email").isNull()).alias("_ne"),
        F.count_if(F.col("updated_at").isNull()).alias("_nu"),
        F.max("updated_at").alias("_newest"))
    per_batch = per_key.groupBy("ingestion_date").agg(
        F.sum("_n").cast("long").alias("rows"),
        F.sum(F.when(missing, F.col("_n")).otherwise(0)).alias("_nk"),
        F.sum("_ne").alias("_ne"), F.sum("_nu").alias("_nu"),
        F.count_if(~missing & (F.col("_n") > 1)).alias("repeated_keys"),
        F.max("_newest").alias("newest_updated_at"))

    def pct(c: str):
        return (F.lit(100.0) * F.col(c) / F.col("rows")).cast("double")

    return per_batch.select("ingestion_date", "rows", pct("_nk").alias("missing_key_pct"),
                            pct("_ne").alias("null_email_pct"), pct("_nu").alias("null_updated_at_pct"),
                            "repeated_keys", "newest_updated_at")


CUSTOMER_QUALITY_METRICS_SQL = """
WITH r AS (SELECT *, trim(customer_id, ' ') AS k FROM customer_feed),
     b AS (SELECT ingestion_date, count(*) AS rows,
                  100.0::DOUBLE * count_if(k IS NULL OR k = '') / count(*) AS missing_key_pct,
                  100.0::DOUBLE * count_if(email IS NULL) / count(*) AS null_email_pct,
                  100.0::DOUBLE * count_if(updated_at IS NULL) / count(*) AS null_updated_at_pct,
                  max(updated_at) AT TIME ZONE 'UTC' AS newest_updated_at
           FROM r GROUP BY ingestion_date),
     d AS (SELECT ingestion_date, count(*) AS repeated FROM (
             SELECT ingestion_date, k FROM r WHERE k IS NOT NULL AND k <> ''
             GROUP BY ingestion_date, k HAVING count(*) > 1) x GROUP BY ingestion_date)
SELECT b.ingestion_date, b.rows, b.missing_key_pct, b.null_email_pct, b.null_updated_at_pct,
       COALESCE(d.repeated, 0) AS repeated_keys, b.newest_updated_at
FROM b LEFT JOIN d USING (ingestion_date)
"""


def customer_rules(codes_col: str = "_code"):
    """Row rules of raw customer records, judged after stripping spaces; true when broken.

    ``codes_col`` is the matching country code of the row (NULL when none).
    """
    key, email, country = strip_spaces("customer_id"), strip_spaces("email"), strip_spaces("country")
    return {
        "missing_key": key.isNull() | (key == ""),
        "bad_email": email.isNotNull() & (email != "") & ~email.contains("@"),
        "bad_country": country.isNotNull() & (country != "") & F.col(codes_col).isNull(),
    }


def quarantine_customers_query(spark: SparkSession, root: str) -> DataFrame:
    """Raw customer records breaking a rule, with rule names; valid records are written beside them."""
    codes, _ = bounded_broadcast(table(spark, root, "country_codes").select(F.col("country_code").alias("_code")),
                                 10_000)
    feed = customer_feed(spark, root)
    with_code = feed.join(codes, F.upper(strip_spaces("country")) == F.col("_code"), "left")
    work = new_work_dir(spark, "customer-quarantine")
    _, quarantine = write_split(with_code, customer_rules(), f"{work}/split", drop=("_code",))
    return quarantine.select(*FEED_COLUMNS, "failed_rules")


QUARANTINE_CUSTOMERS_SQL = """
WITH r AS (SELECT *, trim(customer_id, ' ') AS k, trim(email, ' ') AS e, trim(country, ' ') AS co
           FROM customer_feed),
     t AS (SELECT customer_id, name, email, country, updated_at AT TIME ZONE 'UTC' AS updated_at,
                  ingestion_date, seq,
                  list_filter([
                    CASE WHEN co IS NOT NULL AND co <> ''
                              AND upper(co) NOT IN (SELECT country_code FROM country_codes) THEN 'bad_country' END,
                    CASE WHEN e IS NOT NULL AND e <> '' AND NOT contains(e, '@') THEN 'bad_email' END,
                    CASE WHEN k IS NULL OR k = '' THEN 'missing_key' END], lambda x: x IS NOT NULL) AS failed_rules
           FROM r)
SELECT * FROM t WHERE len(failed_rules) > 0
"""


# ---------------------------------------------------------------- pipeline queries

def refine_customers_query(spark: SparkSession, root: str, run_date: str = DEFAULT_RUN_DATE,
                           now=None) -> DataFrame:
    """The full customer job for one ingestion date; the written refined table."""
    from curato.plans.common import now_column
    work = new_work_dir(spark, f"refined-customers-{run_date}")
    batch = customer_feed(spark, root).filter(F.col("ingestion_date") == run_date_literal(run_date))
    refined, _ = cu.refine_customers_job(spark, batch, run_date, f"{work}/refined", now_column(now))
    return refined


def refine_customers_basic_query(spark: SparkSession, root: str, now=None) -> DataFrame:
    """The basic customer job over every raw record; the written refined table."""
    from curato.plans.common import now_column
    work = new_work_dir(spark, "refined-customers-basic")
    return cu.refine_customers_basic_job(spark, customer_feed(spark, root), f"{work}/refined", now_column(now))


def _staging_through(spark: SparkSession, root: str, run_date: str, work: str) -> DataFrame:
    """A staging table holding the refined output of every ingestion date up to ``run_date``."""
    through = F.col("ingestion_date") <= run_date_literal(run_date)
    return cu.load_staging_dates(spark, customer_feed(spark, root), through, f"{work}/staging", F.current_timestamp())


def customer_quality_gate_query(spark: SparkSession, root: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """The three pre-merge checks (and gate row) on one ingestion date of the staging table."""
    work = new_work_dir(spark, f"customer-gate-{run_date}")
    staging = _staging_through(spark, root, run_date, work)
    batch = staging.filter(F.col("ingestion_date") == run_date_literal(run_date))
    return quality.customer_gate_report(batch)


CUSTOMER_QUALITY_GATE_SQL = f"""
WITH {CLEAN_CUSTOMERS_CTE},
     n AS (SELECT count(DISTINCT customer_id) AS rows FROM clean WHERE ingestion_date = DATE '2026-03-14')
SELECT 'row_count' AS "check", rows AS observed, rows > 0 AS passed FROM n
UNION ALL SELECT 'null_customer_id', 0, true
UNION ALL SELECT 'duplicate_customer_id', 0, true
UNION ALL SELECT 'gate', CASE WHEN rows > 0 THEN 0 ELSE 1 END, rows > 0 FROM n
"""


def publish_customers_query(spark: SparkSession, root: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Gate one ingestion date of staging and upsert it into the curated customers."""
    work = new_work_dir(spark, f"publish-customers-{run_date}")
    staging = _staging_through(spark, root, run_date, work)
    return cu.publish_customers(spark, staging, run_date, customer_target(spark, root), work).table


def _merge_sql(source_cte: str, take_source: str) -> str:
    return f"""
WITH {source_cte}
SELECT COALESCE(s.customer_id, t.customer_id) AS customer_id,
       CASE WHEN t.customer_id IS NULL THEN s.name WHEN s.customer_id IS NOT NULL AND ({take_source})
            THEN s.name ELSE t.name END AS name,
       CASE WHEN t.customer_id IS NULL THEN s.email WHEN s.customer_id IS NOT NULL AND ({take_source})
            THEN s.email ELSE t.email END AS email,
       t.country AS country,
       (CASE WHEN t.customer_id IS NULL THEN s.updated_at WHEN s.customer_id IS NOT NULL AND ({take_source})
             THEN s.updated_at ELSE t.updated_at END) AT TIME ZONE 'UTC' AS updated_at
FROM src s FULL OUTER JOIN customer_target t ON s.customer_id = t.customer_id
"""


# The refined batch of 2026-03-14 as a source: newest cleaned version per key of that date.
_BATCH_SOURCE_CTE = CLEAN_CUSTOMERS_CTE + """,
src AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id
                                 ORDER BY updated_at DESC NULLS LAST, seq DESC) AS rn
    FROM clean WHERE ingestion_date = DATE '2026-03-14') r
  WHERE rn = 1)"""

PUBLISH_CUSTOMERS_SQL = _merge_sql(_BATCH_SOURCE_CTE, "true")

RUN_CUSTOMERS_DAILY_SQL = PUBLISH_CUSTOMERS_SQL

MERGE_CUSTOMERS_IF_NEWER_SQL = _merge_sql(
    _BATCH_SOURCE_CTE,
    "s.updated_at > t.updated_at OR (t.updated_at IS NULL AND s.updated_at IS NOT NULL)")

# Every date of the range refined; per key the row of its latest date wins.
_BACKFILL_SOURCE_CTE = CLEAN_CUSTOMERS_CTE + """,
per_date AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY ingestion_date, customer_id
                                 ORDER BY updated_at DESC NULLS LAST, seq DESC) AS rn
    FROM clean WHERE ingestion_date BETWEEN DATE '2026-03-01' AND DATE '2026-03-28') r
  WHERE rn = 1),
src AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY ingestion_date DESC) AS rn
    FROM per_date) r
  WHERE rn = 1)"""

BACKFILL_CUSTOMERS_SQL = _merge_sql(_BACKFILL_SOURCE_CTE, "true")


def merge_customers_if_newer_query(spark: SparkSession, root: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Upsert one refined batch, updating a matched customer only when the source version is newer."""
    work = new_work_dir(spark, f"merge-customers-newer-{run_date}")
    batch = customer_feed(spark, root).filter(F.col("ingestion_date") == run_date_literal(run_date))
    refined, _ = cu.refine_customers_job(spark, batch, run_date, f"{work}/refined", F.current_timestamp())
    source = refined.select(*cu.CURATED_CUSTOMER_COLUMNS)
    return cu.merge_customers(spark, source, customer_target(spark, root), f"{work}/curated",
                              cu.CUSTOMER_MERGE_IF_NEWER)


def publish_customers_basic_query(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the basic job's output into the curated customers, updating only name and email."""
    work = new_work_dir(spark, "publish-customers-basic")
    refined = cu.refine_customers_basic_job(spark, customer_feed(spark, root), f"{work}/refined",
                                            F.current_timestamp())
    source = refined.select(*cu.CURATED_CUSTOMER_COLUMNS)
    return cu.merge_customers(spark, source, customer_target(spark, root), f"{work}/curated",
                              cu.CUSTOMER_MERGE_BASIC)


def run_customers_daily_query(spark: SparkSession, root: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """The daily customer job for one date; the curated table afterwards (unchanged on failure)."""
    work = new_work_dir(spark, f"customers-daily-{run_date}")
    batch = customer_feed(spark, root).filter(F.col("ingestion_date") == run_date_literal(run_date))
    target = customer_target(spark, root)
    try:
        result = cu.run_customers_daily(spark, batch, run_date, f"{work}/staging", target, work,
                                        F.current_timestamp(), raise_on_failure=True)
    except (cu.GuardError, quality.QualityGateError):
        return target
    return result.table


def backfill_customers_query(spark: SparkSession, root: str, start: str = DEFAULT_START,
                             end: str = DEFAULT_END) -> DataFrame:
    """Reprocess ingestion dates ``start``..``end`` in one job; the curated table afterwards."""
    work = new_work_dir(spark, "backfill-customers")
    result = cu.backfill_customers(spark, customer_feed(spark, root), customer_target(spark, root), work,
                                   date_range(start, end), F.current_timestamp())
    return result.table


# ---------------------------------------------------------------- curated layouts

CURATED_BY_DAY_SCHEMA = ("customer_id string, name string, email string, country string, "
                         "updated_at timestamp, updated_date date")


def curated_customers_by_day_query(spark: SparkSession, root: str) -> DataFrame:
    """The curated customers stored by UTC day of updated_at, read back."""
    work = new_work_dir(spark, "customers-by-day")
    path = sinks.write_by_day(customer_target(spark, root), "updated_at", f"{work}/customers", "updated_date")
    return spark.read.schema(CURATED_BY_DAY_SCHEMA).parquet(path)


CURATED_CUSTOMERS_BY_DAY_SQL = """
SELECT customer_id, name, email, country, updated_at AT TIME ZONE 'UTC' AS updated_at,
       CAST(updated_at AT TIME ZONE 'UTC' AS DATE) AS updated_date
FROM customer_target
"""

CURATED_CUSTOMERS_CLUSTERED_SQL = CURATED_CUSTOMERS_BY_DAY_SQL


def curated_customers_clustered_query(spark: SparkSession, root: str) -> DataFrame:
    """The curated customers by day, every file ordered by customer_id then country; read back."""
    work = new_work_dir(spark, "customers-clustered")
    path = sinks.write_clustered(customer_target(spark, root), "updated_at", ("customer_id", "country"),
                                 f"{work}/customers", "updated_date")
    return spark.read.schema(CURATED_BY_DAY_SCHEMA).parquet(path)


def customer_merge_change_summary_query(spark: SparkSession, root: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Rows a customer publish of ``run_date`` would insert, update and leave untouched."""
    from curato.operators.merge import merge_change_counts
    batch = customer_feed(spark, root).filter(F.col("ingestion_date") == run_date_literal(run_date))
    source = clean_customers(batch).select("customer_id")
    return merge_change_counts(customer_target(spark, root), source, "customer_id")


CUSTOMER_MERGE_CHANGE_SUMMARY_SQL = f"""
WITH {CLEAN_CUSTOMERS_CTE},
     s AS (SELECT DISTINCT customer_id FROM clean WHERE ingestion_date = DATE '2026-03-14'),
     j AS (SELECT s.customer_id AS s_id, t.customer_id AS t_id
           FROM s FULL OUTER JOIN customer_target t ON s.customer_id = t.customer_id)
SELECT CAST(count_if(t_id IS NULL) AS BIGINT) AS inserted,
       CAST(count_if(s_id IS NOT NULL AND t_id IS NOT NULL) AS BIGINT) AS updated,
       CAST(count_if(s_id IS NULL) AS BIGINT) AS untouched,
       count(*) AS result_rows
FROM j
"""


def replayed_customer_versions_query(spark: SparkSession, root: str) -> DataFrame:
    """Per ingestion date: cleaned rows, and rows older than a version of the same key from an earlier date.

    Such replays would overwrite newer data under the unconditional upsert;
    the newer-only merge keeps them out. Versions are first reduced to one
    row per (key, date), so a key with many versions stays small.
    """
    from pyspark.sql import Window
    clean = clean_customers(customer_feed(spark, root))
    per_key_date = clean.groupBy("customer_id", "ingestion_date").agg(F.max("updated_at").alias("_newest"))
    earlier = Window.partitionBy("customer_id").orderBy("ingestion_date").rowsBetween(Window.unboundedPreceding, -1)
    seen = per_key_date.withColumn("_seen_before", F.max("_newest").over(earlier)).drop("_newest")
    joined = clean.join(seen, ["customer_id", "ingestion_date"])
    return joined.groupBy("ingestion_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("updated_at") < F.col("_seen_before")).alias("replayed_rows"),
        F.count_distinct(F.when(F.col("updated_at") < F.col("_seen_before"), F.col("customer_id")))
         .alias("replayed_keys"))


REPLAYED_CUSTOMER_VERSIONS_SQL = f"""
WITH {CLEAN_CUSTOMERS_CTE},
     k AS (SELECT customer_id, ingestion_date, max(updated_at) AS newest FROM clean GROUP BY ALL),
     s AS (SELECT customer_id, ingestion_date,
                  max(newest) OVER (PARTITION BY customer_id ORDER BY ingestion_date
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen_before FROM k)
SELECT c.ingestion_date, count(*) AS rows,
       CAST(count_if(COALESCE(c.updated_at < s.seen_before, false)) AS BIGINT) AS replayed_rows,
       count(DISTINCT CASE WHEN c.updated_at < s.seen_before THEN c.customer_id END) AS replayed_keys
FROM clean c JOIN s USING (customer_id, ingestion_date)
GROUP BY c.ingestion_date
"""
