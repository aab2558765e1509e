"""Named queries joining the skewed raw events to current customers and reference tables.

Customer 1 alone carries a large share of the events, so every join here
either broadcasts a side whose size was checked, spreads the hot keys
(salting), or shrinks the event side per key before joining.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curato.functions.text import customer_key_from_number
from curato.functions.time import parse_event_time, utc_date
from curato.operators.joins import DEFAULT_BROADCAST_MAX_ROWS, bounded_broadcast, join_salted
from curato.plans.common import table
from curato.plans.event_queries import EVENT_TIME_SQL
from curato.plans.customer_queries import CURRENT_CUSTOMERS_CTE, current_customers

EVENT_JOIN_COLUMNS = ("event_id", "customer_id", "event_type", "batch_date", "country")


def customer_countries(spark: SparkSession, root: str) -> DataFrame:
    """Current customers' cleaned key and country."""
    return current_customers(spark, root).select(F.col("customer_id").alias("_ckey"), "country")


def events_with_key(spark: SparkSession, root: str) -> DataFrame:
    """Raw events with the customer-table key ('C' plus the decimal customer_id)."""
    return (table(spark, root, "event_feed").filter(F.col("customer_id").isNotNull())
            .withColumn("_ekey", customer_key_from_number("customer_id")))


def customer_events(spark: SparkSession, root: str) -> DataFrame:
    """The joined columns of events that carry a customer number; negative numbers stand for no customer."""
    columns = [c for c in EVENT_JOIN_COLUMNS if c != "country"]
    return events_with_key(spark, root).filter(F.col("customer_id") >= 0).select(*columns, "_ekey")


def events_join_customers_query(spark: SparkSession, root: str,
                                max_broadcast_rows: int = DEFAULT_BROADCAST_MAX_ROWS) -> DataFrame:
    """Every raw event of a known customer with that customer's country.

    The customer side is broadcast when its row count is within the bound;
    otherwise a shuffle join, where adaptive execution splits the hot
    customer's partition.
    """
    customers, _ = bounded_broadcast(customer_countries(spark, root), max_broadcast_rows, derived=True)
    joined = customer_events(spark, root).join(customers, F.col("_ekey") == F.col("_ckey"), "inner")
    return joined.select(*EVENT_JOIN_COLUMNS)


EVENTS_JOIN_CUSTOMERS_SQL = f"""
WITH {CURRENT_CUSTOMERS_CTE}
SELECT e.event_id, e.customer_id, e.event_type, e.batch_date, c.country
FROM event_feed e JOIN current c ON 'C' || CAST(e.customer_id AS VARCHAR) = c.customer_id
WHERE e.customer_id >= 0
"""

EVENTS_JOIN_CUSTOMERS_SALTED_SQL = EVENTS_JOIN_CUSTOMERS_SQL


def events_join_customers_salted_query(spark: SparkSession, root: str, n: int = 32) -> DataFrame:
    """The same join as a shuffle join in which each hot customer's events are spread over ``n`` tasks."""
    joined = join_salted(customer_events(spark, root), customer_countries(spark, root),
                         F.col("_ekey"), F.col("_ckey"), n)
    return joined.select(*EVENT_JOIN_COLUMNS)


def events_per_country_day_query(spark: SparkSession, root: str,
                                 max_broadcast_rows: int = DEFAULT_BROADCAST_MAX_ROWS) -> DataFrame:
    """Distinct events per customer country and UTC event date.

    With a broadcast customer side the events stream through the join
    unshuffled and the distinct count deduplicates map-side. Otherwise the
    events are first reduced to distinct (customer, date, event_id), folding
    resends and copies before the join's shuffle.
    """
    # Rows without a parsable time are dropped after the aggregation (their group counts 0),
    # not by a filter that the optimizer would push into the scan, parsing every time twice.
    ev = (events_with_key(spark, root).filter(F.col("event_id").isNotNull())
          .withColumn("event_date", utc_date(parse_event_time("event_timestamp")))
          .select("_ekey", "event_date", "event_id"))
    customers, broadcast = bounded_broadcast(customer_countries(spark, root), max_broadcast_rows, derived=True)
    if not broadcast:
        ev = ev.distinct()
    joined = ev.join(customers, F.col("_ekey") == F.col("_ckey"), "inner")
    dated_id = F.when(F.col("event_date").isNotNull(), F.col("event_id"))
    counted = joined.groupBy("country", "event_date").agg(F.count_distinct(dated_id).alias("events"))
    return counted.filter(F.col("events") > 0)


EVENTS_PER_COUNTRY_DAY_SQL = f"""
WITH {CURRENT_CUSTOMERS_CTE},
     e AS (SELECT event_id, customer_id,
                  CAST(({EVENT_TIME_SQL}) AS DATE) AS event_date FROM event_feed
           WHERE event_id IS NOT NULL AND customer_id IS NOT NULL)
SELECT c.country, e.event_date, count(DISTINCT e.event_id) AS events
FROM e JOIN current c ON 'C' || CAST(e.customer_id AS VARCHAR) = c.customer_id
WHERE e.event_date IS NOT NULL
GROUP BY c.country, e.event_date
"""


def customer_event_counts_preaggregated_query(spark: SparkSession, root: str,
                                              max_broadcast_rows: int = DEFAULT_BROADCAST_MAX_ROWS) -> DataFrame:
    """Events and distinct events per customer, counted before joining to the customers' country.

    The count runs per customer key first (combined map-side), so the hot
    customer reaches the join as one row.
    """
    from curato.operators.joins import join_preaggregated
    events = (table(spark, root, "event_feed").filter(F.col("customer_id").isNotNull())
              .withColumn("_ekey", customer_key_from_number("customer_id")))
    customers, _ = bounded_broadcast(customer_countries(spark, root), max_broadcast_rows, derived=True)
    aggs = [F.first("customer_id").alias("customer_id"),  # one customer_id per key
            F.count(F.lit(1)).alias("events"), F.count_distinct("event_id").alias("distinct_events")]
    joined = join_preaggregated(events, customers, "_ekey", aggs, dim_key="_ckey")
    return joined.select("customer_id", "events", "distinct_events", "country")


CUSTOMER_EVENT_COUNTS_PREAGGREGATED_SQL = f"""
WITH {CURRENT_CUSTOMERS_CTE},
     e AS (SELECT customer_id, count(*) AS events, count(DISTINCT event_id) AS distinct_events
           FROM event_feed WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT e.customer_id, e.events, e.distinct_events, c.country
FROM e JOIN current c ON 'C' || CAST(e.customer_id AS VARCHAR) = c.customer_id
"""


def events_with_type_broadcast_query(spark: SparkSession, root: str) -> DataFrame:
    """Raw events with their type's category and is_active; the small type table is broadcast.

    The type table is broadcast only after its row count is checked; the
    event side is streamed through the hash join without a shuffle.
    """
    types, _ = bounded_broadcast(table(spark, root, "event_types").select("event_type", "category", "is_active"),
                                 10_000)
    joined = table(spark, root, "event_feed").join(types, "event_type", "inner")
    return joined.select("event_id", "customer_id", "event_type", "batch_date", "category", "is_active")


EVENTS_WITH_TYPE_BROADCAST_SQL = """
SELECT e.event_id, e.customer_id, e.event_type, e.batch_date, t.category, t.is_active
FROM event_feed e JOIN event_types t ON e.event_type = t.event_type
"""


def check_event_customer_integrity_query(spark: SparkSession, root: str) -> DataFrame:
    """Customer numbers in raw events without a customer record, with their event rows.

    Parent keys are the cleaned customer_id values of every raw customer
    record; an event's customer n matches the key 'C' followed by n exactly.
    """
    from curato.operators.clean import clean_customers
    from curato.operators.quality import orphan_keys
    parents = clean_customers(table(spark, root, "customer_feed")).select("customer_id")
    return orphan_keys(table(spark, root, "event_feed"), customer_key_from_number("customer_id"),
                       parents, "customer_id", "customer_id")


CHECK_EVENT_CUSTOMER_INTEGRITY_SQL = """
WITH clean AS (SELECT DISTINCT trim(customer_id, ' ') AS k FROM customer_feed
               WHERE trim(customer_id, ' ') IS NOT NULL AND trim(customer_id, ' ') <> '')
SELECT customer_id, count(*) AS rows FROM event_feed
WHERE customer_id IS NOT NULL AND 'C' || CAST(customer_id AS VARCHAR) NOT IN (SELECT k FROM clean)
GROUP BY customer_id
"""
