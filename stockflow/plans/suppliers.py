"""Supplier reliability: deliveries of a supplier's orders, on time or late.

A delivery belongs to a supplier through the order it names.  Both sides are
first reduced to the distinct columns a report needs (order id with supplier,
order id with delivery), so repeated order or delivery lines never multiply
in the join, and the join itself shuffles far fewer rows.  All counts are of
distinct delivery ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions.metrics import safe_ratio
from stockflow.operators.refine_sql import REFINED_CTES_SQL
from stockflow.plans.fill_rate import fill_rate_by

ON_TIME = "ON TIME"

# Days after the order date within which a delivery counts as on time.
LEAD_DAYS_ON_TIME = 3

# Rank accuracy of approximate percentiles (relative rank error 1/accuracy).
PERCENTILE_ACCURACY = 10000


def is_on_time(status) -> F.Column:
    """True for the status ON TIME in any case, untrimmed ('On Time ' is not)."""
    return F.coalesce(F.upper(status) == ON_TIME, F.lit(False))


def order_suppliers(orders: DataFrame, *extra: str) -> DataFrame:
    """Distinct (order_id, supplier_id, extra...) of orders with an order id."""
    return (orders.where(F.col("order_id").isNotNull())
                  .select("order_id", "supplier_id", *extra).distinct())


def status_pairs(orders: DataFrame, deliveries: DataFrame, *extra: str) -> DataFrame:
    """Distinct (supplier_id, delivery_id, delivery_status, extra...) of orders met by a
    delivery that carries a status."""
    dl = (deliveries.where(F.col("order_id").isNotNull() & F.col("delivery_status").isNotNull())
                    .select("order_id", "delivery_id", "delivery_status", *extra).distinct())
    return (order_suppliers(orders).join(dl, "order_id")
            .select("supplier_id", "delivery_id", "delivery_status", *extra))


def supplier_reliability_score(orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Distinct deliveries and distinct on-time deliveries per supplier and status as written.

    Deliveries without a status (including every realigned row) drop out.  As
    the status is a grouping key, the on-time count is 0 or the whole group.
    """
    pairs = status_pairs(orders, deliveries)
    counted = pairs.groupBy("supplier_id", "delivery_status").agg(
        F.count_distinct("delivery_id").alias("delivery_count"))
    return counted.select(
        "supplier_id", "delivery_status", "delivery_count",
        F.when(is_on_time(F.col("delivery_status")), F.col("delivery_count"))
        .otherwise(F.lit(0)).cast("bigint").alias("on_time_delivery_count"))


def _on_time_rate_by(pairs: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    per_delivery = pairs.groupBy(*keys, "delivery_id").agg(
        F.max(is_on_time(F.col("delivery_status"))).alias("on_time"))
    has_id = F.col("delivery_id").isNotNull()
    counted = per_delivery.groupBy(*keys).agg(
        F.count("delivery_id").alias("delivery_count"),
        F.count(F.when(has_id & F.col("on_time"), True)).alias("on_time_delivery_count"))
    return counted.withColumn(
        "on_time_rate", safe_ratio(F.col("on_time_delivery_count"), F.col("delivery_count")))


def supplier_on_time_rate(orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """On-time share of a supplier's deliveries that carry a status."""
    return _on_time_rate_by(status_pairs(orders, deliveries), ("supplier_id",))


def supplier_reliability_by_carrier(orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """On-time share per supplier and carrier, to tell supplier lateness from carrier lateness."""
    return _on_time_rate_by(status_pairs(orders, deliveries, "carrier"),
                            ("supplier_id", "carrier"))


def lead_pairs(orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Distinct (supplier_id, delivery_id, order_date_refined, actual_delivery_date, lead)
    of orders met by a delivery, both dates known; lead is in days and may be negative."""
    od = order_suppliers(orders.where(F.col("order_date_refined").isNotNull()),
                         "order_date_refined")
    dl = (deliveries.where(F.col("order_id").isNotNull()
                           & F.col("actual_delivery_date").isNotNull())
                    .select("order_id", "delivery_id", "actual_delivery_date").distinct())
    joined = od.join(dl, "order_id").select(
        "supplier_id", "delivery_id", "order_date_refined", "actual_delivery_date").distinct()
    return joined.withColumn(
        "lead", F.datediff(F.col("actual_delivery_date"), F.col("order_date_refined")))


def supplier_on_time_by_lead_days(orders: DataFrame, deliveries: DataFrame,
                                  days: int = LEAD_DAYS_ON_TIME) -> DataFrame:
    """Share of a supplier's deliveries arriving 0 to ``days`` days after the order date.

    Orders whose date is ambiguous or unreadable drop out; the status text is ignored.
    """
    pairs = lead_pairs(orders, deliveries)
    per_delivery = pairs.groupBy("supplier_id", "delivery_id").agg(
        F.max(F.col("lead").between(0, days)).alias("on_time"))
    counted = per_delivery.groupBy("supplier_id").agg(
        F.count("delivery_id").alias("delivery_count"),
        F.count(F.when(F.col("on_time"), True)).alias("on_time_count"))
    return counted.withColumn(
        "on_time_rate", safe_ratio(F.col("on_time_count"), F.col("delivery_count")))


def lead_time_percentiles(orders: DataFrame, deliveries: DataFrame,
                          accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of delivery lead days per supplier.

    Each distinct (delivery, order date, delivery date) combination counts once.
    ``percentile_approx`` keeps a bounded sketch per supplier and merges partial
    sketches across tasks, so a large supplier never gathers its rows in one place.
    """
    combos = lead_pairs(orders, deliveries)
    q = F.percentile_approx("lead", [0.5, 0.9], accuracy)
    return (combos.groupBy("supplier_id")
            .agg(F.count("*").alias("pair_count"), q.alias("q"))
            .select("supplier_id", "pair_count",
                    F.col("q")[0].cast("int").alias("p50_lead_days"),
                    F.col("q")[1].cast("int").alias("p90_lead_days")))


def supplier_delay_vs_expected(orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """How often and by how many days a supplier's deliveries miss the expected date."""
    od = order_suppliers(orders.where(F.col("expected_delivery_date_refined").isNotNull()),
                         "expected_delivery_date_refined")
    dl = (deliveries.where(F.col("order_id").isNotNull()
                           & F.col("actual_delivery_date").isNotNull())
                    .select("order_id", "delivery_id", "actual_delivery_date").distinct())
    combos = (od.join(dl, "order_id")
                .select("supplier_id", "delivery_id", "expected_delivery_date_refined",
                        "actual_delivery_date").distinct()
                .withColumn("delay", F.datediff(F.col("actual_delivery_date"),
                                                F.col("expected_delivery_date_refined"))))
    per_delivery = combos.groupBy("supplier_id", "delivery_id").agg(
        F.max(F.col("delay") > 0).alias("late"),
        F.sum("delay").alias("delay_sum"), F.count("*").alias("combos"))
    return per_delivery.groupBy("supplier_id").agg(
        F.count("delivery_id").alias("delivery_count"),
        F.count(F.when(F.col("late"), True)).alias("late_count"),
        (F.sum("delay_sum") / F.sum("combos")).alias("mean_delay_days"))


def carrier_on_time_rate(deliveries: DataFrame) -> DataFrame:
    """On-time share per carrier over every delivery that carries a status.

    Unlike the supplier reports this needs no orders: it ranks carriers on
    their own deliveries, whichever supplier shipped them.
    """
    with_status = deliveries.where(F.col("delivery_status").isNotNull())
    return _on_time_rate_by(with_status.select("carrier", "delivery_id", "delivery_status"),
                            ("carrier",))


def supplier_lead_time_trend(orders: DataFrame, deliveries: DataFrame,
                             days: int = LEAD_DAYS_ON_TIME) -> DataFrame:
    """Per supplier and order month: deliveries, mean lead days and the on-time share.

    Lead is counted over the distinct (delivery, order date, delivery date)
    combinations as in the lead-days report; a delivery is on time when one
    of its combinations arrived 0 to ``days`` days after ordering.
    """
    pairs = lead_pairs(orders, deliveries).withColumn(
        "month", F.trunc("order_date_refined", "month"))
    per_delivery = pairs.groupBy("supplier_id", "month", "delivery_id").agg(
        F.max(F.col("lead").between(0, days)).alias("on_time"),
        F.sum("lead").alias("lead_sum"), F.count("*").alias("combos"))
    counted = per_delivery.groupBy("supplier_id", "month").agg(
        F.count("delivery_id").alias("delivery_count"),
        (F.sum("lead_sum") / F.sum("combos")).alias("mean_lead_days"),
        F.count(F.when(F.col("on_time"), True)).alias("on_time_count"))
    return counted.withColumn(
        "on_time_rate", safe_ratio(F.col("on_time_count"), F.col("delivery_count")))


# Delay buckets (days after the expected delivery date), in order: label, upper bound.
DELAY_BUCKETS = (("early", -1), ("on time", 0), ("1-2 days", 2), ("3-6 days", 6))
LATEST_BUCKET = "7+ days"


def delay_bucket(delay) -> F.Column:
    """The delay bucket of a delay in days (NULL stays NULL)."""
    bucket = F.when(delay.isNotNull(), F.lit(LATEST_BUCKET))
    for label, upper in reversed(DELAY_BUCKETS):
        bucket = F.when(delay <= upper, F.lit(label)).otherwise(bucket)
    return bucket


def delivery_delay_by_carrier(orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """How late each carrier delivers against the order's expected date, in day buckets.

    Combinations are the distinct (carrier, delivery, expected date, delivery
    date) of orders met by a delivery, both dates known.  Per carrier and
    bucket: the combinations and the distinct deliveries among them.
    """
    od = (orders.where(F.col("order_id").isNotNull()
                       & F.col("expected_delivery_date_refined").isNotNull())
          .select("order_id", "expected_delivery_date_refined").distinct())
    dl = (deliveries.where(F.col("order_id").isNotNull()
                           & F.col("actual_delivery_date").isNotNull())
          .select("order_id", "delivery_id", "carrier", "actual_delivery_date").distinct())
    combos = (od.join(dl, "order_id")
              .select("carrier", "delivery_id", "expected_delivery_date_refined",
                      "actual_delivery_date").distinct())
    delay = F.datediff(F.col("actual_delivery_date"), F.col("expected_delivery_date_refined"))
    return (combos.withColumn("delay_bucket", delay_bucket(delay))
            .groupBy("carrier", "delay_bucket")
            .agg(F.count("*").alias("combination_count"),
                 F.count_distinct("delivery_id").alias("delivery_count")))


def supplier_scorecard(orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """One row per supplier: order volume, fill rate, status and lead-time on-time rates."""
    volume = fill_rate_by(orders.where(F.col("supplier_id").isNotNull()), ("supplier_id",))
    named = (deliveries.where(F.col("order_id").isNotNull())
             .select("order_id", "delivery_id", "delivery_status", "actual_delivery_date").distinct())
    status = F.col("delivery_status")
    dated = (order_suppliers(orders, "order_date_refined").join(named, "order_id")
             .groupBy("supplier_id", "delivery_id", "order_date_refined", "actual_delivery_date")
             .agg(F.max(F.when(status.isNotNull(), is_on_time(status))).alias("by_status"))
             .withColumn("lead", F.datediff("actual_delivery_date", "order_date_refined")))
    # by_status and by_lead stay null where a delivery has no status or no known dates.
    per_delivery = dated.groupBy("supplier_id", "delivery_id").agg(
        F.max("by_status").alias("by_status"),
        F.max(F.col("lead").between(0, LEAD_DAYS_ON_TIME)).alias("by_lead"),
        F.sum("lead").alias("lead_sum"), F.count("lead").alias("combos"))
    rates = per_delivery.groupBy("supplier_id").agg(
        safe_ratio(F.count_if("by_status"), F.count("by_status")).alias("status_on_time_rate"),
        safe_ratio(F.count_if("by_lead"), F.count("by_lead")).alias("lead_on_time_rate"),
        safe_ratio(F.sum("lead_sum"), F.sum("combos")).alias("mean_lead_days"))
    return (volume.join(rates, "supplier_id", "left")
            .select("supplier_id", "order_count", "delivered_order_count", "fill_rate",
                    "status_on_time_rate", "lead_on_time_rate", "mean_lead_days"))


_PAIRS_SQL = """
pairs AS (
    SELECT o.supplier_id, d.delivery_id, d.delivery_status, d.carrier
    FROM refined_orders o JOIN refined_deliveries d ON o.order_id = d.order_id
    WHERE d.delivery_status IS NOT NULL)
"""

_LEAD_SQL = """
leads AS (
    SELECT DISTINCT o.supplier_id, d.delivery_id, o.order_date_refined, d.actual_delivery_date,
           datediff('day', o.order_date_refined, d.actual_delivery_date) AS lead
    FROM refined_orders o JOIN refined_deliveries d ON o.order_id = d.order_id
    WHERE o.order_date_refined IS NOT NULL AND d.actual_delivery_date IS NOT NULL)
"""

SUPPLIER_RELIABILITY_SCORE_SQL = f"""
WITH {REFINED_CTES_SQL}, {_PAIRS_SQL}
SELECT supplier_id, delivery_status, count(DISTINCT delivery_id) AS delivery_count,
       count(DISTINCT CASE WHEN upper(delivery_status) = 'ON TIME' THEN delivery_id END)
           AS on_time_delivery_count
FROM pairs GROUP BY 1, 2
"""

SUPPLIER_ON_TIME_RATE_SQL = f"""
WITH {REFINED_CTES_SQL}, {_PAIRS_SQL}
SELECT supplier_id, count(DISTINCT delivery_id) AS delivery_count,
       count(DISTINCT CASE WHEN upper(delivery_status) = 'ON TIME' THEN delivery_id END)
           AS on_time_delivery_count,
       count(DISTINCT CASE WHEN upper(delivery_status) = 'ON TIME' THEN delivery_id END)::DOUBLE
           / nullif(count(DISTINCT delivery_id), 0) AS on_time_rate
FROM pairs GROUP BY 1
"""

SUPPLIER_RELIABILITY_BY_CARRIER_SQL = f"""
WITH {REFINED_CTES_SQL}, {_PAIRS_SQL}
SELECT supplier_id, carrier, count(DISTINCT delivery_id) AS delivery_count,
       count(DISTINCT CASE WHEN upper(delivery_status) = 'ON TIME' THEN delivery_id END)
           AS on_time_delivery_count,
       count(DISTINCT CASE WHEN upper(delivery_status) = 'ON TIME' THEN delivery_id END)::DOUBLE
           / nullif(count(DISTINCT delivery_id), 0) AS on_time_rate
FROM pairs GROUP BY 1, 2
"""

SUPPLIER_ON_TIME_BY_LEAD_DAYS_SQL = f"""
WITH {REFINED_CTES_SQL}, {_LEAD_SQL}
SELECT supplier_id, count(DISTINCT delivery_id) AS delivery_count,
       count(DISTINCT CASE WHEN lead BETWEEN 0 AND 3 THEN delivery_id END) AS on_time_count,
       count(DISTINCT CASE WHEN lead BETWEEN 0 AND 3 THEN delivery_id END)::DOUBLE
           / count(DISTINCT delivery_id) AS on_time_rate
FROM leads GROUP BY 1
"""

SUPPLIER_DELAY_VS_EXPECTED_SQL = f"""
WITH {REFINED_CTES_SQL},
combos AS (
    SELECT DISTINCT o.supplier_id, d.delivery_id, o.expected_delivery_date_refined,
           d.actual_delivery_date,
           datediff('day', o.expected_delivery_date_refined, d.actual_delivery_date) AS delay
    FROM refined_orders o JOIN refined_deliveries d ON o.order_id = d.order_id
    WHERE o.expected_delivery_date_refined IS NOT NULL AND d.actual_delivery_date IS NOT NULL)
SELECT supplier_id, count(DISTINCT delivery_id) AS delivery_count,
       count(DISTINCT CASE WHEN delay > 0 THEN delivery_id END) AS late_count,
       avg(delay::DOUBLE) AS mean_delay_days
FROM combos GROUP BY 1
"""

SUPPLIER_SCORECARD_SQL = f"""
WITH {REFINED_CTES_SQL}, {_PAIRS_SQL}, {_LEAD_SQL},
volume AS (
    SELECT supplier_id, count(DISTINCT order_id) AS order_count,
           count(DISTINCT CASE WHEN upper(status) = 'DELIVERED' THEN order_id END)
               AS delivered_order_count
    FROM refined_orders WHERE supplier_id IS NOT NULL GROUP BY 1),
status_rate AS (
    SELECT supplier_id,
           count(DISTINCT CASE WHEN upper(delivery_status) = 'ON TIME' THEN delivery_id END)
               ::DOUBLE / nullif(count(DISTINCT delivery_id), 0) AS status_on_time_rate
    FROM pairs GROUP BY 1),
lead_rate AS (
    SELECT supplier_id,
           count(DISTINCT CASE WHEN lead BETWEEN 0 AND 3 THEN delivery_id END)::DOUBLE
               / count(DISTINCT delivery_id) AS lead_on_time_rate,
           avg(lead::DOUBLE) AS mean_lead_days
    FROM leads GROUP BY 1)
SELECT v.supplier_id, v.order_count, v.delivered_order_count,
       v.delivered_order_count::DOUBLE / nullif(v.order_count, 0) AS fill_rate,
       s.status_on_time_rate, l.lead_on_time_rate, l.mean_lead_days
FROM volume v
LEFT JOIN status_rate s ON s.supplier_id = v.supplier_id
LEFT JOIN lead_rate l ON l.supplier_id = v.supplier_id
"""

CARRIER_ON_TIME_RATE_SQL = f"""
WITH {REFINED_CTES_SQL}
SELECT carrier, count(DISTINCT delivery_id) AS delivery_count,
       count(DISTINCT CASE WHEN upper(delivery_status) = 'ON TIME' THEN delivery_id END)
           AS on_time_delivery_count,
       count(DISTINCT CASE WHEN upper(delivery_status) = 'ON TIME' THEN delivery_id END)::DOUBLE
           / nullif(count(DISTINCT delivery_id), 0) AS on_time_rate
FROM refined_deliveries WHERE delivery_status IS NOT NULL
GROUP BY 1
"""

SUPPLIER_LEAD_TIME_TREND_SQL = f"""
WITH {REFINED_CTES_SQL}, {_LEAD_SQL}
SELECT supplier_id, CAST(date_trunc('month', order_date_refined) AS DATE) AS month,
       count(DISTINCT delivery_id) AS delivery_count, avg(lead::DOUBLE) AS mean_lead_days,
       count(DISTINCT CASE WHEN lead BETWEEN 0 AND 3 THEN delivery_id END) AS on_time_count,
       count(DISTINCT CASE WHEN lead BETWEEN 0 AND 3 THEN delivery_id END)::DOUBLE
           / count(DISTINCT delivery_id) AS on_time_rate
FROM leads GROUP BY 1, 2
"""

DELIVERY_DELAY_BY_CARRIER_SQL = f"""
WITH {REFINED_CTES_SQL},
combos AS (
    SELECT DISTINCT d.carrier, d.delivery_id, o.expected_delivery_date_refined,
           d.actual_delivery_date,
           datediff('day', o.expected_delivery_date_refined, d.actual_delivery_date) AS delay
    FROM refined_orders o JOIN refined_deliveries d ON o.order_id = d.order_id
    WHERE o.expected_delivery_date_refined IS NOT NULL AND d.actual_delivery_date IS NOT NULL)
SELECT carrier,
       CASE WHEN delay < 0 THEN 'early' WHEN delay = 0 THEN 'on time'
            WHEN delay <= 2 THEN '1-2 days' WHEN delay <= 6 THEN '3-6 days'
            ELSE '7+ days' END AS delay_bucket,
       count(*) AS combination_count, count(DISTINCT delivery_id) AS delivery_count
FROM combos GROUP BY 1, 2
"""
