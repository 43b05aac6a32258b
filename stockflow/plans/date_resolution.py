"""Settling dates that read both month first and day first, by the order's other dates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.functions.dates import date_candidates, resolve_mixed_date
from stockflow.functions.lineage import landing_date_from_path
from stockflow.operators.latest import latest_by_max
from stockflow.operators.refine_sql import LANDING_DATE_SQL, REFINED_CTES_SQL, mixed_date_parts
from stockflow.plans.orders import ORDER_VERSION_ORDER

#: Days within which an order is expected, landed and delivered after its order date.
SPAN = 62


def resolve_ambiguous_dates(raw_orders: DataFrame, deliveries: DataFrame, span: int = SPAN) -> DataFrame:
    """Orders with an ambiguous date, each date settled where only one reading is possible.

    A pair of readings is possible when the expected date, the day the order first landed
    and all its deliveries lie 0 to ``span`` days after the order date; missing dates set no
    condition.  A date is settled when all possible pairs agree on it.  outcome is RESOLVED,
    OPEN (a date stays null) or IMPOSSIBLE (no pair is possible).
    """
    landed = raw_orders.where("order_id IS NOT NULL").withColumn(
        "landing_date", landing_date_from_path(F.col("landing_path")))
    current = latest_by_max(landed, ["order_id"], ORDER_VERSION_ORDER,
                            extra_aggs=[F.min("landing_date").alias("first_landed")])
    current = current.select("order_id", "supplier_id", "first_landed",
                             *_readings("order_date"), *_readings("expected_delivery_date"))
    unclear = current.where("order_date_unclear OR expected_delivery_date_unclear")
    arrived = (deliveries.where("actual_delivery_date IS NOT NULL").groupBy("order_id")
               .agg(F.min("actual_delivery_date").alias("first_delivery"),
                    F.max("actual_delivery_date").alias("last_delivery")))

    def possible(pair: Column) -> Column:
        facts = (pair["expected"], F.col("first_landed"), F.col("first_delivery"), F.col("last_delivery"))
        late = [F.coalesce(F.datediff(fact, pair["ordered"]).between(0, span), F.lit(True)) for fact in facts]
        return late[0] & late[1] & late[2] & late[3]

    pairs = F.flatten(F.transform("order_date_read", lambda ordered: F.transform(
        "expected_delivery_date_read", lambda expected: F.struct(
            ordered.alias("ordered"), expected.alias("expected")))))
    found = unclear.join(arrived, "order_id", "left").withColumn("pairs", F.filter(pairs, possible))
    found = found.select(
        "order_id", "supplier_id", F.size("pairs").alias("n_pairs"),
        "order_date_raw", _settled("order_date", "ordered"), "order_date_unclear",
        "expected_delivery_date_raw", _settled("expected_delivery_date", "expected"),
        "expected_delivery_date_unclear")
    still_open = F.lit(False)
    for name in ("order_date", "expected_delivery_date"):
        still_open |= F.col(f"{name}_unclear") & F.col(name).isNull()
    return found.select(
        "order_id", "supplier_id", "order_date_raw", "order_date", "expected_delivery_date_raw",
        "expected_delivery_date", F.when(F.col("n_pairs") == 0, "IMPOSSIBLE").when(still_open, "OPEN")
        .otherwise("RESOLVED").alias("outcome"))


def _readings(name: str) -> list[Column]:
    """The text, its one or two readings (a null if there is none) and whether there are two."""
    parsed = date_candidates(F.col(name))
    unclear = parsed["mdy"].isNotNull() & parsed["dmy"].isNotNull()
    return [F.col(name).alias(f"{name}_raw"), unclear.alias(f"{name}_unclear"),
            F.when(unclear, F.array(parsed["mdy"], parsed["dmy"]))
            .otherwise(F.array(resolve_mixed_date(*parsed.values()))).alias(f"{name}_read")]


def _settled(name: str, field: str) -> Column:
    """The only reading, or the one that all possible pairs share."""
    shared = F.array_distinct(F.col("pairs")[field])
    return (F.when(~F.col(f"{name}_unclear"), F.get(f"{name}_read", F.lit(0)))
            .when(F.size(shared) == 1, F.get(shared, F.lit(0))).alias(name))


def _readings_sql(text: str) -> str:
    parts = mixed_date_parts(text)
    month, day = f"({parts['mdy']})", f"({parts['dmy']})"
    single = f"coalesce({parts['iso']}, {month}, {day}, {parts['mon']})"
    return (f"CASE WHEN {month} IS NOT NULL AND {day} IS NOT NULL THEN [{month}, {day}] "
            f"ELSE [{single}] END")


AMBIGUOUS_DATE_RESOLUTION_SQL = f"""
WITH {REFINED_CTES_SQL},
landed AS (SELECT *, {LANDING_DATE_SQL} AS landing_date FROM raw_orders WHERE order_id IS NOT NULL),
latest AS (
    SELECT order_id, supplier_id, order_date AS order_text, expected_delivery_date AS expected_text
    FROM landed
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY {", ".join(f"{c} DESC NULLS LAST" for c in ORDER_VERSION_ORDER)}) = 1),
readings AS (
    SELECT *, {_readings_sql("order_text")} AS orders, {_readings_sql("expected_text")} AS expecteds
    FROM latest),
facts AS (
    SELECT order_id, min(fact) AS low, max(fact) AS high
    FROM (SELECT order_id, min(landing_date) AS fact FROM landed GROUP BY order_id
          UNION ALL SELECT order_id, actual_delivery_date FROM refined_deliveries) GROUP BY order_id),
pairs AS (
    SELECT order_id, o, e
    FROM (SELECT order_id, unnest(orders) AS o, expecteds FROM readings), unnest(expecteds) AS x(e)),
possible AS (
    SELECT order_id, count(DISTINCT o) AS os, any_value(o) AS o, count(DISTINCT e) AS es, any_value(e) AS e
    FROM pairs LEFT JOIN facts USING (order_id)
    WHERE o IS NULL OR (coalesce(e - o BETWEEN 0 AND {SPAN}, true)
                        AND coalesce(low >= o AND high - o <= {SPAN}, true))
    GROUP BY order_id),
settled AS (
    SELECT r.*, p.order_id IS NULL AS impossible,
           CASE WHEN len(orders) = 1 THEN orders[1] WHEN os = 1 THEN o END AS order_date,
           CASE WHEN len(expecteds) = 1 THEN expecteds[1] WHEN es = 1 THEN e END AS expected_date
    FROM readings r LEFT JOIN possible p USING (order_id)
    WHERE len(orders) = 2 OR len(expecteds) = 2)
SELECT order_id, supplier_id, order_text AS order_date_raw, order_date,
       expected_text AS expected_delivery_date_raw, expected_date AS expected_delivery_date,
       CASE WHEN impossible THEN 'IMPOSSIBLE'
            WHEN len(orders) = 2 AND order_date IS NULL OR len(expecteds) = 2 AND expected_date IS NULL
            THEN 'OPEN' ELSE 'RESOLVED' END AS outcome
FROM settled
"""
