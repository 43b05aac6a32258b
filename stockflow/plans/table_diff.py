"""What a new run changed in a table: records added, removed or altered."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.operators.refine_sql import REFINED_CTES_SQL
from stockflow.schemas import REFINED_COLUMNS

#: The column that names a record in each refined table.
RECORD_KEYS = {"deliveries": "delivery_id", "inventory": "inventory_id", "orders": "order_id",
               "products": "sku_id", "stores": "store_id"}


def diff_rows(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """record_key, change, removed_rows and added_rows of each key whose rows differ.

    Equal rows of both runs meet in one aggregation and cancel out, repeats one by
    one, so the runs are never joined and a record with many rows is no burden.  Null
    equals null, also as a key.
    """
    both = (before.withColumns({"__old": F.lit(1), "__new": F.lit(0)})
            .unionByName(after.withColumns({"__old": F.lit(0), "__new": F.lit(1)})))
    rows = both.groupBy(*before.columns).agg(F.sum("__old").alias("__old"), F.sum("__new").alias("__new"))
    gone = F.greatest(F.col("__old") - F.col("__new"), F.lit(0))
    come = F.greatest(F.col("__new") - F.col("__old"), F.lit(0))
    records = rows.groupBy(F.col(key).alias("record_key")).agg(
        F.sum("__old").alias("old"), F.sum("__new").alias("new"),
        F.sum(gone).alias("removed_rows"), F.sum(come).alias("added_rows"))
    change = F.when(F.col("old") == 0, "ADDED").when(F.col("new") == 0, "REMOVED").otherwise("CHANGED")
    return (records.where("removed_rows > 0 OR added_rows > 0")
            .select("record_key", change.alias("change"), "removed_rows", "added_rows"))


def diff_tables(before: Mapping[str, DataFrame], after: Mapping[str, DataFrame]) -> DataFrame:
    """``diff_rows`` of several refined tables, with table_name."""
    return reduce(DataFrame.unionByName, [
        diff_rows(before[name], after[name], key).select(F.lit(name).alias("table_name"), "*")
        for name, key in RECORD_KEYS.items()])


def table_diff_sql(cutoff: str) -> str:
    """The difference between refined rows landed before ``cutoff`` and all refined rows."""
    old = "".join(f"raw_{name} AS (FROM main.raw_{name} WHERE landed_at < TIMESTAMP '{cutoff}'), "
                  for name in RECORD_KEYS)
    parts = []
    for name, key in RECORD_KEYS.items():
        columns = ", ".join(c for c, _ in REFINED_COLUMNS[name])
        parts.append(f"""
SELECT '{name}' AS table_name, {key} AS record_key,
       CASE WHEN sum(o) = 0 THEN 'ADDED' WHEN sum(n) = 0 THEN 'REMOVED' ELSE 'CHANGED' END AS change,
       CAST(sum(greatest(o - n, 0)) AS BIGINT) AS removed_rows,
       CAST(sum(greatest(n - o, 0)) AS BIGINT) AS added_rows
FROM (SELECT {columns}, count(*) FILTER (WHERE run = 'old') AS o, count(*) FILTER (WHERE run = 'new') AS n
      FROM (SELECT {columns}, 'old' AS run FROM (WITH {old} {REFINED_CTES_SQL} FROM refined_{name})
            UNION ALL SELECT {columns}, 'new' FROM refined_{name}) GROUP BY {columns})
GROUP BY {key} HAVING sum(abs(o - n)) > 0""")
    return f"WITH {REFINED_CTES_SQL}" + "\nUNION ALL".join(parts)
