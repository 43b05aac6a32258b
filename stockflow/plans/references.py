"""Rows whose store, SKU, order or delivery id is unknown to the table it refers to."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.operators.refine_sql import REFINED_CTES_SQL

#: Referring table, its column, and the table whose column of that name it refers to.
REFERENCES = (
    ("deliveries", "order_id", "orders"),
    ("inventory", "sku_id", "products"),
    ("inventory", "store_id", "stores"),
    ("orders", "sku_id", "products"),
    ("orders", "store_id", "stores"),
    ("receipts", "delivery_id", "deliveries"),
)


def orphan_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Whole rows with an unknown id, once per failed reference, with table_name and column_name.

    Columns that a row's own table lacks are null.
    """
    found = []
    for table, column, parent in REFERENCES:
        ids = tables[parent].select(column).where(F.col(column).isNotNull()).distinct()
        found.append(tables[table].where(F.col(column).isNotNull()).join(ids, column, "left_anti")
                     .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                             *tables[table].columns))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), found)


def reference_integrity(tables: Mapping[str, DataFrame], orphans: DataFrame) -> DataFrame:
    """Rows, null ids, orphan rows and distinct orphan ids per reference, from stored ``orphans``."""
    rows = reduce(DataFrame.unionByName, [
        tables[table].agg(F.count("*").alias("row_count"), F.count(column).alias("known"))
        .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                F.lit(parent).alias("parent_table"), "row_count",
                (F.col("row_count") - F.col("known")).alias("null_count"))
        for table, column, parent in REFERENCES])
    value = F.coalesce(*[F.when(F.col("column_name") == c, F.col(c))
                         for c in sorted({column for _, column, _ in REFERENCES})])
    keys = ["table_name", "column_name"]
    counts = (orphans.groupBy(*keys, value.alias("id")).agg(F.count("*").alias("n"))
              .groupBy(*keys).agg(F.sum("n").alias("orphan_row_count"),
                                  F.count("*").alias("orphan_id_count")))
    return rows.join(counts, keys, "left").fillna(0, ["orphan_row_count", "orphan_id_count"])


REFERENCE_INTEGRITY_SQL = f"WITH {REFINED_CTES_SQL}, refined_receipts AS (FROM raw_receipts)\n" + (
    "UNION ALL\n".join(f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, '{parent}' AS parent_table,
       count(*) AS row_count, count(*) - count({column}) AS null_count,
       count({column}) FILTER (WHERE {column} NOT IN (
           SELECT {column} FROM refined_{parent} WHERE {column} IS NOT NULL)) AS orphan_row_count,
       count(DISTINCT {column}) FILTER (WHERE {column} NOT IN (
           SELECT {column} FROM refined_{parent} WHERE {column} IS NOT NULL)) AS orphan_id_count
FROM refined_{table}
""" for table, column, parent in REFERENCES))
