"""Refined tables and report views under fixed names that later sessions can read.

Refined tables live in the namespace ``refined``, report views in ``reporting``.
A table is replaced by writing a new folder and then pointing its name there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.plans.publish import ensure_namespace, register_table, write_tables
from stockflow.plans.writes import partitioned_write
from stockflow.session import new_work_dir

REFINED, REPORTING = "refined", "reporting"

#: The report views over the refined tables.  Orders, products and snapshots are
#: summed per key before they meet; ``fan`` is how often a row counts in the report.
REPORT_VIEWS = {
    "store_fill_rate": f"""
        SELECT store_id, status, count(DISTINCT order_id) AS order_count,
               count(DISTINCT CASE WHEN upper(status) = 'DELIVERED' THEN order_id END)
                   AS delivered_order_count
        FROM {REFINED}.orders GROUP BY store_id, status""",
    "supplier_reliability_score": f"""
        SELECT o.supplier_id, d.delivery_status, count(DISTINCT d.delivery_id) AS delivery_count,
               count(DISTINCT CASE WHEN upper(d.delivery_status) = 'ON TIME' THEN d.delivery_id END)
                   AS on_time_delivery_count
        FROM (SELECT DISTINCT order_id, supplier_id FROM {REFINED}.orders) o
        JOIN (SELECT DISTINCT order_id, delivery_id, delivery_status
              FROM {REFINED}.deliveries WHERE delivery_status IS NOT NULL) d
          ON o.order_id = d.order_id
        GROUP BY o.supplier_id, d.delivery_status""",
    "store_sku_metrics": f"""
        WITH demand AS (
            SELECT store_id, sku_id, count(*) AS n, 
                   avg(CASE WHEN quantity_ordered < 0 THEN 0 ELSE quantity_ordered END) AS demand
            FROM {REFINED}.orders GROUP BY store_id, sku_id),
        shelf AS (
            SELECT sku_id, shelf_life_days, count(*) AS n
            FROM {REFINED}.products WHERE shelf_life_days IS NOT NULL
            GROUP BY sku_id, shelf_life_days),
        stock AS (
            SELECT store_id, sku_id, sum(quantity_on_hand) AS stock, sum(reorder_level) AS level
            FROM {REFINED}.inventory WHERE quantity_on_hand IS NOT NULL
            GROUP BY store_id, sku_id),
        pairs AS (
            SELECT store_id, sku_id, shelf_life_days, demand, demand.n * shelf.n AS fan,
                   stock, level, try_divide(stock * (demand.n * shelf.n), demand) AS days
            FROM demand JOIN stock USING (store_id, sku_id) JOIN shelf USING (sku_id))
        SELECT store_id, sku_id, shelf_life_days, days AS days_of_inventory,
               CASE WHEN stock * fan > level * fan THEN 'NO' ELSE 'YES' END AS reorder_flag,
               shelf_life_days - days AS remaining_shelf_life,
               CASE WHEN days < shelf_life_days THEN 'LOW RISK'
                    WHEN days >= shelf_life_days THEN 'HIGH RISK'
                    ELSE 'HIGH RISK (NO DEMAND)' END AS spoilage_risk
        FROM pairs""",
}


def replace_table(df: DataFrame, name: str, namespace: str = REFINED) -> DataFrame:
    """Write ``df`` and let ``namespace.name`` show it; returns the folder just written.

    Readers of the returned frame are not affected when a later run replaces the table.
    """
    return replace_tables({name: df}, namespace)[name]


def replace_tables(frames: dict[str, DataFrame], namespace: str = REFINED) -> dict[str, DataFrame]:
    """Replace several tables together: no name moves before every table is written."""
    if not frames:
        return {}
    spark = next(iter(frames.values())).sparkSession
    folders = {name: f"{new_work_dir(spark, name)}/{name}" for name in frames}
    written = write_tables({folders[name]: df for name, df in frames.items()})
    ensure_namespace(spark, namespace)
    for name, folder in folders.items():
        register_table(spark, f"{namespace}.{name}", folder)
    return {name: written[folder] for name, folder in folders.items()}


def replace_partitioned_table(df: DataFrame, name: str, date_col: str,
                              namespace: str = REFINED) -> DataFrame:
    """Like ``replace_table``, with a folder per ``date_col``, clustered by store and SKU.

    Spark balances the tasks by size, so a busy day becomes several files.
    The name is a view of the folder: its partitions need no entry in the catalog.
    """
    spark = df.sparkSession
    folder = f"{new_work_dir(spark, name)}/{name}"
    partitioned_write(df.hint("rebalance", date_col), folder, date_col)
    written = spark.read.schema(df.schema).parquet(folder).select(*df.columns)
    ensure_namespace(spark, namespace)
    columns = ", ".join(f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
                        for f in df.schema)
    if written.isEmpty():
        nulls = ", ".join(f"NULL AS {c}" for c in df.columns)
        source = f"(SELECT {nulls}) WHERE false"
    else:
        source = f"parquet.`{folder}`"
    spark.sql(f"CREATE OR REPLACE VIEW {namespace}.{name} AS SELECT {columns} FROM {source}")
    return written


def publish_report(spark: SparkSession, name: str) -> None:
    """Create or replace the view ``reporting.name`` over the refined tables."""
    ensure_namespace(spark, REPORTING)
    spark.sql(f"CREATE OR REPLACE VIEW {REPORTING}.{name} AS {REPORT_VIEWS[name]}")


def published_objects(spark: SparkSession, tables: list[str]) -> DataFrame:
    """layer, object_name, object_type and row_count of the named tables and all report views."""
    found = [(REFINED, name, "TABLE") for name in tables]
    found += [(REPORTING, name, "VIEW") for name in REPORT_VIEWS]
    counts = [spark.table(f"{layer}.{name}").agg(F.count("*").alias("row_count")).select(
        F.lit(layer).alias("layer"), F.lit(name).alias("object_name"),
        F.lit(kind).alias("object_type"), "row_count") for layer, name, kind in found]
    out = counts[0]
    for count in counts[1:]:
        out = out.unionByName(count)
    return out
