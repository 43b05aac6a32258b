"""One run from the landing root to raw tables, refined tables and report views.

Steps:

1. Register the five landing feeds as all-text raw tables (namespace ``raw``).
2. Refine each feed and write it to a new folder under ``<warehouse>/refined/<feed>/``;
   a table is recorded in the commit log only after its write succeeded.
3. Once all five are written, point the refined tables (namespace ``refined``) at them.
4. Publish the three report views (namespace ``reporting``) over them.

Rerunning with the same ``run_id`` skips every refined table already
committed, so a run that failed half-way resumes where it stopped, and a
finished run repeated changes nothing.  A strict cast failing on bad feed
text stops the run before anything half-written is published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.operators import refine as R
from stockflow.plans.fill_rate import store_fill_rate
from stockflow.plans.inventory import store_sku_metrics
from stockflow.plans.publish import committed, ensure_namespace, fresh_folder
from stockflow.plans.publish import record_commit
from stockflow.plans.publish import register_table
from stockflow.plans.reporting import publish_report
from stockflow.plans.suppliers import supplier_reliability_score
from stockflow.schemas import FEEDS
from stockflow.sources.landing import land_raw_feeds

REFINERS = {
    "deliveries": R.refine_deliveries,
    "inventory": R.refine_inventory,
    "orders": R.refine_orders,
    "products": R.refine_products,
    "stores": R.refine_stores,
}


def refresh_all_layers(spark: SparkSession, landing_root: str, warehouse: str,
                       run_id: str) -> DataFrame:
    """Run the whole pipeline; returns (layer, name, row_count) of every table and view."""
    warehouse = warehouse.rstrip("/")
    raw = land_raw_feeds(spark, landing_root, "raw", f"{warehouse}/raw.db")
    log = f"{warehouse}/_log"
    done = committed(spark, log)
    ensure_namespace(spark, "refined", f"{warehouse}/refined.db")
    paths: dict[str, str] = {}
    for feed in FEEDS:
        path = done.get((f"refined.{feed}", run_id))
        if path is None:
            path = fresh_folder(f"{warehouse}/refined/{feed}", f"run-{run_id}")
            REFINERS[feed](raw[feed].drop("landing_date")).write.mode("errorifexists").parquet(path)
            record_commit(spark, log, f"refined.{feed}", run_id, path)
        paths[feed] = path
    # No table moves to this run before all of them are written.
    for feed, path in paths.items():
        register_table(spark, f"refined.{feed}", path)
    refined = {feed: spark.read.parquet(path) for feed, path in paths.items()}
    views = {
        "store_fill_rate": store_fill_rate(refined["orders"]),
        "supplier_reliability_score": supplier_reliability_score(refined["orders"],
                                                                 refined["deliveries"]),
        "store_sku_metrics": store_sku_metrics(refined["orders"], refined["products"],
                                               refined["inventory"]),
    }
    for name in views:
        publish_report(spark, name)
    counts = [df.agg(F.count("*").alias("row_count"))
              .select(F.lit(layer).alias("layer"), F.lit(name).alias("name"), "row_count")
              for layer, frames in (("raw", raw), ("refined", refined), ("report", views))
              for name, df in frames.items()]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
