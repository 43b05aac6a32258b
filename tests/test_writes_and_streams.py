"""Table writers and streaming jobs: replacement, reruns, restarts and late files.

All rows and files here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from stockflow import jobs
from stockflow.plans import writes
from stockflow.plans.pipeline import refresh_all_layers
from stockflow.plans.publish import committed_paths
from stockflow.schemas import RAW_COLUMNS
from stockflow.streaming import ingest, reports

D = dt.date


def _landing_file(root, feed, day, name, rows, landed=None):
    folder = os.path.join(root, feed, f"{day:%Y/%m/%d}")
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(",".join(RAW_COLUMNS[feed]) + "\n")
        for r in rows:
            fh.write(",".join("" if v is None else v for v in r) + "\n")
    if landed is not None:
        t = dt.datetime.combine(landed, dt.time(3)).timestamp()
        os.utime(path, (t, t))
    return path


def _order(i, status="Pending", qty="5"):
    return (f"ORD-{i}", "ST-1", "SKU-1", "SUP-1", qty, "2.50", "2025-03-01", "2025-03-04", status)


def test_incremental_ingest_loads_each_file_once(spark):
    root, work = tempfile.mkdtemp(), tempfile.mkdtemp()
    target, checkpoint = f"{work}/orders", f"{work}/chk"
    _landing_file(root, "orders", D(2025, 3, 2), "a.csv", [_order(1), _order(1)])
    ingest.incremental_ingest(spark, root, "orders", target, checkpoint)
    # a restart with nothing new changes nothing
    ingest.incremental_ingest(spark, root, "orders", target, checkpoint)
    # a file for an earlier day lands weeks late, with an old modification time
    _landing_file(root, "orders", D(2025, 2, 1), "late.csv", [_order(2)], landed=D(2025, 2, 1))
    _landing_file(root, "orders", D(2025, 3, 3), "b.csv", [_order(3), _order(4)])
    ingest.incremental_ingest(spark, root, "orders", target, checkpoint)
    rows = ingest.read_ingested(spark, target)
    got = sorted((r.order_id, r.landing_date) for r in rows.collect())
    assert got == [("ORD-1", D(2025, 3, 2)), ("ORD-1", D(2025, 3, 2)), ("ORD-2", D(2025, 2, 1)),
                   ("ORD-3", D(2025, 3, 3)), ("ORD-4", D(2025, 3, 3))]


def test_streaming_latest_inventory_keeps_newer_snapshot(spark):
    root, work = tempfile.mkdtemp(), tempfile.mkdtemp()
    table, checkpoint = f"{work}/current", f"{work}/chk"
    new = ("INV-2", "ST-1", "SKU-1", "2025-05-10", "7", "3", "2025-05-10 09:00:00")
    old = ("INV-1", "ST-1", "SKU-1", "2025-05-01", "99", "3", "2025-05-01 09:00:00")
    _landing_file(root, "inventory", D(2025, 5, 10), "a.csv", [new])
    reports.stream_latest_inventory(spark, root, table, checkpoint)
    _landing_file(root, "inventory", D(2025, 5, 1), "late.csv", [old, old])
    reports.stream_latest_inventory(spark, root, table, checkpoint)
    (r,) = reports.current_inventory(spark, table).collect()
    assert (r.inventory_id, r.quantity_on_hand, r.snapshot_count) == ("INV-2", 7, 3)


def test_streaming_daily_counts_do_not_double_count_on_restart(spark):
    root, work = tempfile.mkdtemp(), tempfile.mkdtemp()
    parts, checkpoint = f"{work}/parts", f"{work}/chk"
    _landing_file(root, "orders", D(2025, 3, 2), "a.csv", [_order(1), _order(1), _order(2)])
    reports.stream_daily_order_counts(spark, root, parts, checkpoint)
    reports.stream_daily_order_counts(spark, root, parts, checkpoint)
    _landing_file(root, "orders", D(2025, 3, 2), "late.csv", [_order(1, "Delivered")])
    reports.stream_daily_order_counts(spark, root, parts, checkpoint)
    (r,) = reports.daily_order_counts(spark, parts).collect()
    assert (r.landing_date, r.row_count, r.order_count) == (D(2025, 3, 2), 4, 2)


def test_partitioned_write_replaces_only_written_days(spark):
    path = f"{tempfile.mkdtemp()}/orders"
    rows = spark.createDataFrame(
        [("a", "ST-1", "SKU-2", D(2025, 1, 1)), ("b", "ST-1", "SKU-1", D(2025, 1, 1)),
         ("c", "ST-2", "SKU-1", D(2025, 1, 2))],
        "order_id string, store_id string, sku_id string, landing_date date")
    writes.partitioned_write(rows, path)
    writes.partitioned_write(rows.where(F.col("order_id") == "c")
                             .withColumn("order_id", F.lit("c2")), path)
    got = sorted((r.order_id, r.landing_date) for r in spark.read.parquet(path).collect())
    assert got == [("a", D(2025, 1, 1)), ("b", D(2025, 1, 1)), ("c2", D(2025, 1, 2))]
    files = os.listdir(os.path.join(path, "landing_date=2025-01-01"))
    assert any(f.endswith(".parquet") for f in files)


def test_reprocess_is_repeatable(spark, tables_dir):
    root = tempfile.mkdtemp()
    raw = spark.read.parquet(f"{tables_dir}/raw_orders.parquet")
    whole = writes.refined_orders_by_landing_day(raw)
    writes.reprocess_days(raw, root, D(2025, 3, 1), D(2025, 3, 9))
    writes.reprocess_days(raw, root, D(2025, 3, 1), D(2025, 3, 7))
    for last in (7, 9):
        got = writes.read_days(spark, root, D(2025, 3, 1), D(2025, 3, last))
        want = whole.where(F.col("landing_date").between(D(2025, 3, 1), D(2025, 3, last)))
        assert got.exceptAll(want).count() == 0 == want.exceptAll(got).count()


def test_a_reprocessed_day_without_rows_is_empty(spark, tables_dir):
    root = tempfile.mkdtemp()
    raw = spark.read.parquet(f"{tables_dir}/raw_orders.parquet")
    writes.reprocess_days(raw, root, D(2025, 3, 1), D(2025, 3, 3))
    gone = raw.where(~F.col("landing_path").contains("/2025/03/02/"))
    writes.reprocess_days(gone, root, D(2025, 3, 2), D(2025, 3, 2))
    left = {r[0] for r in writes.read_days(spark, root, D(2025, 3, 1), D(2025, 3, 3))
            .select("landing_date").distinct().collect()}
    assert left == {D(2025, 3, 1), D(2025, 3, 3)}


def test_reprocessing_updates_the_written_table(spark, tables_dir):
    feed = tempfile.mkdtemp()
    raw = spark.read.parquet(f"{tables_dir}/raw_orders.parquet")
    undated = raw.limit(1).withColumn("landing_path", F.lit("orders/undated.csv"))
    raw = raw.unionByName(undated).localCheckpoint()
    raw.write.parquet(f"{feed}/raw_orders.parquet")
    assert jobs.partitioned_refined_write(spark, feed).count() == raw.count()
    # The feed loses every order of one store, on all days.
    left = raw.where(F.col("store_id") != raw.agg(F.max("store_id")).first()[0])
    left.write.mode("overwrite").parquet(f"{feed}/raw_orders.parquet")
    days = F.coalesce(F.col("landing_date").between(D(2025, 3, 1), D(2025, 3, 7)), F.lit(False))
    want = (writes.refined_orders_by_landing_day(left).where(days)
            .unionByName(writes.refined_orders_by_landing_day(raw).where(~days)))
    for _ in range(2):
        part = jobs.multi_day_reprocess(spark, feed)
        assert part.exceptAll(want.where(days)).count() == 0 < part.count()
        table = writes.read_days(spark, jobs._orders_by_day(spark, feed))
        assert table.exceptAll(want).count() == 0 == want.exceptAll(table).count()


def test_store_upsert_equals_refine_and_remerge_is_noop(spark, tables_dir):
    from stockflow.operators.refine import refine_stores
    raw = spark.read.parquet(f"{tables_dir}/raw_stores.parquet")
    root = tempfile.mkdtemp()
    merged = writes.store_dimension_upsert(spark, raw, root)
    expected = refine_stores(raw)
    assert sorted(map(tuple, merged.collect()), key=str) == \
        sorted(map(tuple, expected.collect()), key=str)
    late = raw.limit(1).withColumn("landing_path", F.concat("landing_path", F.lit(".late.csv"))) \
        .withColumn("opened_date", F.lit("2031-01-01"))
    (row,) = late.collect()
    files = [r[0] for r in raw.select("landing_path").distinct().collect()]
    assert writes.merge_store_files(spark, raw, files, root) is False
    again = writes.store_dimension_upsert(spark, raw.unionByName(late), root)
    assert again.where(F.col("store_id") == row.store_id).first().opened_date == D(2031, 1, 1)
    assert writes.merge_store_files(spark, late, [row.landing_path], root) is False


def test_pipeline_rerun_gives_same_tables(spark):
    root = tempfile.mkdtemp()
    _landing_file(root, "orders", D(2025, 3, 2), "o.csv", [_order(1, "Delivered"), _order(2)])
    _landing_file(root, "deliveries", D(2025, 3, 3), "d.csv",
                  [("DEL-1", "ORD-1", "2025-03-03", "Own Fleet", "On Time"),
                   (None, "DEL-2", "ORD-2", "2025-03-04", "Own Fleet")])
    _landing_file(root, "inventory", D(2025, 3, 2), "i.csv",
                  [("INV-1", "ST-1", "SKU-1", "2025-03-02", "wala", "4", "2025-03-02 08:00:00")])
    _landing_file(root, "products", D(2025, 1, 1), "p.csv",
                  [("SKU-1", "Soap 100g", "Home", "₱12.00", "30", "unit")])
    _landing_file(root, "stores", D(2025, 1, 1), "s.csv",
                  [("ST-1", "Main", "City", "North", "Market", "2020-01-01", "SUP-1")])
    warehouse = tempfile.mkdtemp()
    first = sorted(map(tuple, refresh_all_layers(spark, root, warehouse, "r1").collect()))
    again = sorted(map(tuple, refresh_all_layers(spark, root, warehouse, "r1").collect()))
    assert first == again
    counts = {(layer, name): n for layer, name, n in first}
    assert counts[("refined", "deliveries")] == 2
    assert counts[("report", "store_sku_metrics")] == 1
    assert spark.table("reporting.store_fill_rate").where("status = 'Delivered'").first() \
        .delivered_order_count == 1


def test_streaming_supplier_counts_ignore_repeated_and_late_lines(spark, monkeypatch):
    monkeypatch.setattr(reports, "MERGE_EVERY", 2)
    root, work = tempfile.mkdtemp(), tempfile.mkdtemp()
    schema = "order_id string, supplier_id string"
    orders = spark.createDataFrame([("ORD-1", "SUP-1"), ("ORD-2", "SUP-1"), ("ORD-1", "SUP-1")], schema)
    parts, checkpoint = f"{work}/parts", f"{work}/chk"
    on_time = ("DEL-1", "ORD-1", "2025-03-03", "Own Fleet", "On Time")

    def counts(known):
        reports.stream_supplier_delivery_counts(spark, root, parts, checkpoint)
        return sorted(map(tuple, reports.supplier_delivery_counts(spark, parts, known).collect()))

    assert counts(orders) == []
    _landing_file(root, "deliveries", D(2025, 3, 3), "a.csv", [on_time])
    assert counts(orders) == [("SUP-1", "On Time", 1, 1)]
    _landing_file(root, "deliveries", D(2025, 3, 1), "late.csv",
                  [on_time, ("DEL-2", "ORD-2", "2025-03-02", "Own Fleet", "Late"),
                   (None, "DEL-3", "ORD-2", "2025-03-02", "Own Fleet")], landed=D(2025, 3, 1))
    both = [("SUP-1", "Late", 1, 0), ("SUP-1", "On Time", 1, 1)]
    assert counts(orders) == both
    assert counts(orders) == both
    # A delivery that lands before its order counts once the order is known.
    _landing_file(root, "deliveries", D(2025, 3, 4), "b.csv",
                  [("DEL-4", "ORD-9", "2025-03-04", "Own Fleet", "On Time")])
    assert counts(orders) == both
    more = orders.unionByName(spark.createDataFrame([("ORD-9", "SUP-2")], schema))
    assert counts(more) == [*both, ("SUP-2", "On Time", 1, 1)]
    # The first two batches were merged into one folder.
    assert len(committed_paths(spark, f"{parts}/_log", "batch", "deliveries")) == 2


def test_quarantine_routes_each_row_once(spark):
    root, work = tempfile.mkdtemp(), tempfile.mkdtemp()
    refined, quarantine, checkpoint = f"{work}/refined", f"{work}/quarantine", f"{work}/chk"
    rows = [("INV-1", "ST-1", "SKU-1", "2025-04-01", "wala", "3", "2025-04-01 08:00:00"),
            ("INV-2", "ST-1", "SKU-1", None, "4", "3", "2025-04-01 08:00:00"),
            ("INV-3", "ST-1", "SKU-1", "2025-04-01", "N/A", "3", None),
            ("INV-4", "ST-1", "SKU-1", "2025-04-01", "5", "3", None)]
    _landing_file(root, "inventory", D(2025, 4, 1), "a.csv", rows)
    for _ in range(2):
        reports.stream_quality_quarantine(spark, root, refined, quarantine, checkpoint)
    got = sorted((r.inventory_id, r.reason, r.raw_quantity, r.landing_path)
                 for r in reports.read_quarantine(spark, quarantine).collect())
    assert got == [("INV-2", "missing snapshot_date", "4", "inventory/2025/04/01/a.csv"),
                   ("INV-3", "unknown quantity", "N/A", "inventory/2025/04/01/a.csv"),
                   ("INV-4", "missing last_updated", "5", "inventory/2025/04/01/a.csv")]
    clean = reports.read_routed_inventory(spark, quarantine).collect()
    assert [(r.inventory_id, r.quantity_on_hand) for r in clean] == [("INV-1", 0)]


def test_ingest_keeps_running_with_a_processing_time_trigger(spark):
    root, work = tempfile.mkdtemp(), tempfile.mkdtemp()
    target, checkpoint = f"{work}/orders", f"{work}/chk"
    _landing_file(root, "orders", D(2025, 3, 2), "a.csv", [_order(1)])
    query = ingest.incremental_ingest(spark, root, "orders", target, checkpoint,
                                      trigger={"processingTime": "1 second"})
    try:
        query.processAllAvailable()
        _landing_file(root, "orders", D(2025, 3, 3), "b.csv", [_order(2)])
        query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(r.order_id for r in ingest.read_ingested(spark, target).collect()) == \
        ["ORD-1", "ORD-2"]


def test_registering_never_replaces_a_managed_table(spark):
    import pytest

    from stockflow.plans.publish import register_table
    spark.sql("CREATE NAMESPACE IF NOT EXISTS guarded")
    spark.createDataFrame([(1,)], "x int").write.mode("overwrite").saveAsTable("guarded.kept")
    with pytest.raises(ValueError):
        register_table(spark, "guarded.kept", tempfile.mkdtemp())
    assert spark.table("guarded.kept").count() == 1
    path = f"{tempfile.mkdtemp()}/t"
    spark.createDataFrame([(2,)], "x int").write.parquet(path)
    register_table(spark, "guarded.external", path)
    register_table(spark, "guarded.external", path)
    assert spark.table("guarded.external").first().x == 2


def test_write_once_skips_committed_work_and_ignores_abandoned_folders(spark):
    from stockflow.plans.publish import committed_paths, write_once
    root = tempfile.mkdtemp()
    log = f"{root}/_log"
    # an attempt that wrote its folder but failed before committing
    spark.createDataFrame([(9,)], "x int").write.parquet(f"{root}/abandoned")
    first = write_once(spark, log, "batch", "000001",
                       [(spark.createDataFrame([(1,)], "x int"), root, "rows")])
    again = write_once(spark, log, "batch", "000001",
                       [(spark.createDataFrame([(2,)], "x int"), root, "rows")])
    assert first == again
    paths = committed_paths(spark, log, "batch", "rows")
    assert paths == [first["rows"]]
    assert [r.x for r in spark.read.parquet(*paths).collect()] == [1]


def test_pipeline_resumes_after_a_failure(spark):
    import pytest
    from pyspark.errors import PySparkException

    from stockflow.plans.publish import committed
    root, warehouse = tempfile.mkdtemp(), tempfile.mkdtemp()
    _landing_file(root, "deliveries", D(2025, 3, 3), "d.csv",
                  [("DEL-1", "ORD-1", "2025-03-03", "Own Fleet", "On Time")])
    _landing_file(root, "inventory", D(2025, 3, 2), "i.csv",
                  [("INV-1", "ST-1", "SKU-1", "2025-03-02", "7", "4", "2025-03-02 08:00:00")])
    bad = _landing_file(root, "orders", D(2025, 3, 2), "o.csv", [_order(1, qty="seven")])
    _landing_file(root, "products", D(2025, 1, 1), "p.csv",
                  [("SKU-1", "Soap 100g", "Home", "12.00", "30", "unit")])
    _landing_file(root, "stores", D(2025, 1, 1), "s.csv",
                  [("ST-1", "Main", "City", "North", "Market", "2020-01-01", "SUP-1")])
    with pytest.raises(PySparkException, match="quantity_ordered"):
        refresh_all_layers(spark, root, warehouse, "r1")
    before = committed(spark, f"{warehouse}/_log")
    assert set(before) == {("refined.deliveries", "r1"), ("refined.inventory", "r1")}
    with open(bad, "w", encoding="utf-8") as fh:
        fh.write(",".join(RAW_COLUMNS["orders"]) + "\n" + ",".join(_order(1)) + "\n")
    refresh_all_layers(spark, root, warehouse, "r1").collect()
    after = committed(spark, f"{warehouse}/_log")
    assert len(after) == 5
    assert all(after[key] == path for key, path in before.items())


def test_a_file_with_a_reset_time_still_loads(spark):
    root, raw, state = (tempfile.mkdtemp() for _ in range(3))
    _landing_file(root, "orders", D(2025, 3, 2), "a.csv", [_order(1)])
    ingest.incremental_ingest(spark, root, "orders", f"{raw}/orders", f"{state}/orders")
    _landing_file(root, "orders", D(2025, 3, 2), "b.csv", [_order(2)])
    os.utime(os.path.join(root, "orders/2025/03/02/b.csv"), (0, 0))
    ingest.incremental_ingest(spark, root, "orders", f"{raw}/orders", f"{state}/orders")
    got = spark.read.parquet(f"{raw}/orders").select("order_id").collect()
    assert sorted(r.order_id for r in got) == ["ORD-1", "ORD-2"]


def test_an_empty_landing_root_is_an_error(spark):
    warehouse = tempfile.mkdtemp()
    with pytest.raises(FileNotFoundError):
        refresh_all_layers(spark, tempfile.mkdtemp(), warehouse, "r1")
    assert not os.path.exists(f"{warehouse}/_log")


def test_published_names_show_the_last_run_and_outlive_the_session(spark, tables_dir):
    from stockflow import jobs
    first = sorted(map(tuple, jobs.publish_reporting_layer(spark, tables_dir).collect()))
    again = sorted(map(tuple, jobs.publish_reporting_layer(spark, tables_dir).collect()))
    assert first == again and len(first) == 8
    later = spark.newSession()
    for name in ("store_fill_rate", "supplier_reliability_score", "store_sku_metrics"):
        want = getattr(jobs, name)(spark, tables_dir).select(
            *[F.round(c, 6).alias(c) if t == "double" else F.col(c)
              for c, t in getattr(jobs, name)(spark, tables_dir).dtypes])
        got = later.table(f"reporting.{name}")
        got = got.select(*[F.round(c, 6).alias(c) if t == "double" else F.col(c)
                           for c, t in got.dtypes])
        assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_dates_and_statuses_ignore_tabs_and_line_breaks(spark):
    from stockflow.functions.dates import date_candidates
    df = spark.createDataFrame([("\t2025-03-04\r\n",)], "d string")
    assert df.select(date_candidates(F.col("d"))["iso"]).first()[0] == D(2025, 3, 4)
