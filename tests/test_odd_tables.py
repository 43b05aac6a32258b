"""The jobs on tables with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from stockflow.operators.refine import refine_deliveries
from tests.compare import assert_same_rows
from tests.test_against_sql import CASES

@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql_on_odd_tables(spark, odd_dir, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, odd_dir), odd_dir, sql)


def test_unreadable_delivery_date_fails_the_refine_job(spark):
    raw = spark.createDataFrame([("DEL-1", "ORD-1", "soon", "Own Fleet", "Late")],
                                "delivery_id string, order_id string, actual_delivery_date string, "
                                "carrier string, delivery_status string")
    with pytest.raises(PySparkException, match="actual_delivery_date"):
        refine_deliveries(raw).collect()
