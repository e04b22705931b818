"""Session settings, size-checked broadcasts, and what the stored tables of a folder load."""

import os
import shutil

from meterline.plans.warehouse import store_for
from meterline.session import bounded_broadcast, prepare_session


def test_tables_above_the_limit_are_shuffled(spark):
    ids = spark.range(10)
    plan = ids.join(bounded_broadcast(spark.range(9), 5), "id")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_generated_code_stays_within_what_java_compiles(spark):
    prepare_session(spark)
    assert int(spark.conf.get("spark.sql.codegen.hugeMethodLimit")) <= 8000


def test_trips_are_loaded_when_first_asked_for(spark, small, tmp_path):
    folder = shutil.copytree(small, tmp_path / "tables")
    store = store_for(spark, str(folder))
    assert store.listing().count() and not os.path.exists(os.path.join(store.target, "trip"))
    assert store.trips().count() == store.run.rows_out > 0
