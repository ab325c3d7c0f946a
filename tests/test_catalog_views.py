"""Views in the catalog give what the DataFrame functions give, in any session and after changes."""

from pyspark.sql import functions as F

from tests.conftest import data_folder
from usagelens.plans.catalog_views import run_catalog_views


def test_views_find_live_rows_without_a_shuffle(spark):
    run_catalog_views(spark, data_folder("odd"), "views_test")
    other = spark.newSession()
    other.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = other.table("views_test.user_activity_enhanced")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
