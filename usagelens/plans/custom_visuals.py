"""Charts beyond the fixed dashboard, over its two datasets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from usagelens.operators.visuals import Measure, Visual, compute_visuals
from usagelens.plans.datasets import (ACTIVITY_DATASET_SQL, CREDITS_DATASET_SQL, run_activity_dataset,
                                      run_credits_dataset)

ACTIVITY_VISUALS = (
    Visual("review_leaders", ("username",),
           (Measure("sum", "codereview_findingscount"), Measure("sum", "testgeneration_acceptedtests")), limit=20),
    Visual("agent_lines", ("date",), (Measure("sum", "dev_generatedlines"),)),
)
CREDIT_VISUALS = (
    Visual("profile_clients", ("profileid", "client_type"),
           (Measure("distinct", "userid"), Measure("average", "credits_used"), Measure("max", "overage_credits_used"))),
    Visual("conversations", (), (Measure("sum", "chat_conversations"),)),
)


def run_custom_visuals(spark: SparkSession, folder: str, activity: Sequence[Visual] = ACTIVITY_VISUALS,
                       credits: Sequence[Visual] = CREDIT_VISUALS) -> DataFrame:
    """Any visuals over the stored activity and credit datasets, in one long result."""
    return compute_visuals(run_activity_dataset(spark, folder), activity).unionByName(
        compute_visuals(run_credits_dataset(spark, folder), credits))


# A DuckDB statement of the default visuals.
CUSTOM_VISUALS_SQL = f"""
WITH activity AS ({ACTIVITY_DATASET_SQL}), credits AS ({CREDITS_DATASET_SQL}),
leaders AS (
  SELECT username, sum(codereview_findingscount) AS findings, sum(testgeneration_acceptedtests) AS tests
  FROM activity GROUP BY username ORDER BY findings DESC NULLS LAST, username NULLS LAST LIMIT 20),
profiles AS (
  SELECT profileid, client_type, count(DISTINCT userid) AS users, sum(credits_used)::DOUBLE / count(credits_used) AS used,
    max(overage_credits_used) AS overage FROM credits GROUP BY ALL)
SELECT 'review_leaders' AS visual, [username] AS group_values, 'codereview_findingscount' AS column_name,
  'sum' AS aggregate, findings::DOUBLE AS value FROM leaders
UNION ALL SELECT 'review_leaders', [username], 'testgeneration_acceptedtests', 'sum', tests::DOUBLE FROM leaders
UNION ALL SELECT 'agent_lines', [date], 'dev_generatedlines', 'sum', sum(dev_generatedlines)::DOUBLE
  FROM activity GROUP BY date
UNION ALL SELECT 'profile_clients', [profileid, client_type], 'userid', 'distinct', users::DOUBLE FROM profiles
UNION ALL SELECT 'profile_clients', [profileid, client_type], 'credits_used', 'average', used FROM profiles
UNION ALL SELECT 'profile_clients', [profileid, client_type], 'overage_credits_used', 'max', overage::DOUBLE FROM profiles
UNION ALL SELECT 'conversations', []::VARCHAR[], 'chat_conversations', 'sum', sum(chat_conversations)::DOUBLE FROM credits
"""
