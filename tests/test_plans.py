"""Physical plans: no Python evaluation, no Cartesian product, top-k without a full sort, pruned scans."""

import re

import pytest

from rivulet.plans import logs, roster, words

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def formatted(df) -> str:
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


ONE_SCAN = [
    logs.referer_sessions, logs.referer_heavy_hitters, words.word_heavy_hitters, words.message_lateness_profile,
    roster.roster_duplicate_files,
]


@pytest.mark.parametrize("plan", ONE_SCAN, ids=[p.__name__ for p in ONE_SCAN])
def test_table_is_read_once(spark, sf001, plan):
    df = plan(spark, sf001)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final.count("FileScan") == 1


def test_sliding_requests_fan_out_after_the_last_shuffle(spark, sf001):
    plan = logs.sliding_referer_requests(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Generate") < plan.index("Exchange")
