"""Physical-plan properties of every query: no row-at-a-time Python, no nested-loop or Cartesian joins."""

import pytest

from meridian.catalog import QUERIES

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_plan_stays_on_the_jvm_without_pair_joins(spark, data_root, name):
    plan = _plan(QUERIES[name](spark, f"{data_root}/sf0.001"))
    found = [op for op in FORBIDDEN if op in plan]
    assert not found, (name, found)
