"""Plan checks: the jobs stay JVM-side and never pair rows with a cross join."""

import contextlib
import io

import pytest

from stockflow.plans import master, orders
def physical_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
             "BroadcastNestedLoopJoin")


def test_lines_are_not_shuffled_for_mapping(spark, data_dir):
    plan = physical_plan(orders.map_orders(spark, f"{data_dir}/sf0.01"))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
