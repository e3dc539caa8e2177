"""Capture and check a job's query plans, including those for writes and checkpoints."""

import re
from contextlib import contextmanager

import pytest

from tests.support.plans import explain_plan

UNSCALABLE_PLAN_PATTERN = (
    "CartesianProduct|NestedLoopJoin|strategy=broadcast|BatchEvalPython"
)


@contextmanager
def scalable_plans(spark, seen=None):
    """Yield a plan check that fails on a cross or nested loop join, a broadcast hint or a row-at-a-time Python UDF.

    Every DataFrame written or checkpointed in the block is checked. Checked plans are appended to `seen`, if given.
    """
    df_class = type(spark.range(0))
    original_write = df_class.write.fget
    original_checkpoint = df_class.checkpoint

    def check_plan(df):
        assert not re.search(UNSCALABLE_PLAN_PATTERN, explain_plan(df, "extended"))
        if seen is not None:
            seen.append(explain_plan(df))
        return df

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            df_class, "write", property(lambda df: original_write(check_plan(df)))
        )
        patch.setattr(
            df_class, "checkpoint", lambda df: original_checkpoint(check_plan(df))
        )
        yield check_plan
