import re

import pytest
from pyspark.sql import DataFrameWriter

from tests.plans import get_final_plan


@pytest.fixture
def assert_native(monkeypatch):
    """Return a function that asserts plans have no Python, RDD, Cartesian or nested loop operators.

    It checks the result's plan and the plan of every Parquet write since the test started.
    """
    plans = []
    original_parquet = DataFrameWriter.parquet

    def record_plan_and_write(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)

    def check_plans(result_df) -> None:
        for plan in [*plans, get_final_plan(result_df)]:
            assert not re.search(
                "Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", plan
            )

    return check_plans
