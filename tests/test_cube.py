"""The sales cube counts buyers without multiplying sales in a shuffle."""

from __future__ import annotations

from kennel.plans.cube import sales_cube
from kennel.sources.staging import read_staging


def test_no_row_is_multiplied_before_a_shuffle(spark, data_dir):
    cube = sales_cube(read_staging(spark, f"{data_dir}/sf0.001"))
    assert "Expand" not in cube._jdf.queryExecution().executedPlan().toString()
