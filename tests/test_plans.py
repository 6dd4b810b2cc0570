"""The physical plans keep the properties the jobs rely on at scale."""

from lakeforge.plans import census, retail


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_first_copy_selection_limits_each_key_before_the_shuffle(spark, small):
    plan = _plan(retail.unique_lines(spark, small))
    assert "WindowGroupLimit" in plan


def test_group_filter_is_a_semi_join_not_a_group_window(spark, small):
    plan = _plan(census.census_occupation_filter(spark, small))
    assert "LeftSemi" in plan and "Window" not in plan
