import pytest
from compare import assert_same, duckdb_rows

from lakeforge.plans import census_model, profiles, retail


@pytest.mark.parametrize("dataset", ["small", "odd"])
def test_profile_upsert_matches_reference_sql(spark, request, dataset):
    folder = request.getfixturevalue(dataset)
    assert_same(profiles.customer_profile_upsert(spark, folder), folder, profiles.CUSTOMER_PROFILE_UPSERT_SQL)
    # A second run finds nothing to apply and returns the same table.
    assert_same(profiles.customer_profile_upsert(spark, folder), folder, profiles.CUSTOMER_PROFILE_UPSERT_SQL)


def test_salary_classifier_beats_majority_class(spark, odd):
    scored = census_model.census_salary_classifier(spark, odd).collect()
    _, rows = duckdb_rows(odd, """
        SELECT person_id, trim(salary) FROM census_people
        WHERE trim(salary) IN ('>50K', '<=50K') AND person_id % 5 = 0""")
    assert {r.person_id for r in scored} == {r[0] for r in rows}
    _, major = duckdb_rows(odd, """
        SELECT trim(salary), count(*) FROM census_people
        WHERE trim(salary) IN ('>50K', '<=50K') AND person_id % 5 <> 0 GROUP BY 1 ORDER BY 2 DESC LIMIT 1""")
    majority = major[0][0]
    share = sum(r.salary == majority for r in scored) / len(scored)
    accuracy = sum(r.predicted == r.salary for r in scored) / len(scored)
    assert accuracy >= share + 0.02
    assert all(0.0 <= r.p_high <= 1.0 for r in scored)
    positives = [r.p_high for r in scored if r.salary == ">50K"]
    negatives = [r.p_high for r in scored if r.salary != ">50K"]
    wins = sum((p > n) + 0.5 * (p == n) for p in positives for n in negatives)
    assert wins / (len(positives) * len(negatives)) >= 0.75


def test_latest_lines_are_picked_after_a_shuffle(spark, small):
    plan = profiles.latest_lines(retail.kept_lines(spark, small))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" in plan[plan.rindex("WindowGroupLimit"):]
