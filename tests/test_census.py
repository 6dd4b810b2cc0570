import pytest
from compare import assert_same

from lakeforge.plans import census

CASES = [
    (census.census_load, census.CENSUS_LOAD_SQL),
    (census.census_sex_counts, census.SEX_COUNTS_SQL),
    (census.census_mean_male_age, census.MEAN_MALE_AGE_SQL),
    (census.census_country_share, census.COUNTRY_SHARE_SQL),
    (census.census_age_by_salary, census.AGE_BY_SALARY_SQL),
    (census.census_education_check, census.EDUCATION_CHECK_SQL),
    (census.census_age_profile, census.AGE_PROFILE_SQL),
    (census.census_age_profile_by_race_sex, census.AGE_PROFILE_BY_RACE_SEX_SQL),
    (census.census_married_share, census.MARRIED_SHARE_SQL),
    (census.census_max_hours, census.MAX_HOURS_SQL),
    (census.census_hours_by_country, census.HOURS_BY_COUNTRY_SQL),
    (census.census_hours_by_country_salary, census.HOURS_BY_COUNTRY_SALARY_SQL),
    (census.census_age_groups, census.AGE_GROUPS_SQL),
    (census.census_top_age_group, census.TOP_AGE_GROUP_SQL),
    (census.census_occupation_filter, census.OCCUPATION_FILTER_SQL),
    (census.census_value_counts, census.VALUE_COUNTS_SQL),
    (census.census_duplicate_records, census.DUPLICATE_RECORDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("dataset", ["small", "odd"])
def test_census_matches_reference_sql(spark, request, dataset, job, sql):
    folder = request.getfixturevalue(dataset)
    assert_same(job(spark, folder), folder, sql)


def test_sex_counts_sorted(spark, odd):
    rows = census.census_sex_counts(spark, odd).collect()
    counts = [r.people for r in rows]
    assert counts == sorted(counts, reverse=True)


def test_age_deciles_within_rank_error(spark, odd):
    import duckdb
    got = {r.occupation: r for r in census.census_age_quantiles_approx(spark, odd).collect()}
    con = duckdb.connect()
    ages = con.execute(
        f"select trim(occupation), list(age order by age) from '{odd}/census_people.parquet' "
        "where occupation is not null and age is not null group by 1").fetchall()
    for occ, values in ages:
        row = got[occ]
        n = len(values)
        assert row.n == n
        for i, q in enumerate(row.deciles):
            p = (i + 1) / 10
            target = -(-p * n // 1)
            ranks = [k + 1 for k, v in enumerate(values) if v == q]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def test_census_csv_header_names_columns(spark, tmp_path):
    # Made-up census rows for the test, with hyphenated header names and stray spaces.
    (tmp_path / "adult.csv").write_text(
        "age,workclass,education-num,marital-status,sex,hours-per-week,native-country,salary\n"
        "39, State-gov,13, Never-married, Male,40, United-States, <=50K\n"
        "50,?,13,Married-civ-spouse,Female ,13,,>50K\n")
    from lakeforge.sources.census import read_census_csv
    df = read_census_csv(spark, str(tmp_path))
    assert df.columns == ["age", "workclass", "education_num", "marital_status", "sex", "hours_per_week",
                          "native_country", "salary"]
    rows = df.orderBy("age").collect()
    assert rows[0].workclass == "State-gov" and rows[0].sex == "Male" and rows[0].salary == "<=50K"
    assert rows[1].workclass == "?" and rows[1].sex == "Female" and rows[1].native_country is None
    assert dict(df.dtypes)["age"] in ("int", "bigint")


def test_max_hours_of_an_empty_table_is_one_row(spark, small, tmp_path):
    spark.read.parquet(f"{small}/census_people.parquet").limit(0).write.parquet(
        str(tmp_path / "census_people.parquet"))
    rows = census.census_max_hours(spark, str(tmp_path)).collect()
    assert len(rows) == 1 and rows[0].max_hours is None and rows[0].people is None
