"""Census profiling jobs.

Each job reads the cleaned census table (hyphens renamed, text trimmed, ``'?'``
kept as a value) and answers one profiling question. Percentages and rounded
values use round-half-to-even on ``x * 100``, as NumPy and pandas round.

Grouped filters are written as an aggregate plus a semi join rather than a
window over the group, so no group, however large, is sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeforge.functions.scalars import round_half_even
from lakeforge.operators.stats import approx_quantiles, describe
from lakeforge.session import state_folder
from lakeforge.sources.census import census_people, write_clean_census
from lakeforge.sources.tables import table_path

HIGH = ">50K"
LOW = "<=50K"
SALARY_CLASSES = [HIGH, LOW]

# Education levels counted as higher education.
HIGHER_EDUCATION = ["Bachelors", "Prof-school", "Assoc-acdm", "Assoc-voc", "Masters", "Doctorate"]

# Marital statuses counted as married.
MARRIED_STATUSES = ["Married-civ-spouse", "Married-spouse-absent", "Married-AF-spouse"]

# Age bands: label, lower bound (inclusive), upper bound (exclusive), in report order.
AGE_BANDS = [("young", 16, 35), ("adult", 35, 70), ("retiree", 70, 100)]

CATEGORICAL_COLUMNS = ["workclass", "education", "marital_status", "occupation",
                       "relationship", "race", "sex", "native_country", "salary"]

# DuckDB view of the cleaned census table, shared by the reference queries below.
CLEAN_CENSUS_CTE = """
WITH census AS (
  SELECT person_id, age,
         regexp_replace(workclass, '^\\s+|\\s+$', '', 'g') AS workclass, fnlwgt,
         regexp_replace(education, '^\\s+|\\s+$', '', 'g') AS education, education_num,
         regexp_replace(marital_status, '^\\s+|\\s+$', '', 'g') AS marital_status,
         regexp_replace(occupation, '^\\s+|\\s+$', '', 'g') AS occupation,
         regexp_replace(relationship, '^\\s+|\\s+$', '', 'g') AS relationship,
         regexp_replace(race, '^\\s+|\\s+$', '', 'g') AS race,
         regexp_replace(sex, '^\\s+|\\s+$', '', 'g') AS sex,
         capital_gain, capital_loss, hours_per_week,
         regexp_replace(native_country, '^\\s+|\\s+$', '', 'g') AS native_country,
         regexp_replace(salary, '^\\s+|\\s+$', '', 'g') AS salary
  FROM census_people)
"""


def census_load(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the census table, write it to the work folder and return the written copy."""
    target = f"{state_folder(spark, 'census', table_path(folder, 'census_people'))}/census_clean"
    write_clean_census(census_people(spark, folder), target)
    return spark.read.parquet(target)


CENSUS_LOAD_SQL = CLEAN_CENSUS_CTE + "SELECT * FROM census"


def sex_counts(df: DataFrame) -> DataFrame:
    return (df.where(F.col("sex").isNotNull())
            .groupBy("sex").agg(F.count(F.lit(1)).alias("people"))
            .orderBy(F.desc("people"), F.asc("sex")))


def census_sex_counts(spark: SparkSession, folder: str) -> DataFrame:
    """People per sex, most frequent first."""
    return sex_counts(census_people(spark, folder))


SEX_COUNTS_SQL = CLEAN_CENSUS_CTE + """
SELECT sex, count(*) AS people FROM census WHERE sex IS NOT NULL GROUP BY sex
ORDER BY people DESC, sex"""


def census_mean_male_age(spark: SparkSession, folder: str) -> DataFrame:
    """Number of men and their mean age."""
    men = census_people(spark, folder).where(F.col("sex") == "Male")
    return men.agg(F.count(F.lit(1)).alias("men"), F.avg("age").alias("mean_age"))


MEAN_MALE_AGE_SQL = CLEAN_CENSUS_CTE + """
SELECT count(*) AS men, avg(age) AS mean_age FROM census WHERE sex = 'Male'"""


def census_country_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of people from the United States among those with a stated country."""
    df = census_people(spark, folder)
    counts = df.agg(F.count_if(F.col("native_country") == "United-States").alias("us"),
                    F.count("native_country").alias("with_country"))
    return counts.select(
        "us", "with_country",
        round_half_even(F.try_divide(100.0 * F.col("us"), F.col("with_country"))).alias("share_pct"))


COUNTRY_SHARE_SQL = CLEAN_CENSUS_CTE + """
SELECT us, with_country,
       CASE WHEN with_country > 0 THEN round_even(100.0 * us / with_country * 100, 0) / 100 END AS share_pct
FROM (SELECT count(*) FILTER (WHERE native_country = 'United-States') AS us,
             count(native_country) AS with_country FROM census)"""


def census_age_by_salary(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and sample deviation of age per salary class, to two places."""
    df = census_people(spark, folder).where(F.col("salary").isin(SALARY_CLASSES))
    return (df.groupBy("salary")
            .agg(F.count(F.lit(1)).alias("people"),
                 round_half_even(F.avg("age")).alias("mean_age"),
                 round_half_even(F.stddev_samp("age")).alias("std_age")))


AGE_BY_SALARY_SQL = CLEAN_CENSUS_CTE + """
SELECT salary, count(*) AS people,
       round_even(avg(age) * 100, 0) / 100 AS mean_age,
       round_even(stddev_samp(age) * 100, 0) / 100 AS std_age
FROM census WHERE salary IN ('>50K', '<=50K') GROUP BY salary"""


def census_education_check(spark: SparkSession, folder: str) -> DataFrame:
    """Compare high earners' education levels with the six higher-education levels.

    Distinct levels are found in parallel first; only the distinct values,
    which are the answer itself, are gathered into one array.
    """
    levels = (census_people(spark, folder)
              .where((F.col("salary") == HIGH) & F.col("education").isNotNull())
              .select("education").distinct())
    expected = F.array(*[F.lit(x) for x in HIGHER_EDUCATION])
    values = F.coalesce(F.array_sort(F.collect_list("education")), F.array().cast("array<string>"))
    return (levels.agg(values.alias("values"))
            .select("values",
                    (F.size(F.array_except("values", expected)) == 0)
                    & (F.size(F.array_except(expected, "values")) == 0),
                    F.size(F.array_except("values", expected)) == 0,
                    F.array_sort(F.array_except("values", expected)))
            .toDF("values", "is_equal", "is_subset", "outside"))


EDUCATION_CHECK_SQL = CLEAN_CENSUS_CTE + """
, v AS (SELECT coalesce(list_sort(list(DISTINCT education)), []::VARCHAR[]) AS vals
        FROM census WHERE salary = '>50K' AND education IS NOT NULL)
SELECT vals AS "values",
       list_sort(list_distinct(vals)) = list_sort(['Bachelors','Prof-school','Assoc-acdm','Assoc-voc','Masters','Doctorate'])
         AS is_equal,
       len(list_filter(vals, lambda x: NOT list_contains(['Bachelors','Prof-school','Assoc-acdm','Assoc-voc','Masters','Doctorate'], x))) = 0
         AS is_subset,
       list_sort(list_filter(vals, lambda x: NOT list_contains(['Bachelors','Prof-school','Assoc-acdm','Assoc-voc','Masters','Doctorate'], x)))
         AS outside
FROM v"""


def census_age_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Age statistics per race: count, mean, deviation, min, quartiles, max."""
    df = census_people(spark, folder).where(F.col("race").isNotNull())
    return describe(df, ["race"], "age")


_DESCRIBE_COLUMNS = """count(age) AS count, avg(age) AS mean, stddev_samp(age) AS std, min(age) AS min,
       quantile_cont(age, 0.25) AS p25, quantile_cont(age, 0.5) AS p50,
       quantile_cont(age, 0.75) AS p75, max(age) AS max"""

AGE_PROFILE_SQL = CLEAN_CENSUS_CTE + f"""
SELECT race, {_DESCRIBE_COLUMNS} FROM census WHERE race IS NOT NULL GROUP BY race"""


def census_age_profile_by_race_sex(spark: SparkSession, folder: str) -> DataFrame:
    """Age statistics per race and sex."""
    df = census_people(spark, folder).where(F.col("race").isNotNull() & F.col("sex").isNotNull())
    return describe(df, ["race", "sex"], "age")


AGE_PROFILE_BY_RACE_SEX_SQL = CLEAN_CENSUS_CTE + f"""
SELECT race, sex, {_DESCRIBE_COLUMNS} FROM census
WHERE race IS NOT NULL AND sex IS NOT NULL GROUP BY race, sex"""


def census_married_share(spark: SparkSession, folder: str) -> DataFrame:
    """High-earner share among married men and among other men."""
    men = census_people(spark, folder).where(F.col("sex") == "Male")
    married = F.coalesce(F.col("marital_status").isin(MARRIED_STATUSES), F.lit(False))
    return (men.groupBy(married.alias("married"))
            .agg(F.count(F.lit(1)).alias("men"),
                 F.count_if(F.col("salary") == HIGH).alias("high_earners"))
            .withColumn("share_pct",
                        round_half_even(F.try_divide(100.0 * F.col("high_earners"), F.col("men")))))


MARRIED_SHARE_SQL = CLEAN_CENSUS_CTE + """
SELECT married, count(*) AS men, count(*) FILTER (WHERE salary = '>50K') AS high_earners,
       round_even(100.0 * count(*) FILTER (WHERE salary = '>50K') / count(*) * 100, 0) / 100 AS share_pct
FROM (SELECT *, coalesce(marital_status IN ('Married-civ-spouse', 'Married-spouse-absent',
             'Married-AF-spouse'), false) AS married FROM census WHERE sex = 'Male')
GROUP BY married"""


def census_max_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Longest working week, how many work it, and their high-earner share.

    Counting per distinct hours value first leaves a table of at most one row
    per value, from which the largest is taken; an empty table gives one row
    of NULLs.
    """
    df = census_people(spark, folder).where(F.col("hours_per_week").isNotNull())
    per_value = df.groupBy(F.col("hours_per_week").alias("max_hours")).agg(
        F.count(F.lit(1)).alias("people"),
        F.count_if(F.col("salary") == HIGH).alias("high_earners"))
    top = per_value.agg(F.max_by(F.struct("max_hours", "people", "high_earners"), "max_hours").alias("_t"))
    return (top.select("_t.max_hours", "_t.people", "_t.high_earners")
            .withColumn("share_pct",
                        round_half_even(F.try_divide(100.0 * F.col("high_earners"), F.col("people")))))


MAX_HOURS_SQL = CLEAN_CENSUS_CTE + """
SELECT hours_per_week AS max_hours, count(*) AS people,
       count(*) FILTER (WHERE salary = '>50K') AS high_earners,
       round_even(100.0 * count(*) FILTER (WHERE salary = '>50K') / count(*) * 100, 0) / 100 AS share_pct
FROM census WHERE hours_per_week = (SELECT max(hours_per_week) FROM census)
GROUP BY hours_per_week"""


def hours_by_country(df: DataFrame, keys: list[str]) -> DataFrame:
    return (df.where(F.col("salary").isin(SALARY_CLASSES) & F.col("native_country").isNotNull())
            .groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("people"), F.avg("hours_per_week").alias("mean_hours")))


def census_hours_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Mean weekly hours per country over both salary classes."""
    return hours_by_country(census_people(spark, folder), ["native_country"])


HOURS_BY_COUNTRY_SQL = CLEAN_CENSUS_CTE + """
SELECT native_country, count(*) AS people, avg(hours_per_week) AS mean_hours FROM census
WHERE salary IN ('>50K', '<=50K') AND native_country IS NOT NULL GROUP BY native_country"""


def census_hours_by_country_salary(spark: SparkSession, folder: str) -> DataFrame:
    """Mean weekly hours per country and salary class."""
    return hours_by_country(census_people(spark, folder), ["native_country", "salary"])


HOURS_BY_COUNTRY_SALARY_SQL = CLEAN_CENSUS_CTE + """
SELECT native_country, salary, count(*) AS people, avg(hours_per_week) AS mean_hours FROM census
WHERE salary IN ('>50K', '<=50K') AND native_country IS NOT NULL GROUP BY native_country, salary"""


def age_group(age: str = "age"):
    """Band label for an age: closed on the left, open on the right; NULL outside."""
    c = F.col(age)
    out = None
    for label, lo, hi in AGE_BANDS:
        cond = (c >= lo) & (c < hi)
        out = F.when(cond, label) if out is None else out.when(cond, label)
    return out


def census_age_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each person with an age band: young, adult or retiree."""
    return census_people(spark, folder).select("person_id", "age", age_group().alias("age_group"))


AGE_GROUPS_SQL = CLEAN_CENSUS_CTE + """
SELECT person_id, age, CASE WHEN age >= 16 AND age < 35 THEN 'young'
                            WHEN age >= 35 AND age < 70 THEN 'adult'
                            WHEN age >= 70 AND age < 100 THEN 'retiree' END AS age_group
FROM census"""


def census_top_age_group(spark: SparkSession, folder: str) -> DataFrame:
    """High earners per age band, zero for empty bands, and the band with the most.

    The band table has three rows by construction, so ranking it needs no
    partitioning; the counts come from one distributed aggregate.
    """
    counts = (census_people(spark, folder)
              .where(F.col("salary") == HIGH)
              .groupBy(age_group().alias("age_group"))
              .agg(F.count(F.lit(1)).alias("n")))
    bands = spark.createDataFrame([(label, i) for i, (label, _, _) in enumerate(AGE_BANDS)],
                                  "age_group string, ordinal int")
    joined = bands.join(counts, "age_group", "left").withColumn(
        "high_earners", F.coalesce(F.col("n"), F.lit(0)).cast("long"))
    first = Window.orderBy(F.desc("high_earners"), F.asc("ordinal"))
    return (joined.withColumn("is_top", F.row_number().over(first) == 1)
            .orderBy("ordinal").select("age_group", "high_earners", "is_top"))


TOP_AGE_GROUP_SQL = CLEAN_CENSUS_CTE + """
, bands AS (SELECT * FROM (VALUES ('young', 0), ('adult', 1), ('retiree', 2)) t(age_group, ordinal)),
counts AS (SELECT CASE WHEN age >= 16 AND age < 35 THEN 'young' WHEN age >= 35 AND age < 70 THEN 'adult'
                       WHEN age >= 70 AND age < 100 THEN 'retiree' END AS age_group, count(*) AS n
           FROM census WHERE salary = '>50K' GROUP BY 1),
j AS (SELECT b.age_group, b.ordinal, coalesce(c.n, 0) AS high_earners
      FROM bands b LEFT JOIN counts c ON b.age_group = c.age_group)
SELECT age_group, high_earners,
       row_number() OVER (ORDER BY high_earners DESC, ordinal) = 1 AS is_top
FROM j ORDER BY ordinal"""


def occupation_filter(df: DataFrame, max_mean_age: float = 40, min_hours: int = 5) -> DataFrame:
    """Rows of occupations whose mean age is at most ``max_mean_age`` and where
    every row works at least ``min_hours`` (a NULL fails)."""
    with_group = df.where(F.col("occupation").isNotNull())
    passing = (with_group.groupBy("occupation")
               .agg(F.avg("age").alias("_mean_age"),
                    F.bool_and(F.coalesce(F.col("hours_per_week") >= min_hours, F.lit(False)))
                    .alias("_all_hours"))
               .where((F.col("_mean_age") <= max_mean_age) & F.col("_all_hours"))
               .select("occupation"))
    return with_group.join(passing, "occupation", "left_semi").select(*df.columns)


def census_occupation_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Records of occupations with mean age at most 40 where all work at least 5 hours."""
    return occupation_filter(census_people(spark, folder))


OCCUPATION_FILTER_SQL = CLEAN_CENSUS_CTE + """
SELECT * FROM census WHERE occupation IN (
  SELECT occupation FROM census WHERE occupation IS NOT NULL GROUP BY occupation
  HAVING avg(age) <= 40 AND bool_and(coalesce(hours_per_week >= 5, false)))"""


def census_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency of each value of every categorical column, most frequent first."""
    df = census_people(spark, folder)
    long = df.unpivot([], CATEGORICAL_COLUMNS, "column_name", "value").where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("people"))
    per_column = Window.partitionBy("column_name")
    return (counts.withColumn("share_pct", 100.0 * F.col("people") / F.sum("people").over(per_column))
            .orderBy("column_name", F.desc("people"), "value"))


VALUE_COUNTS_SQL = CLEAN_CENSUS_CTE + """
, long AS (UNPIVOT census ON workclass, education, marital_status, occupation, relationship, race,
           sex, native_country, salary INTO NAME column_name VALUE value)
SELECT column_name, value, count(*) AS people,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share_pct
FROM long WHERE value IS NOT NULL GROUP BY column_name, value
ORDER BY column_name, people DESC, value"""


def census_duplicate_records(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of records equal in every field but the record number."""
    df = census_people(spark, folder)
    fields = [c for c in df.columns if c != "person_id"]
    return (df.groupBy(*fields)
            .agg(F.min("person_id").alias("first_person_id"), F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2)
            .select("first_person_id", "copies"))


DUPLICATE_RECORDS_SQL = CLEAN_CENSUS_CTE + """
SELECT min(person_id) AS first_person_id, count(*) AS copies FROM census
GROUP BY age, workclass, fnlwgt, education, education_num, marital_status, occupation,
         relationship, race, sex, capital_gain, capital_loss, hours_per_week, native_country, salary
HAVING count(*) >= 2"""


def census_age_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate age deciles per occupation with a rank error far below 1% of n."""
    df = census_people(spark, folder).where(F.col("occupation").isNotNull())
    deciles = [i / 10 for i in range(1, 10)]
    return (approx_quantiles(df, ["occupation"], "age", deciles)
            .select("occupation", "n", F.col("quantiles").cast("array<bigint>").alias("deciles")))
