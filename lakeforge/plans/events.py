"""Jobs over the events table: per-user sequences and value distributions.

A user's sequence is that user's events with a known user and time, ordered by
time, then event id, then value (NULL last); each element is
``floor(value / 40)`` as bigint, NULL for a NULL or NaN value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.functions.scalars import nan_to_null, round_half_even
from lakeforge.operators.sequences import max_after_value, run_length_encode, with_positions
from lakeforge.operators.stats import exact_percentiles, join_on_keys
from lakeforge.sources.tables import read_table

BENCHMARK = 60.0


def user_sequences(spark: SparkSession, folder: str) -> DataFrame:
    events = (read_table(spark, folder, "events")
              .where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
              .select("user_id", "ts", "event_id", "value"))
    element = F.floor(nan_to_null("value") / 40).cast("bigint")
    positioned = with_positions(events, "user_id",
                                [F.asc("ts"), F.asc("event_id"), F.asc_nulls_last("value")])
    return positioned.select("user_id", "pos", element.alias("value"))


SEQUENCES_CTE = """
WITH seq AS (
  SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY ts, event_id, value NULLS LAST) - 1 AS pos,
         CAST(floor(CASE WHEN NOT isnan(value) THEN value END / 40) AS BIGINT) AS value
  FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL)
"""


def run_length_encoded_events(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of equal consecutive elements in each user's sequence."""
    return run_length_encode(user_sequences(spark, folder), "user_id", "pos", "value")


RUN_LENGTH_ENCODE_SQL = SEQUENCES_CTE + """
, flagged AS (SELECT *, CASE WHEN lag(pos) OVER w IS NULL OR value IS DISTINCT FROM lag(value) OVER w
                         THEN 1 ELSE 0 END AS new_run FROM seq WINDOW w AS (PARTITION BY user_id ORDER BY pos)),
numbered AS (SELECT *, sum(new_run) OVER (PARTITION BY user_id ORDER BY pos ROWS UNBOUNDED PRECEDING) - 1 AS run_no
             FROM flagged)
SELECT user_id, CAST(run_no AS BIGINT) AS run_no, any_value(value) AS value, min(pos) AS start_pos,
       count(*) AS length FROM numbered GROUP BY user_id, run_no"""


def max_after_zero(spark: SparkSession, folder: str) -> DataFrame:
    """Largest element directly following a zero in each user's sequence."""
    return (max_after_value(user_sequences(spark, folder), "user_id", "pos", "value", 0)
            .withColumnRenamed("result", "max_after_zero"))


MAX_AFTER_ZERO_SQL = SEQUENCES_CTE + """
SELECT user_id, max(CASE WHEN prev = 0 THEN value END) AS max_after_zero FROM (
  SELECT *, lag(value) OVER (PARTITION BY user_id ORDER BY pos) AS prev FROM seq) GROUP BY user_id"""

# Percentiles reported by the distribution study, as whole percents.
REPORTED_PERCENTS = [3, 4, 5, 10, 25, 50]


def distribution_report(spark: SparkSession, folder: str, benchmark: float = BENCHMARK) -> DataFrame:
    """Compare the event value series with a benchmark value.

    One pass of aggregates gives the mean, count above the benchmark and the
    population deviation; one exact percentile pass gives the reported
    percentiles and all hundred whole percentiles, from which the first
    percentile above the benchmark is read.
    """
    series = read_table(spark, folder, "events").select(nan_to_null("value").alias("x"), F.lit(0).alias("_g"))
    fractions = {f"q{p}": p / 100 for p in range(1, 101)}
    fractions["median"] = 0.5
    pct = exact_percentiles(series, ["_g"], "x", fractions).drop("n")
    simple = series.agg(
        F.count("x").alias("n"), F.avg("x").alias("_mean"), F.count_if(F.col("x") > benchmark).alias("_above"),
        F.stddev_pop("x").alias("_std")).withColumn("_g", F.lit(0))
    joined = join_on_keys(simple, pct, ["_g"], "left")
    first_above = F.array_min(F.array(*[F.when(F.col(f"q{p}") > benchmark, F.lit(p)) for p in range(1, 101)]))
    mean_rounded = F.rint("_mean")
    return joined.select(
        "n", mean_rounded.alias("mean_rounded"), (mean_rounded - benchmark).alias("gap"), "median",
        *[F.col(f"q{p}").alias(f"p{p}") for p in REPORTED_PERCENTS],
        first_above.cast("int").alias("first_pct_above"),
        (100 - first_above).cast("int").alias("pct_less_than"),
        round_half_even(F.try_divide(100.0 * F.col("_above"), F.col("n")), 2).alias("share_above"),
        round_half_even("_std", 1).alias("std_pop"))


DISTRIBUTION_REPORT_SQL = """
WITH s AS (SELECT CASE WHEN NOT isnan(value) THEN value END AS x FROM events),
q AS (SELECT count(x) AS n, avg(x) AS m, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, [p / 100 FOR p IN range(1, 101)]) AS qs,
             count(*) FILTER (WHERE x > 60) AS above, stddev_pop(x) AS sd FROM s)
SELECT n, round_even(m, 0) AS mean_rounded, round_even(m, 0) - 60 AS gap, median,
       qs[3] AS p3, qs[4] AS p4, qs[5] AS p5, qs[10] AS p10, qs[25] AS p25, qs[50] AS p50,
       CAST(list_min([p FOR p IN range(1, 101) IF qs[p] > 60]) AS INT) AS first_pct_above,
       CAST(100 - list_min([p FOR p IN range(1, 101) IF qs[p] > 60]) AS INT) AS pct_less_than,
       round_even(100.0 * above / n * 100, 0) / 100 AS share_above, round_even(sd * 10, 0) / 10 AS std_pop
FROM q"""


def value_percentiles_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Exact interpolated percentiles of event values per event type."""
    events = read_table(spark, folder, "events").select("event_type", nan_to_null("value").alias("value"))
    fractions = {"p5": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95, "p99": 0.99}
    return exact_percentiles(events, ["event_type"], "value", fractions)


VALUE_PERCENTILES_BY_TYPE_SQL = """
SELECT event_type, count(v) AS n, quantile_cont(v, 0.05) AS p5, quantile_cont(v, 0.25) AS p25,
       quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, quantile_cont(v, 0.95) AS p95,
       quantile_cont(v, 0.99) AS p99
FROM (SELECT event_type, CASE WHEN NOT isnan(value) THEN value END AS v FROM events)
GROUP BY event_type HAVING count(v) > 0"""
