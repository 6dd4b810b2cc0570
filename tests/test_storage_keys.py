import datetime as dt

from pyspark.sql import functions as F

from lakeforge.operators.scd2 import (PARTITION_BITS, ROW_BITS, add_surrogate_key, apply_batches, initial_versions, packed_key,
                                      value_key, versions_before)
from lakeforge.operators.storage import LOAD_PARTITION_BYTES, CommitLog, Journal, small_partitions


def test_commit_log_round_trip(spark, tmp_path):
    log = CommitLog(spark, str(tmp_path / "log"))
    assert log.records() == {}
    log.commit("orders_extract 1.csv", {"lines": 3})
    log.commit("2024-01-02", {"lines": 5})
    log.commit("2024-01-02", {"lines": 6})
    assert log.records() == {"orders_extract 1.csv": {"lines": 3}, "2024-01-02": {"lines": 6}}


def test_surrogate_keys_unique_across_partitions_and_loads(spark):
    df = spark.range(0, 5000, numPartitions=7).withColumnRenamed("id", "x")
    first = add_surrogate_key(df, "k", 1).select("k").collect()
    second = add_surrogate_key(df.repartition(3), "k", 2).select("k").collect()
    keys = [r.k for r in first + second]
    assert len(set(keys)) == len(keys) == 10000
    assert all((k >> (PARTITION_BITS + ROW_BITS)) in (1, 2) for k in keys)


def test_surrogate_keys_of_very_many_partitions(spark):
    ids = [(p << 33) + r for p in (0, 32_767, 32_768, 4_000_000) for r in (0, 1, (1 << 28) - 1)]
    df = spark.createDataFrame([(i,) for i in ids], "i long")
    keys = [k for n in (1, 2, 8191) for k, in df.select(packed_key(n, F.col("i"))).collect()]
    assert len(set(keys)) == len(keys) and min(keys) > 0


def test_late_inputs_make_later_units_due_again(spark, tmp_path):
    log = CommitLog(spark, str(tmp_path / "log"))
    for unit in ("a", "c"):
        assert unit in log.stale({u: [f"{u}1"] for u in ("a", "c") if u <= unit})
        log.commit(unit, {"inputs": [f"{unit}1"]})
    assert log.stale({"a": ["a1"], "c": ["c1"]}) == [] and log.applied() == ["a", "c"]
    assert log.stale({"a": ["a1"], "b": ["b1"], "c": ["c1"]}) == ["b", "c"] and log.applied() == ["a"]


def test_journal_keeps_the_last_record(spark, tmp_path):
    journal = Journal(spark, str(tmp_path / "journal"))
    assert journal.read() == {}
    for n in range(12):
        journal.write({"n": n})
    assert journal.read() == {"n": 11}


def test_load_dates_close_and_open_versions(spark):
    # Made-up versions: C1 has two current tuples, C2 one; C4's tuple changes, returns and stays.
    day = lambda month: dt.date(2024, month, 1)
    eve = lambda month: day(month) - dt.timedelta(days=1)
    tuples = spark.createDataFrame([("C1", "A"), ("C1", "B"), ("C2", "X"), ("C4", "A")], "id string, seg string")
    versions = add_surrogate_key(initial_versions(tuples, day(1)), "pk", 1)
    steps = {2: [("C1", "A"), ("C3", None), ("C4", "A")], 3: [("C3", None), ("C4", "B")], 5: [("C1", "B"), ("C4", "A")], 6: [("C4", "A")]}
    staged = spark.createDataFrame([(*r, day(m)) for m, rows in steps.items() for r in rows], "id string, seg string, load_date date")
    rows = lambda df: {tuple(r) for r in df.select("id", "seg", "valid_from", "valid_to", "is_current").collect()}
    apply = lambda v, s: apply_batches(v, s, "pk", "id", ["seg"])
    result = apply(versions, staged)
    assert rows(result) == {
        ("C1", "A", day(1), eve(5), False), ("C1", "B", day(1), eve(2), False), ("C1", "B", day(5), None, True),
        ("C2", "X", day(1), None, True), ("C3", None, day(2), None, True),
        ("C4", "A", day(1), eve(3), False), ("C4", "B", day(3), eve(5), False), ("C4", "A", day(5), None, True)}
    # One load date at a time gives the same, and going back restores what was there before.
    one_by_one = versions
    for month in steps:
        before = one_by_one
        one_by_one = apply(before, staged.where(F.col("load_date") == F.lit(day(month))))
        assert rows(versions_before(one_by_one, day(month), day(1))) == rows(before)
        assert rows(versions_before(result, day(month), day(1))) == rows(before)
    assert rows(one_by_one) == rows(result)


def test_value_keys_tell_missing_values_apart(spark):
    rows = [("a", "b", None), ("a", None, "b"), (None, "a", "b"), ("ab", None, None), ("a", "b", ""), (None, None, None)]
    df = spark.createDataFrame(rows * 2, "x string, y string, z string")
    assert df.select(value_key("x", "y", "z")).distinct().count() == len(rows)


def test_small_partitions_keep_smaller_settings(spark):
    name = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(name)
    try:
        for size, expected in (("64MB", LOAD_PARTITION_BYTES), ("1m", 1 << 20)):
            spark.conf.set(name, size)
            with small_partitions(spark):
                assert int(spark.conf.get(name)) == expected
            assert spark.conf.get(name) == size
    finally:
        spark.conf.set(name, before)


def test_a_larger_source_is_loaded_in_more_partitions(spark):
    name = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    before, source_bytes = spark.conf.get(name, None), 1 << 30
    with small_partitions(spark, source_bytes):
        assert int(spark.conf.get(name)) * LOAD_PARTITION_BYTES >= 2 * source_bytes
        plan = spark.range(100).groupBy(F.col("id") % 7).count()._jdf.queryExecution().executedPlan().toString()
        assert f", {spark.conf.get(name)})" in plan
    assert spark.conf.get(name, None) == before
    with small_partitions(spark):
        assert spark.conf.get(name) == spark.conf.get("spark.sql.shuffle.partitions")


def test_pending_loads_move_the_rows_of_an_id_once(spark):
    versions = initial_versions(spark.range(3).selectExpr("id", "'A' AS seg"), dt.date(2024, 1, 1)).withColumn("pk", F.lit(None).cast("bigint"))
    staged = spark.range(3).selectExpr("id", "'B' AS seg", "DATE'2024-02-01' AS load_date")
    after = apply_batches(versions, staged, "pk", "id", ["seg"])
    assert after.count() == 6
    plan = after._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and plan.count("Exchange hashpartitioning") == 1
