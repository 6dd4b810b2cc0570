import pytest
from compare import assert_same
from pyspark.sql import functions as F

from lakeforge.operators import arrays
from lakeforge.operators.sequences import max_after_value, run_length_encode
from lakeforge.plans import events, vectors

CASES = [
    (vectors.negate_between, vectors.NEGATE_BETWEEN_SQL),
    (vectors.replace_max, vectors.REPLACE_MAX_SQL),
    (vectors.outer_product, vectors.OUTER_PRODUCT_SQL),
    (vectors.rows_containing, vectors.ROWS_CONTAINING_SQL),
    (vectors.non_constant_vectors, vectors.NON_CONSTANT_VECTORS_SQL),
    (vectors.unique_vectors, vectors.UNIQUE_VECTORS_SQL),
    (vectors.diagonal_product, vectors.DIAGONAL_PRODUCT_SQL),
    (vectors.multiset_classes, vectors.MULTISET_CLASSES_SQL),
    (events.run_length_encoded_events, events.RUN_LENGTH_ENCODE_SQL),
    (events.max_after_zero, events.MAX_AFTER_ZERO_SQL),
    (events.distribution_report, events.DISTRIBUTION_REPORT_SQL),
    (events.value_percentiles_by_type, events.VALUE_PERCENTILES_BY_TYPE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("dataset", ["small", "odd"])
def test_matches_reference_sql(spark, request, dataset, job, sql):
    folder = request.getfixturevalue(dataset)
    assert_same(job(spark, folder), folder, sql)


def test_unique_vectors_lexicographic_order(spark, odd):
    assert_same(vectors.unique_vectors(spark, odd), odd, vectors.UNIQUE_VECTORS_SQL, ordered=True)


def _seq(spark, values, key=1):
    return spark.createDataFrame([(key, i, v) for i, v in enumerate(values)], "k long, pos long, value long")


def test_run_length_worked_example(spark):
    runs = run_length_encode(_seq(spark, [2, 2, 2, 3, 3, 3, 2, 2, 5]), "k", "pos", "value")
    rows = sorted(runs.collect(), key=lambda r: r.run_no)
    assert [r.value for r in rows] == [2, 3, 2, 5]
    assert [r.length for r in rows] == [3, 3, 2, 1]
    assert [r.start_pos for r in rows] == [0, 3, 6, 8]


def test_run_length_nulls_form_runs(spark):
    runs = run_length_encode(_seq(spark, [None, None, 1, None]), "k", "pos", "value")
    rows = sorted(runs.collect(), key=lambda r: r.run_no)
    assert [(r.value, r.length) for r in rows] == [(None, 2), (1, 1), (None, 1)]


@pytest.mark.parametrize("values,expected", [
    ([6, 2, 0, 3, 0, 0, 5, 7, 0], 5),
    ([0, 5, 0, -1, 4, 0], 5),
    ([1, 2, 3], None),
    ([1, 2, 0], None),
    ([0, None, 0, 4], 4),
])
def test_max_after_zero_examples(spark, values, expected):
    got = max_after_value(_seq(spark, values), "k", "pos", "value", 0).collect()
    assert got[0].result == expected


def test_array_operators_on_edge_rows(spark):
    df = spark.createDataFrame(
        [(1, [2, 2, 3]), (2, [3, 3, 3]), (3, []), (4, [None, None]), (5, [5, None, 5]), (6, [1, 9, 9, 4])],
        "id long, v array<bigint>")
    got = {r.id: r for r in df.select(
        "id", arrays.replace_max("v").alias("rm"), arrays.negate_between("v", 3, 8).alias("nb"),
        arrays.is_non_constant("v").alias("nc"),
        arrays.contains_all("v", [[1, 9]]).alias("ca"), arrays.contains_any("v", [[2, 7], [3]]).alias("cy"),
    ).collect()}
    assert got[1].rm == [2, 2, 0] and got[1].nc
    assert not got[2].nc and not got[3].nc and not got[4].nc and not got[5].nc
    assert got[3].rm == [] and got[4].rm == [None, None]
    assert got[5].nb == [-5, None, -5]
    assert got[6].rm == [1, 0, 0, 4] and got[6].ca and not got[6].cy
    assert got[1].cy and not got[4].cy


def test_diagonal_product_examples(spark):
    df = spark.createDataFrame([(1, [1, 0, 1, 2, 0, 2, 3, 0, 3, 4, 4, 4]), (2, [0] * 9)],
                               "id long, v array<bigint>")
    rows = {r.id: r.p for r in df.select(
        "id", arrays.product_of_nonzero(arrays.diagonal("v", 3)).alias("p")).collect()}
    # Rows of a 4x3 matrix read as 3x3: diagonal 1, 0, 3 -> 3; all-zero diagonal -> 1.
    assert int(rows[1]) == 3 and int(rows[2]) == 1


def test_diagonal_product_overflow_is_null(spark):
    df = spark.createDataFrame([(1, [10 ** 18] * 4)], "id long, v array<bigint>")
    row = df.select(arrays.product_of_nonzero(arrays.diagonal("v", 2)).alias("p")).collect()[0]
    assert int(row.p) == 10 ** 36
    df3 = spark.createDataFrame([(1, [10 ** 18] * 9)], "id long, v array<bigint>")
    assert df3.select(arrays.product_of_nonzero(arrays.diagonal("v", 3)).alias("p")).collect()[0].p is None


def test_sequences_with_a_hot_key_match_python(spark):
    import itertools
    import random

    from lakeforge.operators.sequences import with_positions

    rng = random.Random(3)
    rows, event = [], 0
    for key, n in [(1, 4000), (2, 30), (3, 1)]:
        for _ in range(n):
            event += 1
            rows.append((key, rng.randint(0, 10 ** 6), event, rng.choice([0, 1, 2, None])))
    df = spark.createDataFrame(rows, "k long, ts long, event_id long, value long")
    seq = with_positions(df, "k", [F.asc("ts"), F.asc("event_id")]).select(
        "k", "pos", "value")
    runs = run_length_encode(seq, "k", "pos", "value").collect()
    after = {r.k: r.result for r in max_after_value(seq, "k", "pos", "value", 0).collect()}
    for key in (1, 2, 3):
        values = [v for _, _, _, v in sorted((r for r in rows if r[0] == key), key=lambda r: (r[1], r[2]))]
        expected = [(v, len(list(g))) for v, g in itertools.groupby(values)]
        got = [(r.value, r.length) for r in sorted((r for r in runs if r.k == key), key=lambda r: r.run_no)]
        assert got == expected
        following = [b for a, b in zip(values, values[1:]) if a == 0 and b is not None]
        assert after[key] == (max(following) if following else None)


def test_distribution_report_of_an_empty_series_is_one_row(spark, tmp_path):
    empty = spark.createDataFrame([], "event_id long, ts timestamp, user_id long, event_type string, "
                                      "value double, props string")
    empty.write.parquet(str(tmp_path / "events.parquet"))
    rows = events.distribution_report(spark, str(tmp_path)).collect()
    assert len(rows) == 1 and rows[0].n == 0 and rows[0].median is None and rows[0].first_pct_above is None


def test_multiset_classes_on_edge_rows(spark, tmp_path):
    rows = [(1, [1.0 / 20, 2.0 / 20, 2.0 / 20, 4.0 / 20]), (2, [4.0 / 20, 2.0 / 20, 1.0 / 20, 2.0 / 20]),
            (3, [1.0 / 20, 1.0 / 20, 2.0 / 20]), (4, [1.0 / 20, 2.0 / 20, 2.0 / 20]), (5, [None, 0.0]),
            (6, [0.0, None]), (7, [1.0 / 20, 1.0 / 20, 2.0 / 20])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(
        str(tmp_path / "embeddings.parquet"))
    got = {r.first_id: (r.members, r.same_order) for r in vectors.multiset_classes(spark, str(tmp_path)).collect()}
    assert got == {1: (2, False), 3: (2, True), 5: (2, False)}
