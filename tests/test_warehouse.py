import datetime as dt
from collections import Counter
from decimal import Decimal
from itertools import product

import pytest
import warehouse_reference as ref
from compare import duckdb_rows

from lakeforge.operators.storage import LOAD_PARTITION_BYTES
from lakeforge.plans import mart, retail, warehouse

ORDER_ATTRS = ["order_id", "order_date", "ship_date", "ship_mode", "sales", "quantity", "discount", "profit",
               "customer_id", "customer_name", "segment", "customer_valid_from", "product_id", "category",
               "sub_category", "product_name", "product_valid_from", "country", "city", "state", "postal_code",
               "region"]


def _kept(folder):
    cols, rows = duckdb_rows(folder, retail.KEPT_LINES_CTE + "SELECT * FROM kept")
    return [dict(zip(cols, r)) for r in rows]


def _norm(v):
    return float(v) if isinstance(v, Decimal) else v


def _bag(rows):
    return Counter(tuple(_norm(x) for x in r) for r in rows)


@pytest.fixture(scope="module", params=["small", "odd"])
def case(request, spark):
    folder = request.getfixturevalue(request.param)
    lines = _kept(folder)
    return folder, {kind: ref.load(lines, kind) for kind in ("star", "mart")}


def _versions(rows, id_col, attrs):
    return _bag([(r[id_col], *[r[a] for a in attrs], r["valid_from"], r["valid_to"], r["is_current"])
                 for r in rows])


def test_mart_customer_versions(spark, case):
    folder, expected = case
    got = [r.asDict() for r in mart.mart_customer_versions(spark, folder).collect()]
    assert _versions(got, "customer_id", ref.CUST) == _versions(expected["mart"][0], "customer_id", ref.CUST)


def test_mart_orders_and_sales(spark, case):
    folder, expected = case
    got = [tuple(r[c] for c in ORDER_ATTRS) for r in mart.mart_orders(spark, folder).collect()]
    assert _bag(got) == _bag(ref.bound_order_tuples(*expected["mart"]))
    sales = mart.mart_sales(spark, folder)
    assert sales.count() == len(got)
    summary = mart.mart_warehouse_load(spark, folder).collect()
    assert sum(r.orders_added for r in summary) == len(got)


def test_mart_cube_adds_up_the_mart(spark, case):
    folder, _ = case
    rows = [(r.order_date.year, r.region, r.category, r.segment, r) for r in mart.mart_sales(spark, folder).collect()]
    got = mart.mart_sales_cube(spark, folder).collect()
    expected = {}
    for chosen in product([True, False], repeat=4):
        for *values, r in rows:
            total = expected.setdefault((*chosen, *[v if c else None for v, c in zip(values, chosen)]), [0, [], [], []])
            total[0] += 1
            for into, value in zip(total[1:], (r.sales, r.quantity, r.profit)):
                into += [value] * (value is not None)
    add = lambda values: sum(values) if values else None
    assert {tuple(r)[:8]: tuple(r)[8:] for r in got} == {k: (n, *map(add, sums)) for k, (n, *sums) in expected.items()}
    assert len(got) == len(expected)


def test_star_load_resumes_after_a_stop(spark, small, tmp_path):
    from pyspark.sql import functions as F

    from lakeforge.plans.warehouse import Warehouse, publish_star
    from lakeforge.sources.extract import ExtractStore
    from lakeforge.sources.tables import read_table

    raw = read_table(spark, small, "retail_extract")
    files = [r.source_file for r in raw.select("load_date", "source_file").distinct()
             .orderBy("load_date", "source_file").collect()]
    store = ExtractStore(spark, str(tmp_path / "extract"))
    wh = Warehouse(spark, str(tmp_path / "star"), "star")
    store.ingest(raw.where(F.col("source_file").isin(files[:5])))
    assert len(wh.run(store)) == 5
    store = ExtractStore(spark, str(tmp_path / "extract"))
    assert store.ingest(raw) == files[5:]
    wh = Warehouse(spark, str(tmp_path / "star"), "star")
    assert len(wh.run(store)) == len(files) - 5
    assert wh.run(store) == []
    publish_star(wh)
    expected = ref.load(_kept(small), "star")
    got = [r.asDict() for r in wh.customers().collect()]
    assert _versions(got, "customer_id", ref.CUST) == _versions(expected[0], "customer_id", ref.CUST)
    orders = [tuple(r[c] for c in ORDER_ATTRS) for r in wh.bound_orders().select(*ORDER_ATTRS).collect()]
    assert _bag(orders) == _bag(ref.bound_order_tuples(*expected))


@pytest.mark.parametrize("kind", ["star", "mart"])
def test_files_in_any_order_give_the_same_warehouse(spark, hand_folder, tmp_path, kind):
    from pyspark.sql import functions as F

    from lakeforge.plans.warehouse import Warehouse
    from lakeforge.sources.extract import ExtractStore
    from lakeforge.sources.tables import read_table

    raw = read_table(spark, hand_folder, "retail_extract")
    early = F.col("load_date") == "2024-01-01"
    # Made up for the test: a first file without a valid line, and the first date's lines in two files.
    empty = raw.where("row_id = 1").withColumns({"order_id": F.lit(None).cast("string"), "source_file": F.lit("empty.csv"),
                                                 "load_date": F.lit("2023-12-01").cast("date")})
    halves = [raw.where(early & (F.col("row_id") % 2 == k)).withColumn("source_file", F.lit(f"half{k}.csv")) for k in (0, 1)]
    later = raw.where(~early)

    def loaded(name, steps):
        for step in steps:
            store = ExtractStore(spark, str(tmp_path / name / "extract"))
            store.ingest(step)
            wh = Warehouse(spark, str(tmp_path / name / kind), kind)
            wh.run(store)
        assert wh.run(store) == []
        keys = ["customer_pk", "product_pk", "location_pk"]
        return [_bag(map(tuple, df.drop(*keys, "order_pk").collect()))
                for df in (wh.customers(), wh.products(), wh.locations(), wh.bound_orders())]

    whole = empty.unionByName(halves[0]).unionByName(halves[1]).unionByName(later)
    assert loaded("late", [empty, halves[1], later, halves[0]]) == loaded("whole", [whole])


# A hand-sized two-batch extract, made up for the test. Expected counts are
# worked out by hand from the load rules.
HAND_ROWS = [
    # load date, row_id, order, order date, customer, segment, product, name, postal code, sales
    ("2024-01-01", 1, "O1", "1/5/2023", "C1", "Consumer", "P1", "Desk", "01001", 10),
    ("2024-01-01", 2, "O1", "1/5/2023", "C1", "Consumer", "P1", "Desk", "01001", 10),
    ("2024-01-01", 3, "O2", "2/1/2023", "C2", "Corporate", "P2", "Lamp", "01001", 20),
    ("2024-01-01", 4, "O3", "3/1/2023", "C2", "Corporate", "P2", "Lamp XL", "02002", 30),
    ("2024-01-01", 5, "O4", "4/1/2023", "C2", "Corporate", "P1", "Desk", None, 40),
    ("2024-02-01", 3, "O2", "2/1/2023", "C2", "Corporate", "P2", "Lamp", "01001", 20),
    ("2024-02-01", 6, "O2", "2/1/2023", "C2", "Corporate", "P1", "Desk", "01001", 50),
    ("2024-02-01", 7, "O5", "5/1/2023", "C1", "Home Office", "P1", "Desk", "01001", 60),
    ("2024-02-01", 8, "O6", "6/1/2023", "C3", "Consumer", "P3", "Pen", "03003", 70),
]


@pytest.fixture(scope="module")
def hand_folder(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("hand")
    rows = [(row_id, order, od, od, "Standard", cust, f"Name {cust}", seg, "XX", "Town", "State", postal,
             "East", prod, "Cat", "Sub", name, Decimal(sales), 1, Decimal("0.00"), Decimal("1.0000"),
             f"extract_{load.replace('-', '')}.csv", dt.date.fromisoformat(load))
            for load, row_id, order, od, cust, seg, prod, name, postal, sales in HAND_ROWS]
    schema = ("row_id bigint, order_id string, order_date string, ship_date string, ship_mode string, "
              "customer_id string, customer_name string, segment string, country string, city string, "
              "state string, postal_code string, region string, product_id string, category string, "
              "sub_category string, product_name string, sales decimal(12,3), quantity int, "
              "discount decimal(5,2), profit decimal(12,4), source_file string, load_date date")
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(folder / "retail_extract.parquet"))
    return str(folder)


def test_hand_case_mart(spark, hand_folder):
    summary = {r.load_date: r for r in mart.mart_warehouse_load(spark, hand_folder).collect()}
    first, second = summary[dt.date(2024, 1, 1)], summary[dt.date(2024, 2, 1)]
    assert (first.orders_added, int(first.sales_added)) == (6, 120)
    assert (second.lines_skipped_known_order, second.orders_added) == (2, 2)
    sales = mart.mart_sales(spark, hand_folder)
    assert (sales.count(), int(sales.agg({"sales": "sum"}).first()[0])) == (8, 250)
    opened = [r for r in mart.mart_customer_versions(spark, hand_folder).collect()
              if r.valid_from == dt.date(2024, 2, 1)]
    assert opened and all(r.valid_to == dt.date(9999, 12, 31) for r in opened)


def test_reports_read_mart_lines_without_joining_versions_again(spark, hand_folder):
    plan = mart.mart_orders(spark, hand_folder)._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan


def test_binding_lines_sorts_none_of_them(spark):
    from lakeforge.plans.warehouse import bind_current, bind_locations

    lines = spark.createDataFrame([("C1", dt.date(2024, 2, 1), "XX", "Ulm", "S", "01", "East")],
                                  "customer_id string, load_date date, country string, city string, state string, postal_code string, region string")
    versions = spark.createDataFrame([(7, "C1", dt.date(2024, 1, 1), None)], "customer_pk long, customer_id string, valid_from date, valid_to date")
    located = bind_locations(lines.union(lines.replace("Ulm", None, "city")))
    assert [r.location_pk is None for r in located.collect()] == [False, True]
    bound = bind_current(located, "customer_id", versions, customer_pk="customer_pk")
    assert [r.customer_pk for r in bound.collect()] == [7, 7]
    plan = bound._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "Sort " not in plan


def test_a_mart_load_takes_small_partitions(spark, hand_folder, monkeypatch):
    name, sizes = "spark.sql.adaptive.advisoryPartitionSizeInBytes", []
    monkeypatch.setattr(warehouse, "build_mart_sales", lambda wh: sizes.append(int(spark.conf.get(name))))
    warehouse.mart_warehouse(spark, hand_folder)
    assert sizes == [LOAD_PARTITION_BYTES]
