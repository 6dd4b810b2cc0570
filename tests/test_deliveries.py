import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
import warehouse_reference as ref

from lakeforge.plans import deliveries
from lakeforge.plans.warehouse import FACT_COLUMNS, published
from lakeforge.sources.delivered_csv import delivered_files, judged
from lakeforge.sources.extract import SOURCE_COLUMNS

HEADER = ",".join(SOURCE_COLUMNS)
# A made-up order line; each test changes some of its fields.
LINE = {"row_id": "1", "order_id": "O1", "order_date": "1/5/2023", "ship_date": "01-06-2023", "ship_mode": "First", "customer_id": "C1",
        "customer_name": "Ann", "segment": "Consumer", "country": "XX", "city": "Town", "state": "State", "postal_code": "01001",
        "region": "East", "product_id": "P1", "category": "Cat", "sub_category": "Sub", "product_name": "Desk", "sales": "10.0005",
        "quantity": "2", "discount": "0.10", "profit": "-1.005"}


def line(**changes):
    return ",".join({**LINE, **changes}.values())


def content(*lines, end="\n", header=HEADER):
    return end.join([header, *lines, ""]).encode("cp1252")


def judge(spark, *contents):
    day = dt.date(2024, 1, 1)
    files = spark.createDataFrame([(f"{i}.csv", day, None if c is None else bytearray(c)) for i, c in enumerate(contents)],
                                  "file_name string, load_date date, content binary")
    return [r for _, r in sorted((int(r.file_name[:-4]), r) for r in judged(files).collect())]


def test_values_of_a_sound_file(spark):
    quoted = '"Ann ""A"" – Lee,\r\nJr. €"'
    for end in ("\n", "\r\n"):
        found, = judge(spark, content(line(customer_name=quoted, ship_date="", segment='""', postal_code=" 01 "), line(row_id="2"), end=end))
        first, second = found.lines
        assert found.faults == [] and second.row_id == 2 and second.ship_date == dt.date(2023, 1, 6)
        assert (first.customer_name, first.segment, first.postal_code) == ('Ann "A" – Lee,\r\nJr. €', "", " 01 ")
        assert (first.order_date, first.ship_date) == (dt.date(2023, 1, 5), None)
        assert (first.sales, first.profit) == (Decimal("10.001"), Decimal("-1.01"))


@pytest.mark.parametrize("changes,column,fault", [
    ({"order_date": "2/30/2023"}, "order_date", "bad_date"), ({"ship_date": "2023-01-05"}, "ship_date", "bad_date"),
    ({"order_date": "1/5/23"}, "order_date", "bad_date"), ({"ship_date": '""'}, "ship_date", "bad_date"),
    ({"quantity": "3000000000"}, "quantity", "bad_number"), ({"quantity": "2.0"}, "quantity", "bad_number"),
    ({"sales": "1234567890.1"}, "sales", "bad_number"), ({"sales": "999999999.9995"}, "sales", "bad_number"),
    ({"discount": "1000"}, "discount", "bad_number"), ({"profit": "1e3"}, "profit", "bad_number"), ({"row_id": "one"}, "row_id", "bad_number"),
    ({"segment": "é" * 51}, "segment", "too_long"), ({"product_name": "x" * 201}, "product_name", "too_long")])
def test_a_value_that_does_not_fit_refuses_the_file(spark, changes, column, fault):
    found, = judge(spark, content(line(), line(**changes)))
    assert found.lines == []
    assert [tuple(f) for f in found.faults] == [(2, column, fault, changes[column].strip('"'))]


def test_broken_files_are_refused_and_limits_are_kept(spark):
    widest = line(segment="é" * 50, customer_name="x" * 100, sales="999999999.9994", order_date="12-31-9999")
    found = judge(spark, content(line(), line(city='"Town')), content(line(), line() + ",x", line(profit="1,2")), 
                  content(line()).replace(b"Town", b"T\x81wn"), content(line(), header="a?").replace(b"?", b"\x9d"), content(widest), content(), b"", None, content(line(), "", line()))
    assert [[(f.record, f.fault) for f in r.faults] for r in found] == [
        [(None, "open_quote")], [(2, "field_count"), (3, "field_count")], [(1, "bad_byte")], [(0, "bad_byte")], [], [], [], [], [(2, "field_count")]]
    assert [len(r.lines) for r in found] == [0, 0, 0, 0, 1, 0, 0, 0, 0]


@pytest.mark.parametrize("dataset", ["small", "odd"])
def test_audit_and_fault_list_agree(spark, request, dataset):
    folder = request.getfixturevalue(dataset)
    audit = {r.file_name: r for r in deliveries.csv_file_audit(spark, folder).collect()}
    faulty = {r.file_name for r in deliveries.csv_fault_list(spark, folder).collect()}
    assert {n for n, r in audit.items() if not r.loaded} == faulty == {n for n, r in audit.items() if r.reason}
    assert all(r.lines == 0 and r.sales is None for r in audit.values() if not r.loaded)


def facts(df):
    return Counter(tuple(r)[1:] for r in df.select(*FACT_COLUMNS).collect())


def test_fact_table_from_csv_equals_a_plain_load(spark, small):
    files = judged(spark.read.parquet(f"{small}/extract_csv.parquet")).collect()
    lines = [{**r.asDict(), "load_date": f.load_date, "source_file": f.file_name} for f in files for r in f.lines]
    keys = ["row_id", "order_id", "customer_id", "product_id", "order_date"]
    customers, products, locations, orders = ref.load([r for r in lines if all(r[k] is not None for k in keys)], "star")
    expected = Counter()
    for o in orders:
        if None not in (o["c"], o["p"], o["l"]) and customers[o["c"]]["is_current"] and products[o["p"]]["is_current"]:
            row = {**customers[o["c"]], **products[o["p"]], **locations[o["l"]], **o, "date_sk": int(o["order_date"].strftime("%Y%m%d"))}
            expected[tuple(row[c] for c in FACT_COLUMNS[1:])] += 1
    got = facts(deliveries.csv_warehouse_load(spark, small))
    assert got == expected and got


def test_late_and_mended_files_give_the_same_warehouse(spark, tmp_path):
    def deliver(source, day, name, *lines):
        folder = tmp_path / source / f"load_date=2024-0{day}-01"
        folder.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content(*lines))

    def load(source):
        wh, store = deliveries.csv_warehouse(spark, delivered_files(spark, str(tmp_path / source)), str(tmp_path / source))
        return facts(published(wh, "fact_sales")), wh.applied["run"], store

    first = (1, "a.csv", line(), line(row_id="2", order_id="O2", customer_id="C2"))
    second = (2, "b.csv", line(row_id="3", order_id="O3", segment="Corporate"), line(row_id="4", order_id="O4", customer_id=""))
    third = (3, "c.csv", line(row_id="5", order_id="O5", customer_id="C2", segment="Corporate"), line(row_id="6", order_id="O6"))
    for delivery in (first, second, third):
        deliver("whole", *delivery)
    expected, _, store = load("whole")
    assert sum(expected.values()) == 2 and store.quarantine().count() == 1
    deliver("late", *first)
    deliver("late", 2, "b.csv", line(sales="ten"))
    load("late")
    deliver("late", *third)
    before, run, store = load("late")
    assert before != expected and store.files_by_date().keys() == {"2024-01-01", "2024-03-01"}
    assert load("late")[:2] == (before, run)
    # The refused file comes again, mended, after a later load date was applied.
    deliver("late", *second)
    after, later, _ = load("late")
    assert (after, later) == (expected, run + 1) and load("late")[:2] == (after, later)
