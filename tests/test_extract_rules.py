import datetime as dt
import tempfile
from decimal import Decimal

import pytest

from lakeforge.sources.extract import SOURCE_COLUMNS, ExtractStore, kept_lines, quarantined_lines, typed_extract, validate


def _row(row_id, order_date, ship_date, order_id="O1", customer_id="C1", product_id="P1", name="Ann Lee "):
    # Made-up extract row for the test; only the validated fields vary.
    return (row_id, order_id, order_date, ship_date, "First", customer_id, name, "Consumer", "XX", "Town",
            "State", "01001", "East", product_id, "Cat", "Sub", "Desk – “Oak”", Decimal("1.500"), 2,
            Decimal("0.10"), Decimal("0.2500"), "f1.csv", dt.date(2024, 1, 2))


SCHEMA = ", ".join(f"{c} string" if c not in ("row_id", "sales", "quantity", "discount", "profit") else
                   {"row_id": "row_id bigint", "sales": "sales decimal(12,3)", "quantity": "quantity int",
                    "discount": "discount decimal(5,2)", "profit": "profit decimal(12,4)"}[c]
                   for c in SOURCE_COLUMNS) + ", source_file string, load_date date"


@pytest.fixture(scope="module")
def validated(spark):
    rows = [
        _row(1, "1/5/2023", "1/6/2023"),
        _row(2, "01/05/2023", None),
        _row(3, "2/29/2024", "3/1/2024"),
        _row(4, "2/30/2023", "3/1/2023"),
        _row(5, "2023-02-30", None),
        _row(6, "31/12/2023", None),
        _row(7, "N/A", None),
        _row(8, "", None),
        _row(9, None, None),
        _row(10, "1/5/2023", "TBD"),
        _row(11, "1/5/2023", ""),
        _row(None, "1/5/2023", None),
        _row(13, "bad", None, customer_id=None),
        _row(14, "1/5/23", None),
    ]
    return validate(typed_extract(spark.createDataFrame(rows, SCHEMA))).cache()


def test_rules_in_order(validated):
    reasons = {r.row_id: r.reason for r in quarantined_lines(validated).collect()}
    assert reasons == {4: "bad_order_date", 5: "bad_order_date", 6: "bad_order_date", 7: "bad_order_date",
                       8: "bad_order_date", 9: "bad_order_date", 10: "bad_ship_date", 11: "bad_ship_date",
                       None: "missing_key", 13: "missing_key", 14: "bad_order_date"}


def test_kept_lines_are_typed_and_untouched(validated):
    kept = {r.row_id: r for r in kept_lines(validated).collect()}
    assert set(kept) == {1, 2, 3}
    assert kept[1].order_date == dt.date(2023, 1, 5) and kept[1].ship_date == dt.date(2023, 1, 6)
    assert kept[2].order_date == dt.date(2023, 1, 5) and kept[2].ship_date is None
    assert kept[3].order_date == dt.date(2024, 2, 29)
    assert kept[1].customer_name == "Ann Lee " and kept[1].product_name == "Desk – “Oak”"


def test_quarantine_keeps_raw_dates(validated):
    bad = {r.row_id: r for r in quarantined_lines(validated).collect()}
    assert bad[7].raw_order_date == "N/A" and bad[10].raw_ship_date == "TBD" and bad[8].raw_order_date == ""


def test_ingest_keeps_no_copy_of_the_source(spark, monkeypatch):
    # Made-up extract rows for the test: two good lines and one without a date.
    raw = spark.createDataFrame([_row(1, "1/5/2023", None), _row(2, "1/6/2023", None), _row(3, None, None)], SCHEMA)
    monkeypatch.setattr(type(raw), "persist", lambda *_: pytest.fail("a copy of the source fills the executors' disks"))
    writers = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    store = ExtractStore(spark, tempfile.mkdtemp(prefix="ingest-"))
    assert store.ingest(raw) == ["f1.csv"] and store.ingest(raw) == []
    assert sorted(r.row_id for r in store.lines().collect()) == [1, 2]
    assert [r.row_id for r in store.quarantine().collect()] == [3]
    assert (store.records()["f1.csv"]["lines_read"], store.records()["f1.csv"]["lines_rejected"]) == (3, 1)
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == writers
