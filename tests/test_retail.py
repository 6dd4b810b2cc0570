import pytest
from compare import assert_same, duckdb_rows

from lakeforge.plans import history, retail
from lakeforge.sources import extract

CASES = [
    (extract.extract_ingest, retail.EXTRACT_INGEST_SQL),
    (extract.extract_quarantine, retail.EXTRACT_QUARANTINE_SQL),
    (retail.monthly_sales_by_segment, retail.MONTHLY_SALES_BY_SEGMENT_SQL),
    (retail.top_products_per_region, retail.TOP_PRODUCTS_PER_REGION_SQL),
    (retail.customer_sales_totals, retail.CUSTOMER_SALES_TOTALS_SQL),
    (retail.new_customers_per_batch, retail.NEW_CUSTOMERS_PER_BATCH_SQL),
    (retail.sub_category_profit_percentiles, retail.SUB_CATEGORY_PROFIT_PERCENTILES_SQL),
    (retail.extract_width_violations, retail.EXTRACT_WIDTH_VIOLATIONS_SQL),
    (retail.replayed_lines, retail.REPLAYED_LINES_SQL),
    (retail.late_order_lines, retail.LATE_ORDER_LINES_SQL),
    (retail.customer_attribute_conflicts, retail.CUSTOMER_ATTRIBUTE_CONFLICTS_SQL),
    (retail.order_totals, retail.ORDER_TOTALS_SQL),
    (retail.ship_delay_by_mode, retail.SHIP_DELAY_BY_MODE_SQL),
    (history.monthly_sales_by_load, history.MONTHLY_SALES_BY_LOAD_SQL),
    (history.customer_cohort_retention, history.CUSTOMER_COHORT_RETENTION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("dataset", ["small", "odd"])
def test_retail_matches_reference_sql(spark, request, dataset, job, sql):
    folder = request.getfixturevalue(dataset)
    assert_same(job(spark, folder), folder, sql)


def test_ingest_accounts_for_every_row(spark, odd):
    store = extract.extract_store(spark, odd)
    _, total = duckdb_rows(odd, "SELECT count(*) FROM retail_extract")
    assert store.lines().count() + store.quarantine().count() == total[0][0]
    assert extract.extract_store(spark, odd).ingest(extract.read_table(spark, odd, "retail_extract")) == []


def test_distinct_customer_estimates(spark, odd):
    got = {r.month: r for r in retail.approx_distinct_customers_monthly(spark, odd).collect()}
    _, exact = duckdb_rows(odd, retail.KEPT_LINES_CTE + """
        SELECT CAST(date_trunc('month', order_date) AS DATE), count(DISTINCT customer_id), count(*)
        FROM kept GROUP BY 1""")
    assert len(got) == len(exact)
    for month, distinct, lines in exact:
        row = got[month]
        assert row.lines == lines
        if distinct <= 100:
            assert row.customers_estimate == distinct
        assert abs(row.customers_estimate - distinct) <= 0.05 * distinct


def test_sales_quantiles_within_rank_error(spark, odd):
    got = {r.category: r for r in retail.approx_sales_quantiles(spark, odd).collect()}
    _, exact = duckdb_rows(odd, retail.KEPT_LINES_CTE + """
        SELECT category, list(sales ORDER BY sales) FILTER (WHERE sales IS NOT NULL) FROM uniq GROUP BY 1""")
    for category, values in exact:
        values = values or []
        row = got[category]
        n = len(values)
        assert row.n == n
        for name, p in [("q50", 0.5), ("q90", 0.9), ("q99", 0.99)]:
            q = getattr(row, name)
            if n == 0:
                assert q is None
                continue
            target = -(-p * n // 1)
            ranks = [k + 1 for k, v in enumerate(values) if v == q]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_copies_are_picked_after_the_shuffle(spark, small):
    plan = _plan(retail.first_copies(retail.kept_lines(spark, small)))
    assert "WindowGroupLimit" not in plan[plan.index("Exchange"):]


def test_only_repeated_lines_are_compared(spark, small):
    plan = _plan(retail.replayed_lines(spark, small))
    assert "LeftSemi" in plan[plan.index("Expand"):]
