"""Brute-force versions of the star and mart loads, in plain Python, for small inputs.

Each batch is applied row by row, literally following the load rules, so the
Spark jobs can be compared with an independent implementation.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

CUST = ["customer_name", "segment"]
PROD = ["category", "sub_category", "product_name"]
LOC = ["country", "city", "state", "postal_code", "region"]
ORDER = ["order_id", "order_date", "ship_date", "ship_mode", "sales", "quantity", "discount", "profit"]


def _nulls_first(value):
    return (value is not None, value if value is not None else "")


def _plain(a, b) -> bool:
    return a is not None and b is not None and a == b


def _round2(x):
    return None if x is None else Decimal(x).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def load(lines: list[dict], kind: str):
    """Apply all batches; return (customers, products, locations, orders) as lists of dicts."""
    open_end = dt.date(9999, 12, 31) if kind == "mart" else None
    by_date = defaultdict(list)
    for r in lines:
        by_date[r["load_date"]].append(r)
    customers, products, locations, orders = [], [], [], []
    stored_keys, stored_order_ids = set(), set()

    def add_versions(store, id_col, attrs, batch, load_date):
        seen = set()
        for r in batch:
            t = (r[id_col], *[r[a] for a in attrs])
            if t not in seen:
                seen.add(t)
                store.append({id_col: t[0], **dict(zip(attrs, t[1:])), "valid_from": load_date,
                              "valid_to": None, "is_current": True})

    def apply(store, id_col, attrs, staged, load_date, end):
        for bid, tup in staged.items():
            for v in store:
                if v[id_col] == bid and v["is_current"] and tuple(v[a] for a in attrs) != tup:
                    v["valid_to"] = load_date - dt.timedelta(days=1)
                    v["is_current"] = False
            if not any(v[id_col] == bid and v["is_current"] and tuple(v[a] for a in attrs) == tup for v in store):
                store.append({id_col: bid, **dict(zip(attrs, tup)), "valid_from": load_date,
                              "valid_to": end, "is_current": True})

    for i, load_date in enumerate(sorted(by_date)):
        batch = [dict(r, profit=_round2(r["profit"])) for r in by_date[load_date]]
        if i == 0:
            add_versions(customers, "customer_id", CUST, batch, load_date)
            add_versions(products, "product_id", PROD, batch, load_date)
        else:
            staged_c = {}
            for r in batch:
                rank = (r["order_date"], r["row_id"])
                cur = staged_c.get(r["customer_id"])
                tup = tuple(r[a] for a in CUST)
                if (cur is None or rank > cur[0]
                        or (rank == cur[0] and [_nulls_first(x) for x in tup] < [_nulls_first(x) for x in cur[1]])):
                    staged_c[r["customer_id"]] = (rank, tup)
            apply(customers, "customer_id", CUST, {k: v[1] for k, v in staged_c.items()}, load_date, open_end)
            staged_p = {}
            for r in batch:
                tup = tuple(r[a] for a in PROD)
                cur = staged_p.get(r["product_id"])
                if cur is None or [_nulls_first(x) for x in tup] < [_nulls_first(x) for x in cur]:
                    staged_p[r["product_id"]] = tup
            apply(products, "product_id", PROD, staged_p, load_date, None)
        seen = set()
        for r in batch:
            t = tuple(r[c] for c in LOC)
            if t in seen:
                continue
            seen.add(t)
            if i == 0 or not any(all(_plain(a, b) for a, b in zip(t, (l[c] for c in LOC))) for l in locations):
                locations.append({**dict(zip(LOC, t)), "load_date": load_date})

        cust_by_id, prod_by_id = defaultdict(list), defaultdict(list)
        for k, v in enumerate(customers):
            cust_by_id[v["customer_id"]].append(k)
        for k, v in enumerate(products):
            prod_by_id[v["product_id"]].append(k)

        def loc_matches(r):
            return [k for k, l in enumerate(locations) if all(_plain(r[c], l[c]) for c in LOC)]

        new_rows, new_keys = [], set()
        for r in batch:
            if kind == "star" and i == 0:
                cs = [k for k in cust_by_id[r["customer_id"]]
                      if all(_plain(r[a], customers[k][a]) for a in ["customer_id", *CUST])] or [None]
                ps = [k for k in prod_by_id[r["product_id"]]
                      if all(_plain(r[a], products[k][a]) for a in ["product_id", *PROD])] or [None]
                ls = loc_matches(r) or [None]
            else:
                if kind == "mart" and i > 0 and r["order_id"] in stored_order_ids:
                    continue
                current_only = i > 0
                cs = [k for k in cust_by_id[r["customer_id"]] if customers[k]["is_current"] or not current_only]
                ps = [k for k in prod_by_id[r["product_id"]] if products[k]["is_current"] or not current_only]
                ls = loc_matches(r)
            for c in cs:
                for p in ps:
                    for l in ls:
                        row = (*[r[o] for o in ORDER], c, p, l)
                        if kind == "star" and i == 0:
                            if row in new_keys:
                                continue
                            new_keys.add(row)
                        elif kind == "star" and all(x is not None for x in row):
                            if row in stored_keys or row in new_keys:
                                continue
                            new_keys.add(row)
                        new_rows.append(row)
        for row in new_rows:
            if all(x is not None for x in row):
                stored_keys.add(row)
            orders.append({**dict(zip(ORDER, row[:8])), "c": row[8], "p": row[9], "l": row[10],
                           "load_date": load_date})
            stored_order_ids.add(row[0])
    return customers, products, locations, orders


def bound_order_tuples(customers, products, locations, orders) -> list[tuple]:
    """Order lines with bound attributes, as comparable tuples."""
    out = []
    for o in orders:
        c = customers[o["c"]] if o["c"] is not None else None
        p = products[o["p"]] if o["p"] is not None else None
        loc = locations[o["l"]] if o["l"] is not None else None
        out.append((*[o[k] for k in ORDER],
                    *(tuple(c[k] for k in ["customer_id", *CUST, "valid_from"]) if c else (None,) * 4),
                    *(tuple(p[k] for k in ["product_id", *PROD, "valid_from"]) if p else (None,) * 5),
                    *(tuple(loc[k] for k in LOC) if loc else (None,) * 5)))
    return out
