import base64
import datetime as dt
import hashlib

import numpy as np
import plain

from lakeforge.llm import embedding_duplicates, url_lists, warc


def test_archives_give_back_pages_and_refer_copies(spark, tmp_path):
    # Made-up pages: repeated, empty, missing and long payloads, and an address with a line break.
    rows = [(i, f"http://h{i % 3}.example/ü {i}", f"<p>{'text ' * (i % 7)}{i}</p>") for i in range(60)]
    rows += [(100 + i, None, "<p>same</p>") for i in range(9)] + [(200, "http://a/\r\nX: y", None), (201, "", ""), (202, "x", "é" * 300_000)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string").withColumnRenamed("url", "address")
    path = str(tmp_path / "archives")
    warc.write_archives(df, path, url="address", file_bytes=20_000)
    got = {r.page_id: r for r in warc.read_archives(spark, path).collect()}
    assert len(got) == len(rows)
    last = {}
    for page, _, html in rows:
        last[html or ""] = max(page, last.get(html or "", 0))
    for page, _, html in rows:
        r, payload, keeper = got[page], (html or "").encode(), last[html or ""]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert (r.record_type, r.refers_to) == (("response", None) if page == keeper else ("revisit", keeper))
        assert r.payload == (payload if page == keeper else None)


def test_archives_of_no_pages(spark, tmp_path):
    empty = spark.createDataFrame([], "page_id long, url string, html string")
    warc.write_archives(empty, str(tmp_path / "none"))
    assert warc.read_archives(spark, str(tmp_path / "none")).count() == 0


def test_linked_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 32))
    rows = [(i, (centres[i % 40] + rng.normal(size=32) * (0.05 if i % 3 else 0.3)).tolist(), i % 2) for i in range(600)]
    rows += [(1000 + i, (centres[0] * 10.0 ** i).tolist(), 0) for i in range(5)]
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [float("inf")] + [1.0] * 31, [None] + [1.0] * 31, [1.0, 2.0]]
    rows += [(2000 + i, v, 0) for i, v in enumerate(odd)] + [(3000, centres[0].tolist(), None)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    expected = plain.similar_vectors(rows, 0.98)
    got = {r.vec_id: (r.n_links, r.component_id) for r in embedding_duplicates.linked_vectors(df).collect()}
    assert got.keys() == expected.keys()
    links = sum(n for n, _ in expected.values())
    assert links > 1000 and 0.99 * links <= sum(n for n, _ in got.values()) <= links
    assert all(got[2000 + i] == (0, 2000 + i) for i in range(len(odd))) and got[3000] == (0, 3000)
    assert embedding_duplicates.linked_vectors(df.limit(0)).count() == 0


def test_equal_vectors_count_as_links_of_each_other(spark):
    rng = np.random.default_rng(6)
    same, near = rng.normal(size=16), rng.normal(size=16) * 0.01
    rows = [(i, same.tolist(), 0) for i in range(5000)] + [(5000 + i, (same + near).tolist(), 0) for i in range(3)]
    # An id that stands for two vectors ties their groups together.
    rows += [(6000, (-same).tolist(), 0), (6000, same.tolist(), 0), (6001, (-same).tolist(), 0), (7000, same[:5].tolist(), 1), (7001, same[:5].tolist(), 1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {(r.vec_id, r.n_links, r.component_id) for r in embedding_duplicates.linked_vectors(df).collect()}
    assert got == {*((i, 5003, 0) for i in range(5003)), (6000, 5003, 0), (6001, 1, 0), (7000, 1, 7000), (7001, 1, 7000)}


def test_vectors_of_every_length_link_with_their_like(spark):
    rng = np.random.default_rng(5)
    rows = [(0, rng.normal(size=80).tolist(), 0)]
    # Many pairs of near copies of one length, few of others, and a group that holds nothing else.
    for length, groups, size in ((32, 100, 2), (33, 1, 2), (3, 2, 2), (64, 1, 60), (1, 1, 2)):
        for centre in rng.normal(size=(groups, length)):
            rows += [(len(rows) + i, (centre + rng.normal(size=length) * 0.03 * abs(centre).mean()).tolist(), 0) for i in range(size)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: (r.n_links, r.component_id) for r in embedding_duplicates.linked_vectors(df).collect()}
    assert got == plain.similar_vectors(rows, 0.98)


def test_captures_are_judged_by_the_lists_of_their_day(spark):
    day = lambda n: dt.date(2024, 1, n)
    entries = spark.createDataFrame(
        [("spam", "bad.example", True, day(5)), ("spam", "bad.example", False, day(10)), ("spam", "BAD.example", True, day(20)),
         ("adult", "a.bad.example", True, day(1)), ("spam", None, True, day(1)), ("spam", "x.example", True, None)],
        "list string, domain string, listed boolean, at date")
    asked = [("http://a.bad.example/p", 4, ["adult"]), ("http://u@A.Bad.example:80/p", 5, ["adult", "spam"]),
             ("https://bad.example", 9, ["spam"]), ("https://bad.example", 10, []), ("https://bad.example/?q", 25, ["spam"]),
             ("https://notbad.example", 9, []), ("no address", 9, []), (None, 9, [])]
    captures = spark.createDataFrame([(i, u, day(d)) for i, (u, d, _) in enumerate(asked)], "page_id long, url string, fetched_at date")
    got = {r.page_id: r["_lists"] for r in url_lists.active_lists(captures, entries).collect()}
    assert got == {i: lists for i, (_, _, lists) in enumerate(asked)}
