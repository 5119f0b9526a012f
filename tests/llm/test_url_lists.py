import time
from datetime import date, datetime

from meterflow.llm import url_lists
from tests.llm.texts import with_clashing_columns

# Made-up list entries: (list, address, dated, blocked).
ENTRIES = [
    ("spam", "Bad.example", "2020-01-10", True), ("spam", "bad.example", "2021-06-01", False), ("spam", "bad.example", "2023-02-01", True),
    ("spam", "http://www.site.example/ads/", "2021-01-01", True), ("own", "www.site.example/ads/good", "2021-01-01", False),
    ("a", "both.example", "2021-01-01", True), ("b", "both.example", "2021-01-01", False),
    ("a", "day.example", "2021-01-01", False), ("a", "day.example", "2021-01-01", True), (None, "null.example", "2021-01-01", True),
    ("a", None, "2021-01-01", True), ("a", "undated.example", None, True), ("a", "", "2021-01-01", True),
]
CASES = [
    ("http://bad.example/x", "2020-01-09 23:59:59", False, None), ("http://bad.example/x", "2020-01-10 00:00:00", True, "2020-01-10"),
    ("https://sub.BAD.example:8080?q=/", "2021-05-31 12:00:00", True, "2020-01-10"), ("//bad.example", "2021-06-01 00:00:00", False, "2021-06-01"),
    ("http://bad.example/", "2024-12-31 10:00:00", True, "2023-02-01"), ("http://notbad.example/", "2024-01-01 10:00:00", False, None),
    ("http://www.site.example/ads/x/y.html", "2022-01-01 10:00:00", True, "2021-01-01"), ("http://www.site.example/adsense", "2022-01-01 10:00:00", False, None),
    ("http://u:p@www.site.example/ads/good/1", "2022-01-01 10:00:00", False, "2021-01-01"), ("http://both.example", "2022-01-01 10:00:00", True, "2021-01-01"),
    ("http://day.example", "2022-01-01 10:00:00", True, "2021-01-01"), ("http://null.example", "2022-01-01 10:00:00", True, "2021-01-01"),
    ("http://undated.example", "2022-01-01 10:00:00", False, None), (None, "2022-01-01 10:00:00", False, None), ("http://bad.example", None, False, None),
    ("", "2022-01-01 10:00:00", False, None), ("not a url", "2022-01-01 10:00:00", False, None),
]


def test_captures_meet_the_entry_that_held(spark):
    entries = spark.createDataFrame([(a, b, c and date.fromisoformat(c), d) for a, b, c, d in ENTRIES], "list string, address string, dated date, blocked boolean")
    rows = [(k, u, t and datetime.fromisoformat(t)) for k, (u, t, _, _) in enumerate(CASES)]
    captures = with_clashing_columns(spark.createDataFrame(rows + rows[:1], "page_id long, url string, fetched_at timestamp_ntz"), "list", "address", "year")
    got = sorted((r["page_id"], r["blocked"], r["listed_on"]) for r in url_lists.filter_captures(captures, entries).collect() if r["page_id"])
    assert got == [(k, b, d and date.fromisoformat(d)) for k, (_, _, b, d) in enumerate(CASES) if k]
    assert url_lists.filter_captures(captures, entries).where("page_id = 0").count() == 2
    assert url_lists.filter_captures(captures, entries.where("false")).where("blocked").count() == 0
    assert url_lists.filter_captures(captures.where("false"), entries).count() == 0


def test_runs_no_python(spark):
    entries = spark.createDataFrame([("a", "x.example", date(2021, 1, 1), True)], "list string, address string, dated date, blocked boolean")
    captures = spark.createDataFrame([(1, "http://x.example", datetime(2022, 1, 1))], "page_id long, url string, fetched_at timestamp_ntz")
    plan = url_lists.filter_captures(captures, entries)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_very_long_addresses_are_looked_up_quickly(spark):
    entries = spark.createDataFrame([("a", "x.example/a/b", date(2021, 1, 1), True), ("a", "deep.example", date(2021, 1, 1), True)],
                                    "list string, address string, dated date, blocked boolean")
    urls = ["http://x.example/a/b/" + "c/" * 500_000, "http://x.example/" + "/" * 1_000_000 + "q", "http://" + "s." * 500_000 + "deep.example/",
            "http://x.example/a?" + "?" * 1_000_000 + "\n", "http://x.example/a/b" + "/" * 1_000_000]
    captures = spark.createDataFrame([(k, u, datetime(2022, 1, 1)) for k, u in enumerate(urls)], "page_id long, url string, fetched_at timestamp_ntz")
    begun = time.time()
    got = dict(url_lists.filter_captures(captures, entries).select("page_id", "blocked").collect())
    assert got == {0: True, 1: False, 2: True, 3: False, 4: True} and time.time() - begun < 20
