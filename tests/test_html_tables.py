"""HTML table extraction on hand-made pages covering the layouts seen in stored code pages."""

import datetime as dt


from tarmac.plans.cleaning import countries_from_pages
from tarmac.sources.html_tables import html_table_extract

# Made-up pages for the test; names and codes are invented.
PAGE_PLAIN = """<html><body><h1>Codes</h1>
<table id="a"><tr><th>COUNTRY</th><th>ISO CODES</th></tr>
<tr><td><a href="/c/1">P &amp; Q</a></td><td>
   PQ / PQR  </td></tr>
<tr><td>O&#39;Land</td><td>ol / olx</td></tr>
<tr><td>Empty Code</td><td></td></tr>
<tr><td>Blank Lead</td><td>?</td></tr>
</table><p>note</p><table><tr><th>Note</th></tr><tr><td>decoy</td></tr></table></body></html>"""

PAGE_THEAD = """<html><body><table>
<thead><tr><th>ISO CODES</th><th>COUNTRY</th></tr></thead>
<tbody><tr><td>XY / XYZ</td><td>Xland</td></tr></tbody></table></body></html>"""

PAGE_NONE = "<html><body><p>Service unavailable</p></body></html>"


def _pages(spark):
    t0 = dt.datetime(2024, 1, 1, 0, 0, 0)
    rows = [
        (1, "u/plain", t0, PAGE_PLAIN),
        (2, "u/thead", t0, PAGE_THEAD),
        (3, "u/none", t0, PAGE_NONE),
        (4, "u/thead", t0 - dt.timedelta(days=1), PAGE_PLAIN),  # older fetch of the same url
        (5, "u/twice", t0, PAGE_THEAD),
        (6, "u/twice", t0, PAGE_THEAD),  # same time: the larger page id wins
    ]
    return spark.createDataFrame(rows, "page_id long, url string, fetched_at timestamp, html string")


def test_extract_picks_first_table_and_named_cells(spark):
    got = html_table_extract(_pages(spark).where("page_id = 1"), ["COUNTRY", "ISO CODES", "MISSING"], keep=["page_id"])
    rows = [tuple(r) for r in got.orderBy("row_number").collect()]
    assert rows == [
        (1, 1, "P & Q", "PQ / PQR", None),
        (1, 2, "O'Land", "ol / olx", None),
        (1, 3, "Empty Code", "", None),
        (1, 4, "Blank Lead", "?", None),
    ]


def test_header_in_thead_and_page_without_table(spark):
    got = html_table_extract(_pages(spark).where("page_id in (2, 3)"), ["COUNTRY", "ISO CODES"], keep=["page_id"])
    assert [tuple(r) for r in got.collect()] == [(2, 1, "Xland", "XY / XYZ")]


def test_countries_from_latest_fetches(spark):
    got = sorted(tuple(r) for r in countries_from_pages(_pages(spark)).collect())
    assert got == sorted([
        ("P & Q", "PQ"), ("O'Land", "ol"), ("Empty Code", None), ("Blank Lead", None),
        ("Xland", "XY"),  # u/thead, latest fetch
        ("Xland", "XY"),  # u/twice, page 6 only
    ])


def test_no_python_in_plan(spark):
    plan = countries_from_pages(_pages(spark))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
