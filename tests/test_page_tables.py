"""Table rows of pages made up for the tests: nesting, entities, broken and very deep pages."""

from __future__ import annotations

from datetime import datetime

from regfin.functions.html import table_rows
from regfin.operators import extract as ex

AT = datetime(2026, 6, 1)
PAGES = "enterprise_number string, source string, page int, status int, body string, fetched_at timestamp"

NESTED = """<TABLE class="table"><tr><th>Head</th><th>&nbsp; Two </th></tr>
<tr><td>a<b> b </b> c</td><td><table><tr><td>in&eacute;r</td><td></td></tr><TR><TD>x &lt; y</TD><td>2</td><td>3</td></TR></table></td>
<td>end <A HREF="/p?a=1&amp;b=2">link</A><a href="/second">s</a></td></tr></TABLE><table></table>
<p>gap</p><table><tr><td>last</td></tr></table>"""


def test_rows_belong_to_their_innermost_table():
    assert list(table_rows(NESTED)) == [
        (1, 1, ["Head", "Two"], None),
        (1, 2, ["abc", "inérx < y23", "endlinks"], "/p?a=1&b=2"),
        (2, 1, ["inér", ""], None), (2, 2, ["x < y", "2", "3"], None), (4, 1, ["last"], None)]


def test_links_of_inner_tables_and_empty_links():
    page = "<table><tr><td><table><tr><td><a name=x>no</a></td></tr><tr><td><a href=''>e</a></td></tr></table><a href=late>l</a></td></tr></table>"
    assert [(r[0], r[1], r[3]) for r in table_rows(page)] == [(1, 1, ""), (2, 1, None), (2, 2, "")]


def test_broken_pages_do_not_fail():
    whole = "<table><tr><td>a</td><td>b</td></tr><tr><td>c &amp; d</td></tr></table>"
    first = whole.index("</tr>") + len("</tr>")
    for cut in range(len(whole)):
        rows = [r[2] for r in table_rows(whole[:cut])]
        assert len(rows) <= 2 and (cut < first or rows[0] == ["a", "b"]), "rows before the cut are whole"
    for text in (None, "", "<![if x", "<!x <table><tr><td>", "</td></tr></table>", "<tr><td>no table</td></tr>", "{\"json\": 1}"):
        list(table_rows(text))
    unclosed = "<table><tr><td>a<td>b<tr><td>c</table>"
    assert [r[2] for r in table_rows(unclosed)] == [["a", "b"], ["c"]]


def test_very_deep_pages():
    n = 100_000
    rows = list(table_rows("<table><tr><td>" * n + "x" + "</td></tr></table>" * n))
    assert len(rows) == n and rows[0] == (1, 1, ["x"], None) and rows[-1] == (n, 1, ["x"], None)
    open_tags = "<table>" + "<b>" * n + "<tr><td>x</td></tr></i>" * 2000 + "</table>"
    assert len(list(table_rows(open_tags))) == 2000


def test_page_tables_and_officers(spark):
    late = datetime(2026, 7, 1)
    pages = spark.createDataFrame([
        ("e", "register", 1, 200, NESTED, AT), ("e", "register", 1, 200, NESTED, AT), ("e", "register", 1, 200, NESTED, late),
        ("e", "publications", 1, 500, NESTED, AT), ("e", "deeds", 1, 200, NESTED, AT), ("f", "accounts_html", 2, 200, None, AT)], PAGES)
    rows = ex.page_tables(pages).collect()
    assert len(rows) == 10 and {r["fetched_at"] for r in rows} == {AT, late}
    assert sorted((r["table_no"], r["row_no"], r["cells"][0]) for r in rows if r["fetched_at"] == late) == [
        (1, 1, "Head"), (1, 2, "abc"), (2, 1, "inér"), (2, 2, "x < y"), (4, 1, "last")]
    # Rows of the inner table count once, though two tables hold them.
    officers = ex.officers_from_table(pages).collect()
    assert [(r["position"], r["depuis"]) for r in sorted(officers, key=lambda r: r["position"])][1:] == [(2, "3")]


def test_accounts_clauses(spark):
    table = "<table><tr><th>y</th></tr><tr><td>{}</td><td>m07-f</td><td>NL</td><td>x</td></tr><tr><td>2017</td><td>MC1</td><td>FR</td></tr></table>"
    pages = spark.createDataFrame([
        # Only a consolidated record: the HTML page counts, the latest one whatever its number.
        ("e", "accounts", 1, 200, '[{"modelCode": "mc02", "year": 2020, "language": "FR"}]', AT),
        ("e", "accounts_html", 1, 200, table.format(2018), AT), ("e", "accounts_html", 2, 200, table.format(2019), datetime(2026, 7, 1)),
        ("f", "statutes", 1, 200, '[{"title": "t"}, {"date": null, "depositDate": "2020", "type": "x"}]', AT)], PAGES)
    got = [(r["enterprise_number"], r["year"], r["has_pdf"], r["has_csv"], r["origin"]) for r in ex.annual_accounts(pages).collect()]
    assert got == [("e", 2019, True, False, "html")]
    listed = ex.statute_listing(pages).orderBy("position").collect()
    assert [(r["date"], r["type"], r["description"]) for r in listed] == [("N/A", "N/A", "t"), ("2020", "x", "N/A")]
