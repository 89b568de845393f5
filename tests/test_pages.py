"""Page extraction checked against a brute-force DOM walk with html.parser."""

from __future__ import annotations

import json
import os
from datetime import datetime
from html.parser import HTMLParser

import pyarrow.parquet as pq

from regfin.operators import extract as ex
from tests.conftest import data_root


class Dom(HTMLParser):
    """Elements in document order with their text, and table/row/cell structure."""

    def __init__(self):
        super().__init__()
        self.stack, self.elements = [], []

    def handle_starttag(self, tag, attrs):
        el = {"tag": tag, "attrs": dict(attrs), "text": [], "children": []}
        if self.stack:
            self.stack[-1]["children"].append(el)
        self.elements.append(el)
        if tag not in ("meta", "input", "br", "img"):
            self.stack.append(el)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i]["tag"] == tag:
                del self.stack[i:]
                break

    def handle_data(self, data):
        for el in self.stack:
            el["text"].append(data)


def text(el):
    return "".join(el["text"]).strip()


def find_all(el, tag):
    out = []
    for c in el["children"]:
        if c["tag"] == tag:
            out.append(c)
        out.extend(find_all(c, tag))
    return out


def parse(body):
    d = Dom()
    d.feed(body)
    return d.elements


def brute_officers(body):
    els = parse(body)
    rows = [tr for t in els if t["tag"] == "table" and "table" in t["attrs"].get("class", "").split()
            for tr in find_all(t, "tr")]
    out = []
    for tr in rows[1:]:
        tds = find_all(tr, "td")
        if len(tds) >= 3:
            out.append((text(tds[0]), text(tds[1]), text(tds[2])))
    return out


def brute_publication_rows(body, host):
    out = []
    for t in [e for e in parse(body) if e["tag"] == "table"]:
        for tr in find_all(t, "tr")[1:]:
            tds = find_all(tr, "td")
            if len(tds) >= 3 and any(ch.isdigit() for ch in text(tds[0])):
                links = [a for a in find_all(tr, "a") if "href" in a["attrs"]]
                link = links[0]["attrs"]["href"] if links else ""
                if link.startswith("/"):
                    link = host + link
                out.append((text(tds[0]), text(tds[1]), text(tds[2]), link))
    return out


def brute_after_heading(body, keywords, min_cells):
    els = parse(body)
    anchor = next((i for i, e in enumerate(els) if e["tag"] in ex.html.ANCHOR_TAGS
                   and any(k in text(e).lower() for k in keywords)), None)
    if anchor is None:
        return []
    table = next((e for e in els[anchor + 1:] if e["tag"] == "table"), None)
    if table is None:
        return []
    out = []
    for tr in find_all(table, "tr")[1:]:
        tds = [text(td) for td in find_all(tr, "td")]
        if len(tds) >= min_cells and tds[0]:
            out.append(tuple((tds + ["", "", ""])[:3]))
    return out


def pages_pdf():
    return pq.read_table(os.path.join(data_root(), "sf0.01", "landed_pages.parquet")).to_pandas()


def latest_register(pdf):
    reg = pdf[(pdf.source == "register") & (pdf.status == 200)]
    return reg.sort_values("fetched_at").groupby("enterprise_number").tail(1)


def test_officers_match_brute_force(spark, sf01):
    pdf = pages_pdf()
    want = sorted((r.enterprise_number, i + 1, *o) for r in latest_register(pdf).itertuples()
                  for i, o in enumerate(brute_officers(r.body or "")))
    got = sorted(tuple(r) for r in ex.officers_from_table(spark.read.parquet(f"{sf01}/landed_pages.parquet"))
                 .collect())
    assert got == want and got


def test_headings_match_brute_force(spark, sf01):
    pdf = pages_pdf()
    pages = spark.read.parquet(f"{sf01}/landed_pages.parquet")
    for fn, kws, n in ((ex.officers_after_heading, ex.OFFICER_KEYWORDS, 1), (ex.entity_links, ex.LINK_KEYWORDS, 2)):
        want = sorted((r.enterprise_number, i + 1, *o) for r in latest_register(pdf).itertuples()
                      for i, o in enumerate(brute_after_heading(r.body or "", kws, n)))
        got = sorted(tuple(r) for r in fn(pages).collect())
        assert got == want


def test_publications_match_brute_force(spark, sf01):
    pdf = pages_pdf()
    pub = pdf[pdf.source == "publications"].sort_values("fetched_at").groupby(
        ["enterprise_number", "page"]).tail(1)
    want = []
    for ent, g in pub.groupby("enterprise_number"):
        by_page = {r.page: r for r in g.itertuples()}
        for p in (1, 2, 3):
            r = by_page.get(p)
            rows = brute_publication_rows(r.body, ex.GAZETTE_HOST) if r is not None and r.status == 200 else []
            if not rows:
                break
            want += [(ent, p, i + 1, *row) for i, row in enumerate(rows)]
    got = sorted(tuple(r) for r in ex.legal_publications(spark.read.parquet(f"{sf01}/landed_pages.parquet"))
                 .collect())
    assert got == sorted(want)


def page_rows(spark, rows):
    return spark.createDataFrame(rows, "enterprise_number string, source string, page int, status int, "
                                       "body string, fetched_at timestamp")


def test_malformed_pages_give_no_rows(spark):
    t = datetime(2026, 6, 1)
    pages = page_rows(spark, [
        ("e", "register", 1, 200, "<html><table class='table'><tr><td>a", t),
        ("e", "deposits", 1, 200, '{"content": [{"id": "1"', t),
        ("e", "statutes", 1, 200, "<html>not json</html>", t),
        ("e", "deeds", 1, 200, None, t),
        ("e", "accounts", 1, 500, None, t)])
    assert ex.officers_from_table(pages).count() == 0
    assert ex.statute_listing(pages).count() == 0
    assert ex.completed_statutes(pages).count() == 0
    assert ex.annual_accounts(pages).count() == 0


def test_deed_paging_stops(spark):
    t = datetime(2026, 6, 1)

    def page(n, items, total=7):
        return json.dumps({"totalItems": total, "statutes": [
            {"documentId": f"d{n}{i}", "deedDate": "20200101", "documentStatus": "DONE" if i else "PENDING",
             "documentTitle": "x"} for i in range(items)]})

    pages = page_rows(spark, [("e", "deeds", 1, 200, page(1, 5), t), ("e", "deeds", 2, 200, page(2, 5), t),
                              ("e", "deeds", 3, 200, page(3, 5), t),
                              ("f", "deeds", 1, 200, page(1, 2), t), ("f", "deeds", 2, 200, "oops", t),
                              ("f", "deeds", 3, 200, page(3, 2), t)])
    got = sorted((r.enterprise_number, r.document_id) for r in ex.completed_statutes(pages).collect())
    assert got == [("e", f"d{p}{i}") for p in (1, 2) for i in range(1, 5)] + [("f", "d11")]


def test_accounts_shapes_and_selection(spark):
    t = datetime(2026, 6, 1)
    body = json.dumps({"items": [
        {"modelCode": "m07-f", "year": 2020, "lang": "NL", "pdfUrl": "/a.pdf", "csvUrl": ""},
        {"modelCode": "m07-f", "exerciseYear": 2020, "language": "fr", "pdfUrl": "", "csvUrl": "/a.csv"},
        {"modelCode": "MC01", "year": 2021, "language": "FR"},
        {"modelCode": "m07-f", "year": 2019, "language": "DE"}]})
    html_body = ("<table><tr><th>Année</th></tr></table><table><tr><th>y</th></tr>"
                 "<tr><td>2018</td><td>m07-f</td><td>FR</td><td>2018-12-31</td></tr></table>")
    pages = page_rows(spark, [("e", "accounts", 1, 200, body, t), ("g", "accounts", 1, 200, "[]", t),
                              ("g", "accounts_html", 1, 200, html_body, t)])
    got = sorted((r.enterprise_number, r.year, r.language, r.has_pdf, r.has_csv, r.origin, r["rank"])
                 for r in ex.annual_accounts(pages).collect())
    assert got == [("e", 2019, "DE", False, False, "json", 2), ("e", 2020, "fr", False, True, "json", 1),
                   ("g", 2018, "FR", True, False, "html", 1)]
