"""Records extracted from landed pages ``(enterprise_number, source, page,
status, body, fetched_at)``: officers, entity links, publications, statutes,
deeds and annual-account lists.

Every parse is a column expression over the page body (an HTML page as an
array of tables, or ``from_json``), so malformed pages simply yield no rows. Cross-page logic
(stop rules, first non-empty list) aggregates small per-page summaries, never
the bodies themselves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regfin.functions import html
from regfin.functions.text import strip_ws
from regfin.operators.common import best_per_key, language_rank
from regfin.operators.collection import eligible_deposits

OFFICER_KEYWORDS = ("fonct", "mandataire", "bestuurder", "kwaliteit")
LINK_KEYWORDS = ("lien", "link", "verbinding", "relat")
GAZETTE_HOST = "https://www.ejustice.just.fgov.be"


def latest_pages(pages: DataFrame, source: str, found: Column, ok_only: bool = False) -> DataFrame:
    """One row per (enterprise, page) of a source: its latest fetch (exact
    copies collapse), with ``found``, what was read from its body. Pages are
    read before the pick, so bodies never move between tasks. With ``ok_only``
    only status-200 fetches compete."""
    p = pages.filter(F.col("source") == source)
    if ok_only:
        p = p.filter(F.col("status") == 200)
    return best_per_key(p.withColumn("found", found), ["enterprise_number", "page"], [-F.unix_micros("fetched_at")],
                        ["status", "fetched_at", "found"])


def latest_page(pages: DataFrame, source: str, found: Column) -> DataFrame:
    """What each enterprise's latest status-200 page of a source holds."""
    p = pages.filter((F.col("source") == source) & (F.col("status") == 200)).withColumn("found", found)
    return best_per_key(p, ["enterprise_number"], [-F.unix_micros("fetched_at"), F.col("page")], ["page", "found"])


PAGE_KEY = ("enterprise_number", "source", "page", "fetched_at")
TABLE_SOURCES = ("register", "publications", "accounts_html")


def page_tables(pages: DataFrame, sources: Sequence[str] = TABLE_SOURCES) -> DataFrame:
    """Every row of every table of the successful HTML pages: its table and its
    place in that table, the texts of its cells and its first link.

    A row belongs to its innermost table; exact copies of a page count once,
    refetches stay. Rows leave the parser one by one, and copies are dropped
    after it, so that no page moves between tasks. A page without a body, or
    without tables, has no rows."""
    held = pages.filter(F.col("source").isin(*sources) & (F.col("status") == 200)).select(*PAGE_KEY, "body")
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in held.drop("body").schema)
    rows = held.mapInArrow(html.rows_of_pages(PAGE_KEY, "body"), f"{fields}, {html.TABLE_ROWS}")
    return rows.dropDuplicates([*PAGE_KEY, "table_no", "row_no"])


# -------------------------------------------------------------- officers

def officer_rows(body: Column) -> Column:
    """Officers of one register page: rows of ``table.table`` tables in order,
    the page's first such row dropped, rows with 3 or more cells kept, as
    ``struct(nom, fonction, depuis)``."""
    cell_lists = F.transform(html.after_first(html.marked_rows(body)), html.cells)
    kept = F.filter(cell_lists, lambda c: F.size(c) >= 3)
    return F.transform(kept, lambda c: F.struct(c[0].alias("nom"), c[1].alias("fonction"), c[2].alias("depuis")))


def officers_from_table(pages: DataFrame) -> DataFrame:
    """Officers from each enterprise's latest successful register page."""
    p = latest_page(pages, "register", officer_rows(F.col("body")))
    return p.select("enterprise_number", F.posexplode("found").alias("pos", "o")).select(
        "enterprise_number", (F.col("pos") + 1).cast("int").alias("position"), "o.nom", "o.fonction", "o.depuis")


def _rows_after_anchor(body: Column, keywords: Sequence[str], min_cells: int) -> Column:
    cell_lists = F.transform(html.after_first(html.rows_after_anchor(body, keywords)), html.cells)
    return F.filter(cell_lists, lambda c: (F.size(c) >= min_cells) & (F.coalesce(c[0], F.lit("")) != ""))


def _cell(c: Column, i: int) -> Column:
    return F.coalesce(F.get(c, i), F.lit(""))


def officers_after_heading(pages: DataFrame, keywords: Sequence[str] = OFFICER_KEYWORDS) -> DataFrame:
    """Officers from the table following the first element mentioning
    functions or directors; rows need a name, role and date default to ''."""
    p = latest_page(pages, "register", _rows_after_anchor(F.col("body"), keywords, 1))
    return p.select("enterprise_number", F.posexplode("found").alias("pos", "c")).select(
        "enterprise_number", (F.col("pos") + 1).cast("int").alias("position"), _cell(F.col("c"), 0).alias("name"),
        _cell(F.col("c"), 1).alias("role"), _cell(F.col("c"), 2).alias("since"))


def entity_links(pages: DataFrame, keywords: Sequence[str] = LINK_KEYWORDS) -> DataFrame:
    """Links to other entities from the table after the first element
    mentioning links or relations; rows need 2 or more cells."""
    p = latest_page(pages, "register", _rows_after_anchor(F.col("body"), keywords, 2))
    return p.select("enterprise_number", F.posexplode("found").alias("pos", "c")).select(
        "enterprise_number", (F.col("pos") + 1).cast("int").alias("position"),
        _cell(F.col("c"), 0).alias("linked_entity"), _cell(F.col("c"), 1).alias("link_type"),
        _cell(F.col("c"), 2).alias("since"))


def merge_officers(pages: DataFrame) -> DataFrame:
    """Officer cache: each enterprise's first non-empty officer list by
    fetch time, from successful responses; later lists never replace it."""
    f = pages.filter((F.col("source") == "register") & (F.col("status") == 200)).select(
        "enterprise_number", "fetched_at", "page", officer_rows(F.col("body")).alias("officers"))
    f = f.filter(F.size("officers") > 0)
    return best_per_key(f, ["enterprise_number"], [F.unix_micros("fetched_at"), F.col("page")],
                        ["officers", "fetched_at"]).select("enterprise_number", "officers",
                                                           F.col("fetched_at").alias("scraped_at"))


# -------------------------------------------------------------- publications

def publication_rows(body: Column, host: str) -> Column:
    """Rows after each table's first with 3 or more cells and a digit in the
    first: ``struct(date, numac, type, link)``."""
    def table_rows(t: Column) -> Column:
        return F.transform(html.after_first(t), lambda r: F.struct(html.cells(r).alias("c"), r["href"].alias("href")))
    all_rows = F.flatten(F.transform(html.tables(body), table_rows))
    kept = F.filter(all_rows, lambda r: (F.size(r["c"]) >= 3) & r["c"][0].rlike("[0-9]"))
    return F.transform(kept, lambda r: F.struct(
        r["c"][0].alias("date"), r["c"][1].alias("numac"), r["c"][2].alias("type"),
        F.when(r["href"].startswith("/"), F.concat(F.lit(host), r["href"])).otherwise(r["href"]).alias("link")))


def legal_publications(pages: DataFrame, max_pages: int = 3, host: str = GAZETTE_HOST) -> DataFrame:
    """Publications from listing pages 1 to ``max_pages`` read in order,
    stopping at the first page that is missing, failed or yields no row."""
    body = F.when(F.col("status") == 200, F.col("body"))
    p = latest_pages(pages.filter(F.col("page").between(1, max_pages)), "publications", publication_rows(body, host))
    p = p.withColumnRenamed("found", "rows")
    p = p.withColumn("ok", (F.col("status") == 200) & (F.coalesce(F.size("rows"), F.lit(0)) > 0))
    # Pages are unique per enterprise and at most max_pages: count the leading run of good pages.
    w = Window.partitionBy("enterprise_number")
    summary = F.sort_array(F.collect_list(F.struct("page", "ok")).over(w))
    run = F.aggregate(summary, F.lit(0), lambda acc, x: F.when((x["page"] == acc + 1) & x["ok"], acc + 1)
                      .otherwise(acc))
    kept = p.withColumn("run", run).filter(F.col("page") <= F.col("run"))
    return kept.select("enterprise_number", "page", F.posexplode("rows").alias("pos", "r")).select(
        "enterprise_number", F.col("page").cast("int").alias("page"), (F.col("pos") + 1).cast("int").alias("row_no"),
        "r.date", "r.numac", "r.type", "r.link")


# -------------------------------------------------------------- JSON pages

STATUTE_ITEM = ("struct<date:string,depositDate:string,type:string,documentType:string,description:string,"
                "title:string,url:string,documentUrl:string>")
ACCOUNT_ITEM = ("struct<modelCode:string,exerciseYear:string,year:string,language:string,lang:string,"
                "depositDate:string,pdfUrl:string,csvUrl:string>")
DEED_PAGE = ("struct<totalItems:string,statutes:array<struct<documentId:string,deedDate:string,"
             "documentStatus:string,documentTitle:string>>>")


def json_records(body: Column, item: str, members: Sequence[str]) -> Column:
    """Elements of a JSON body that is a list, else the first member present
    of an object; NULL for other bodies."""
    trimmed = strip_ws(body)
    as_list = F.from_json(body, f"array<{item}>")
    obj_schema = "struct<" + ",".join(f"{m}:array<{item}>" for m in members) + ">"
    as_obj = F.from_json(body, obj_schema)
    from_obj = F.coalesce(*[as_obj[m] for m in members])
    return (F.when(trimmed.startswith("["), as_list)
            .when(trimmed.startswith("{"), from_obj))


def statute_listing(pages: DataFrame) -> DataFrame:
    """Statute records from JSON responses in either shape with field fallbacks."""
    p = latest_pages(pages, "statutes", json_records(F.col("body"), STATUTE_ITEM, ["statutes", "items"]), ok_only=True)
    recs = p.select("enterprise_number", "page", F.posexplode("found").alias("pos", "s"))
    position = F.row_number().over(Window.partitionBy("enterprise_number").orderBy("page", "pos"))
    ranked = recs.withColumn("position", position)
    return ranked.select(
        "enterprise_number", "position",
        F.coalesce("s.date", "s.depositDate", F.lit("N/A")).alias("date"),
        F.coalesce("s.type", "s.documentType", F.lit("N/A")).alias("type"),
        F.coalesce("s.description", "s.title", F.lit("N/A")).alias("description"),
        F.coalesce("s.url", "s.documentUrl", F.lit("")).alias("url"))


def completed_statutes(pages: DataFrame) -> DataFrame:
    """Deeds over paged responses: pages in order until one is not a JSON
    object or has an empty list, or until the stated total is reached; only
    ``DONE`` deeds are kept."""
    is_obj = F.coalesce(strip_ws("body").startswith("{"), F.lit(False))
    p = latest_pages(pages, "deeds", F.when(is_obj, F.from_json("body", DEED_PAGE)))
    parsed = p.select("enterprise_number", "page", F.col("found").alias("j"))
    parsed = parsed.withColumns({
        "n": F.coalesce(F.size("j.statutes"), F.lit(-1)),
        "total": F.expr("try_cast(j.totalItems as int)"),
    })
    parsed = parsed.withColumn("ok", F.col("j").isNotNull() & (F.col("n") > 0))
    w = Window.partitionBy("enterprise_number")
    summary = F.sort_array(F.collect_list(F.struct("page", "ok", "n", "total")).over(w))
    init = F.struct(F.lit(-1).alias("last"), F.lit(0).alias("cum"), F.lit(False).alias("stop"))

    def step(acc: Column, x: Column) -> Column:
        stop_now = acc["stop"] | ~x["ok"]
        cum = acc["cum"] + x["n"]
        reached = x["total"].isNotNull() & (cum >= x["total"])
        return F.when(stop_now, F.struct(acc["last"].alias("last"), acc["cum"].alias("cum"),
                                         F.lit(True).alias("stop"))).otherwise(
            F.struct(x["page"].alias("last"), cum.alias("cum"), reached.alias("stop")))

    last = F.aggregate(summary, init, step)["last"]
    kept = parsed.withColumn("last", last).filter(F.col("page") <= F.col("last"))
    deeds = kept.select("enterprise_number", "page", F.posexplode("j.statutes").alias("pos", "d")).filter(
        F.col("d.documentStatus") == "DONE")
    return deeds.select("enterprise_number", F.col("d.documentId").alias("document_id"),
                        F.col("d.deedDate").alias("deed_date"), F.col("d.documentTitle").alias("title"))


def account_records(pages: DataFrame) -> DataFrame:
    """Annual-account records from JSON pages, before any selection."""
    p = latest_pages(pages, "accounts", json_records(F.col("body"), ACCOUNT_ITEM, ["accounts", "items"]), ok_only=True)
    recs = p.select("enterprise_number", "page", F.posexplode("found").alias("pos", "a"))
    return recs.select(
        "enterprise_number", "page", "pos",
        F.expr("try_cast(coalesce(a.exerciseYear, a.year) as int)").alias("year"),
        F.coalesce("a.language", "a.lang").alias("language"), F.col("a.modelCode").alias("model_code"),
        F.col("a.depositDate").alias("deposit_date"),
        F.coalesce(F.col("a.pdfUrl") != "", F.lit(False)).alias("has_pdf"),
        F.coalesce(F.col("a.csvUrl") != "", F.lit(False)).alias("has_csv"),
        F.lit("json").alias("origin"))


def html_account_records(pages: DataFrame) -> DataFrame:
    """Records from the first table of each enterprise's latest
    ``accounts_html`` page that yields data rows (3 or more cells): year, model,
    language, date. The site links a PDF for each, and no CSV."""

    def data_rows(t: Column) -> Column:
        return F.filter(F.transform(html.after_first(t), html.cells), lambda c: F.size(c) >= 3)

    per_table = F.transform(html.tables(F.col("body")), data_rows)
    first = F.get(F.filter(per_table, lambda t: F.size(t) > 0), 0)
    p = latest_page(pages, "accounts_html", first)
    recs = p.select("enterprise_number", "page", F.posexplode("found").alias("pos", "c"))
    return recs.select(
        "enterprise_number", "page", "pos", F.expr("try_cast(c[0] as int)").alias("year"),
        _cell(F.col("c"), 2).alias("language"), _cell(F.col("c"), 1).alias("model_code"),
        _cell(F.col("c"), 3).alias("deposit_date"), F.lit(True).alias("has_pdf"), F.lit(False).alias("has_csv"),
        F.lit("html").alias("origin"))


def unconsolidated(records: DataFrame) -> DataFrame:
    return records.filter(~F.coalesce(F.lower("model_code").startswith("mc"), F.lit(False)))


def one_filing_per_year(records: DataFrame, languages: Sequence[str] = ("FR", "NL")) -> DataFrame:
    """Consolidated models (``mc…``, any case) and records without a year
    dropped; one record per (enterprise, year), French first, then Dutch,
    then others; ``rank`` orders an enterprise's years newest first."""
    r = unconsolidated(records).filter(F.col("year").isNotNull())
    r = r.withColumn("lr", language_rank(F.upper(F.col("language")), languages))
    cols = [c for c in records.columns if c not in ("enterprise_number", "year", "page", "pos")]
    one = best_per_key(r, ["enterprise_number", "year"], [F.col("lr"), F.col("page"), F.col("pos")], cols)
    w = Window.partitionBy("enterprise_number").orderBy(F.col("year").desc())
    return one.withColumn("rank", F.row_number().over(w).cast("int"))


def annual_accounts(pages: DataFrame) -> DataFrame:
    """JSON records, else the HTML table for enterprises with none but
    consolidated ones, then one per year."""
    js = unconsolidated(account_records(pages))
    ht = html_account_records(pages).join(js.select("enterprise_number").distinct(), "enterprise_number",
                                          "left_anti")
    return one_filing_per_year(js.unionByName(ht))


# -------------------------------------------------------------- manifest

def document_manifest(catalog: DataFrame, deeds: DataFrame, landed: DataFrame) -> DataFrame:
    """Expected path of every filing PDF, filing CSV and completed deed PDF,
    with the landed path where a file with that path exists."""
    year = F.coalesce(F.col("period_end_year"), F.expr("try_cast(substring(period_end_date, 1, 4) as int)"))
    ref = F.coalesce("reference", "id")
    pdfs = catalog.select("enterprise_number", F.lit("filing_pdf").alias("kind"),
                          F.concat_ws("_", "enterprise_number", year.cast("string"), ref).alias("stem"), year.alias("y"))
    pdfs = pdfs.filter(F.col("y").isNotNull()).select("enterprise_number", "kind",
                                                      F.concat("stem", F.lit(".pdf")).alias("expected_path"))
    csvs = eligible_deposits(catalog).select(
        "enterprise_number", F.lit("filing_csv").alias("kind"),
        F.concat(F.lit("filings/"), "enterprise_number", F.lit("/"), F.col("year").cast("string"), F.lit("/"),
                 "reference", F.lit(".csv")).alias("expected_path"))
    deed = deeds.select("enterprise_number", F.lit("deed_pdf").alias("kind"),
                        F.concat(F.col("enterprise_number"), F.lit("_"), F.regexp_replace("deed_date", "-", ""),
                                 F.lit("_"), F.col("document_id"), F.lit(".pdf")).alias("expected_path"))
    expected = pdfs.unionByName(csvs).unionByName(deed).filter(F.col("expected_path").isNotNull()).dropDuplicates(
        ["kind", "expected_path"])
    files = landed.select(F.col("path").alias("__p")).distinct()
    out = expected.join(files, expected["expected_path"] == files["__p"], "left")
    return out.select("enterprise_number", "kind", "expected_path", F.col("__p").alias("landed_path"))
