"""Annual-account filings: parse, map account codes, compute KPIs and trends.

A filing arrives as long rows ``(file_path, line_no, key, value)``. One
aggregation per file turns it into two maps (numeric amounts and text
values); every measure and ratio after that is a column expression, so the
whole chain after the parse is narrow and stays in generated code.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regfin.functions.text import WHITESPACE, clean_key, plain

# Path of a landed filing: filings/<enterprise>/<year>/<reference>.csv
FILING_PATH = r"^filings/([^/]+)/([0-9]{4})/([^/]+)\.csv$"
# An amount after trimming and decimal-comma repair.
NUMERIC = r"^-?[0-9]+(\.[0-9]+)?$"
# Characters trimmed from both ends of keys and values.
EDGE_QUOTES = r'^[ "]+|[ "]+$'

FILING_KEYS = ("enterprise_number", "year", "reference")

# Account codes per measure: the first code present wins (full-build mapping).
GOLD_MAPPING: dict[str, tuple[str, ...]] = {
    "ca": ("70",),
    "achats": ("60",),
    "var_stocks": ("71",),
    "ebit": ("9901",),
    "resultat_net": ("9904",),
    "tresorerie": ("54/58", "54", "5"),
    "fonds_propres": ("10/15", "10"),
    "capital_souscrit": ("100",),
    "chiffre_affaires_net": ("9906",),
    "amortissements": ("630",),
}
# Financial debt is a sum of two codes, each 0 when absent.
DEBT_CODES = ("17", "43")
# Metadata keys carried as text columns.
TEXT_FIELDS = {
    "period_start": "Accounting period start date",
    "period_end": "Accounting period end date",
    "entity_name": "Entity name",
    "schema_type": "Model code",
}

GOLD_AMOUNTS = ("ca", "ebit", "resultat_net", "tresorerie", "dettes_financieres", "fonds_propres",
                "marge_brute", "ebitda")


def filing_identity(file_path: Column) -> list[Column]:
    """enterprise_number, year, reference taken from a filing path."""
    return [F.regexp_extract(file_path, FILING_PATH, 1).alias("enterprise_number"),
            F.regexp_extract(file_path, FILING_PATH, 2).cast("int").alias("year"),
            F.regexp_extract(file_path, FILING_PATH, 3).alias("reference")]


def read_filings(lines: DataFrame) -> DataFrame:
    """Long rows of landed filings with identity from the path. Rows of other
    paths and lines without a key are skipped; codes and values as stored."""
    ok = lines.filter(F.col("file_path").rlike(FILING_PATH) & F.col("key").isNotNull())
    return ok.select(*filing_identity(F.col("file_path")), "line_no", F.col("key").alias("code"),
                     F.col("value").alias("raw"))


def _trim_quotes(c: Column) -> Column:
    return F.regexp_replace(c, EDGE_QUOTES, "")


def filing_values(lines: DataFrame) -> DataFrame:
    """One row per filing: ``amounts`` (numeric values as doubles) and
    ``texts`` (other values, trimmed). A repeated key keeps its last line.

    A filing is a few dozen lines, so the per-file lists are small; the lines
    are shuffled once, by file.
    """
    ok = lines.filter(F.col("file_path").rlike(FILING_PATH) & F.col("key").isNotNull())
    # Clustering the lines by file once serves both aggregations below.
    cleaned = ok.repartition("file_path").select("file_path", "line_no", _trim_quotes(F.col("key")).alias("k"),
                        _trim_quotes(F.col("value")).alias("v"))
    last = (cleaned.groupBy("file_path", "k")
            .agg(F.max_by(F.struct(F.col("v")), F.col("line_no")).alias("s"))
            .select("file_path", "k", F.col("s.v").alias("v")))
    # A decimal comma is read as a point in numbers only; texts keep their commas.
    number = F.translate("v", ",", ".")
    numeric = F.coalesce(number.rlike(NUMERIC), F.lit(False))
    per_file = last.groupBy("file_path").agg(
        F.map_from_entries(F.filter(F.collect_list(F.when(numeric, F.struct("k", number.cast("double").alias("v")))),
                                    lambda e: e.isNotNull())).alias("amounts"),
        F.map_from_entries(F.filter(F.collect_list(F.when(~numeric, F.struct("k", "v"))),
                                    lambda e: e.isNotNull())).alias("texts"))
    return per_file.select(*filing_identity(F.col("file_path")), "amounts", "texts")


def amount(code: str, amounts: str = "amounts") -> Column:
    """The amount under an account code, NULL when absent."""
    return F.try_element_at(F.col(amounts), F.lit(code))


def first_amount(codes: Sequence[str], default: float | None = 0.0) -> Column:
    """First code present (a present 0 stops the fallback), else ``default``."""
    cols = [amount(c) for c in codes]
    if default is not None:
        cols.append(F.lit(default))
    return F.coalesce(*cols)


def account_measures(values: DataFrame, mapping: Mapping[str, Sequence[str]] = GOLD_MAPPING,
                     debt_codes: Sequence[str] = DEBT_CODES) -> DataFrame:
    """Zero-filled measures per filing plus period, name and model."""
    texts = [F.try_element_at(F.col("texts"), F.lit(k)).alias(name) for name, k in TEXT_FIELDS.items()]
    measures = [first_amount(codes).alias(name) for name, codes in mapping.items()]
    debt = sum((first_amount([c]) for c in debt_codes), F.lit(0.0)).alias("dettes_financieres")
    out = values.select(*FILING_KEYS, *texts, *measures, debt)
    order = ["ca", "achats", "var_stocks", "ebit", "resultat_net", "tresorerie", "dettes_financieres",
             "fonds_propres", "capital_souscrit", "chiffre_affaires_net", "amortissements"]
    return out.select(*FILING_KEYS, *TEXT_FIELDS, *order)


def ratio(num: Column, den: Column, scale: float, digits: int, zero_numerator: str) -> Column:
    """``round(num / den * scale, digits)``. NULL for a zero or NULL
    denominator; a zero numerator gives 0.0 (``"zero"``) or NULL (``"null"``)."""
    value = F.round(F.try_divide(num, den) * F.lit(scale), digits)
    guarded = F.when(den.isNull() | (den == 0), F.lit(None).cast("double"))
    if zero_numerator == "null":
        guarded = guarded.when(num.isNull() | (num == 0), F.lit(None).cast("double"))
    return guarded.otherwise(value)


def filing_kpis(measures: DataFrame, profile: str = "gold") -> DataFrame:
    """KPIs per filing from zero-filled measures under one of two rule sets.

    ``gold`` (full build): a zero numerator gives a 0.0 ratio except for the
    EBITDA rate, liquidity has 3 decimals. ``refresh`` (yearly job): every zero
    numerator gives NULL, liquidity has 4 decimals. In both, gross margin is
    NULL when revenue is 0, EBITDA is NULL when EBIT is 0, and amounts equal
    to 0 finally become NULL.
    """
    if profile not in ("gold", "refresh"):
        raise ValueError(f"unknown KPI profile {profile!r}")
    zn = "zero" if profile == "gold" else "null"
    liq_digits = 3 if profile == "gold" else 4
    ca, ebit = F.col("ca"), F.col("ebit")
    m = measures.withColumns({
        "marge_brute": F.when(ca != 0, ca - F.col("achats") + F.col("var_stocks")),
        "ebitda": F.when(ebit != 0, ebit + F.col("amortissements")),
    })
    m = m.withColumns({
        "marge_nette_pct": ratio(F.col("resultat_net"), ca, 100.0, 2, zn),
        "marge_brute_pct": ratio(F.col("marge_brute"), ca, 100.0, 2, zn),
        "taux_ebitda_pct": ratio(F.col("ebitda"), ca, 100.0, 2, "null"),
        "roe_pct": ratio(F.col("resultat_net"), F.col("fonds_propres"), 100.0, 2, zn),
        "taux_endettement_pct": ratio(F.col("dettes_financieres"), F.col("fonds_propres"), 100.0, 2, zn),
        "liquidite": ratio(F.col("tresorerie"), F.col("dettes_financieres"), 1.0, liq_digits, zn),
    })
    nulled = {c: F.when(F.col(c) != 0, F.col(c)) for c in
              GOLD_AMOUNTS + ("achats", "var_stocks", "capital_souscrit", "chiffre_affaires_net", "amortissements")}
    return m.withColumns(nulled)


GOLD_COLUMNS = ("enterprise_number", "year", "reference", "ca", "ebit", "resultat_net", "tresorerie",
                "dettes_financieres", "fonds_propres", "marge_brute", "ebitda", "marge_nette_pct",
                "marge_brute_pct", "taux_ebitda_pct", "roe_pct", "taux_endettement_pct", "liquidite")
REFRESH_COLUMNS = ("enterprise_number", "year", "reference", "ca", "marge_brute", "ebitda", "marge_nette_pct",
                   "marge_brute_pct", "taux_ebitda_pct", "roe_pct", "taux_endettement_pct", "liquidite")
BUILD_COLUMNS = ("enterprise_number", "year", "reference", "ca", "ebitda", "resultat_net", "fonds_propres",
                 "marge_nette_pct", "roe_pct", "taux_endettement_pct", "liquidite")


def gold_kpis(lines: DataFrame) -> DataFrame:
    """Full-build KPIs per filing straight from filing lines."""
    return filing_kpis(account_measures(filing_values(lines)), "gold")


def summary_kpis(values: DataFrame) -> DataFrame:
    """Zero-filled summary KPIs per filing (amounts stay 0.0)."""
    v = values.select(
        *FILING_KEYS,
        first_amount(["70"]).alias("chiffre_affaires"), first_amount(["60"]).alias("_achats"),
        first_amount(["9901"]).alias("ebit"), first_amount(["630"]).alias("_amort"),
        first_amount(["9904"]).alias("resultat_net"), first_amount(["54/58"]).alias("tresorerie"),
        (first_amount(["17"]) + first_amount(["43"])).alias("dettes_fin"),
        first_amount(["10/15"]).alias("fonds_propres"), first_amount(["20/58"]).alias("total_actif"))
    v = v.withColumns({"marge_brute": F.col("chiffre_affaires") - F.col("_achats"),
                       "ebitda": F.col("ebit") + F.col("_amort")})
    ca = F.col("chiffre_affaires")
    v = v.withColumns({
        "marge_nette": ratio(F.col("resultat_net"), ca, 100.0, 2, "zero"),
        "taux_marge_brute": ratio(F.col("marge_brute"), ca, 100.0, 2, "zero"),
        "taux_ebitda": ratio(F.col("ebitda"), ca, 100.0, 2, "zero"),
        "dette_nette": F.col("dettes_fin") - F.col("tresorerie"),
        "autonomie_fin": ratio(F.col("fonds_propres"), F.col("total_actif"), 100.0, 2, "zero"),
    })
    return v.select(*FILING_KEYS, "chiffre_affaires", "marge_brute", "ebitda", "resultat_net", "tresorerie",
                    "dettes_fin", "fonds_propres", "total_actif", "marge_nette", "taux_marge_brute", "taux_ebitda",
                    "dette_nette", "autonomie_fin")


def one_per_year(kpis: DataFrame) -> DataFrame:
    """One filing per (enterprise, year): the greatest reference."""
    cols = ["reference"] + [c for c in kpis.columns if c not in ("enterprise_number", "year", "reference")]
    best = F.max(F.struct(*cols)).alias("b")
    return kpis.groupBy("enterprise_number", "year").agg(best).select(
        "enterprise_number", "year", *[F.col(f"b.{c}").alias(c) for c in cols])


HISTORY_FIELDS = ("year", "reference", "ca", "ebitda", "resultat_net", "roe_pct")


def financial_history(kpis: DataFrame, at: Column | None = None,
                      fields: Sequence[str] = HISTORY_FIELDS) -> DataFrame:
    """One row per enterprise with filings: ``years`` newest first, then by
    reference; every filing of a year is kept."""
    at = at if at is not None else F.current_timestamp()
    items = F.struct((-F.col("year")).alias("_order"), *fields)
    g = kpis.groupBy("enterprise_number").agg(F.sort_array(F.collect_list(items)).alias("_years"))
    years = F.transform("_years", lambda s: F.struct(*[s[f].alias(f) for f in fields]))
    return g.select("enterprise_number", F.size("_years").alias("n_filings"), years.alias("years"),
                    at.alias("last_updated"))


def growth_pct(ca: Column, prev: Column) -> Column:
    """``(ca / prev − 1) × 100`` at 1 decimal; NULL when either is NULL or prev is 0."""
    return F.when(ca.isNotNull() & prev.isNotNull() & (prev != 0),
                  F.round((F.try_divide(ca, prev) - 1) * 100, 1))


def revenue_growth(kpis: DataFrame, revenue: str = "ca", consecutive_only: bool = False,
                   out: str = "growth_pct") -> DataFrame:
    """Growth against the enterprise's previous filed year (one filing per
    year expected). With ``consecutive_only`` a gap in years gives NULL."""
    w = Window.partitionBy("enterprise_number").orderBy("year")
    prev = F.lag(revenue).over(w)
    prev_year = F.lag("year").over(w)
    g = growth_pct(F.col(revenue), prev)
    if consecutive_only:
        g = F.when(prev_year == F.col("year") - 1, g)
    return kpis.withColumn(out, g)


def growth_distribution(growth: DataFrame, group: str) -> DataFrame:
    """Per ``group``: members, observations of ``growth_pct``, those below 0,
    and percentiles, each of them an observed value. Equal values are counted
    before the shuffle."""
    at = lambda p: F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY growth_pct)")
    return growth.groupBy(group).agg(
        F.countDistinct("enterprise_number").alias("members"), F.count("growth_pct").alias("observations"),
        F.count_if(F.col("growth_pct") < 0).alias("shrinking"), at(0.1).alias("p10"), at(0.25).alias("p25"),
        at(0.5).alias("median"), at(0.75).alias("p75"), at(0.9).alias("p90"))


def margin_trends(summary: DataFrame) -> DataFrame:
    """Margins at one decimal, net debt and revenue growth per enterprise and year."""
    y = one_per_year(summary)
    ca = F.col("chiffre_affaires")
    y = y.withColumns({
        "taux_marge_brute": F.when(ca != 0, F.round(F.try_divide(F.col("marge_brute"), ca) * 100, 1)),
        "taux_ebitda": F.when(ca != 0, F.round(F.try_divide(F.col("ebitda"), ca) * 100, 1)),
        "marge_nette": F.when(ca != 0, F.round(F.try_divide(F.col("resultat_net"), ca) * 100, 1)),
    })
    y = revenue_growth(y, "chiffre_affaires", out="croissance_ca")
    return y.select("enterprise_number", "year", "taux_marge_brute", "taux_ebitda", "marge_nette", "dette_nette",
                    "croissance_ca")


def income_flows(summary: DataFrame, year: int | None = None) -> DataFrame:
    """Six flow edges per filing from revenue down to net result; each cost
    edge is the difference of two stages and may be negative."""
    y = one_per_year(summary)
    if year is not None:
        y = y.filter(F.col("year") == year)
    mb, ca, eb, rn = F.col("marge_brute"), F.col("chiffre_affaires"), F.col("ebitda"), F.col("resultat_net")
    edges = [("CA", "Marge brute", mb), ("CA", "Coût des ventes", ca - mb),
             ("Marge brute", "EBITDA", eb), ("Marge brute", "Charges opér.", mb - eb),
             ("EBITDA", "Résultat net", rn), ("EBITDA", "Impôts & charges", eb - rn)]
    arr = F.array(*[F.struct(F.lit(s).alias("source"), F.lit(t).alias("target"), v.alias("value"))
                    for s, t, v in edges])
    return y.select("enterprise_number", "year", F.inline(arr))


def revenue_series(gold: DataFrame, net_revenue_fallback: bool = False) -> DataFrame:
    """(year, revenue, net result) where revenue is known, for enterprises
    with at least two such filings."""
    rev = F.coalesce("ca", "chiffre_affaires_net") if net_revenue_fallback else F.col("ca")
    known = gold.select("enterprise_number", "year", "reference", rev.alias("revenue"),
                        F.col("resultat_net").alias("net_result")).filter(F.col("revenue").isNotNull())
    counts = known.groupBy("enterprise_number").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= 2)
    return known.join(counts.select("enterprise_number"), "enterprise_number", "left_semi")


def statement_for_year(gold: DataFrame, year: int | None = None) -> DataFrame:
    """Per enterprise the requested year's filing, else its latest; the
    greatest reference within a year; flagged when revenue, gross margin and
    net result are all NULL or 0."""
    wanted = (F.col("year") == year) if year is not None else F.lit(False)
    cols = ["year", "reference", "ca", "marge_brute", "resultat_net"]
    best = F.max(F.struct(F.coalesce(wanted, F.lit(False)).alias("_w"), *cols)).alias("b")
    g = gold.groupBy("enterprise_number").agg(best).select("enterprise_number",
                                                           *[F.col(f"b.{c}").alias(c) for c in cols])

    def empty(c: str) -> Column:
        return F.coalesce(F.col(c) == 0, F.lit(True))

    return g.withColumn("insufficient", empty("ca") & empty("marge_brute") & empty("resultat_net"))


PEER_METRICS = {"ca": 1_000_000.0, "resultat_net": 1_000_000.0, "marge_nette_pct": 1.0}


def peer_comparison(gold: DataFrame, ids: DataFrame | None = None, metric: str = "ca",
                    years: Iterable[int] = range(2021, 2026)) -> DataFrame:
    """Company-by-year matrix ``y<year>`` of revenue or net result in
    millions (not rounded), or of net margin, from the greatest reference of
    each year. ``ids`` (``enterprise_number``) restricts the companies."""
    if metric not in PEER_METRICS:
        raise ValueError(f"unknown metric {metric!r}")
    years = list(years)
    g = gold if ids is None else gold.join(ids.select("enterprise_number").distinct(), "enterprise_number",
                                           "left_semi")
    y = one_per_year(g.select("enterprise_number", "year", "reference", metric))
    val = F.col(metric) / F.lit(PEER_METRICS[metric]) if PEER_METRICS[metric] != 1.0 else F.col(metric)
    piv = (y.withColumn("v", val).groupBy("enterprise_number").pivot("year", years).agg(F.first("v")))
    return piv.select("enterprise_number", *[F.col(str(yr)).cast("double").alias(f"y{yr}") for yr in years])


def workforce_kpis(values: DataFrame) -> DataFrame:
    """FTE, payroll, income tax and revenue per FTE per filing (NULL when absent)."""
    v = values.select(*FILING_KEYS, amount("9087").alias("fte"), amount("62").alias("payroll"),
                      amount("670/3").alias("income_tax"), amount("70").alias("revenue"))
    per_fte = F.when(F.col("fte") != 0, F.try_divide(F.col("revenue"), F.col("fte")))
    return v.select(*FILING_KEYS, "fte", "payroll", "income_tax", per_fte.alias("revenue_per_fte"))


QUANTILES = (0.25, 0.5, 0.75)


def sector_quantiles(latest: DataFrame, group: str, metrics: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """Quartiles of each metric per group with ``percentile_approx``: a
    mergeable sketch of fixed size per group, so a group holding a large
    share of the rows is combined map-side like any other aggregate."""
    aggs = [F.count(F.lit(1)).alias("members")]
    for m in metrics:
        q = F.percentile_approx(m, list(QUANTILES), accuracy)
        aggs += [q[i].alias(f"{m}_{name}") for i, name in enumerate(("q1", "median", "q3"))]
    return latest.groupBy(group).agg(*aggs)


def filing_year_gaps(kpis: DataFrame) -> DataFrame:
    """Per enterprise: first and last filed year and the years between them
    without a filing (ascending), which make year-on-year comparisons span
    more than one year."""
    years = kpis.groupBy("enterprise_number").agg(F.min("year").alias("first_year"),
                                                  F.max("year").alias("last_year"),
                                                  F.array_sort(F.collect_set("year")).alias("_years"))
    gaps = F.array_except(F.sequence("first_year", "last_year"), F.col("_years"))
    return years.select("enterprise_number", "first_year", "last_year",
                        F.size("_years").cast("int").alias("filed_years"), gaps.alias("missing_years"),
                        F.size(gaps).cast("int").alias("n_missing"))


CHECKED_KEYS = {"number": "Entity number", "period_end": "Accounting period end date", "name": "Entity name",
                "postcode": "Entity postal code"}


def stated_identity(lines: DataFrame) -> DataFrame:
    """What each filing itself states as number, period_end, name and postcode:
    the last line of a key counts, without white space and quotes around it,
    NULL if nothing is left."""
    last = {name: F.max(F.when(F.col("code") == key, F.struct("line_no", "raw")))["raw"] for name, key in CHECKED_KEYS.items()}
    filings = read_filings(lines).groupBy(*FILING_KEYS).agg(*[v.alias(n) for n, v in last.items()])
    edges = f"^[\"{WHITESPACE}]+|[\"{WHITESPACE}]+$"
    given = {n: F.regexp_replace(n, edges, "") for n in CHECKED_KEYS}
    return filings.withColumns({n: F.when(v != "", v) for n, v in given.items()})


def filing_register_check(lines: DataFrame, denomination: DataFrame, address: DataFrame) -> DataFrame:
    """Per filing, whether its own number, period, name and postcode agree with
    the folder it lies in and with the register.

    A name agrees if it equals any name of the
    enterprise but for case, white space and accents, a postcode if it is that
    of any registered office. A check is NULL where the filing or the register
    has nothing to compare."""
    no_space = lambda c: F.regexp_replace(c, f"[{WHITESPACE}]+", "")
    filings = stated_identity(lines).withColumns({"name": plain("name"), "postcode": no_space("postcode")})

    def agrees(value: str, known: DataFrame) -> DataFrame:
        """``value`` of each filing against the register's values (enterprise_number, known)."""
        pairs = filings.select(*FILING_KEYS, value).join(known.where("known <> ''").distinct(), "enterprise_number")
        return pairs.groupBy(*FILING_KEYS).agg(F.bool_or(F.col(value) == F.col("known")).alias(f"{value}_ok"))

    # Only rows of enterprises with filings are compared, so few names go through the folding.
    mine = filings.select("enterprise_number").distinct()
    of_mine = lambda df, c: df.select(clean_key("EntityNumber").alias("enterprise_number"), F.col(c).alias("known")).join(mine, "enterprise_number", "left_semi")
    names = agrees("name", of_mine(denomination, "Denomination").withColumn("known", plain("known")))
    postcodes = agrees("postcode", of_mine(address.where("TypeOfAddress = 'REGO'"), "Zipcode").withColumn("known", no_space("known")))
    return filings.join(names, list(FILING_KEYS), "left").join(postcodes, list(FILING_KEYS), "left").select(
        *FILING_KEYS, (clean_key("number") == F.col("enterprise_number")).alias("number_ok"),
        F.col("period_end").startswith(F.col("year").cast("string")).alias("period_ok"), "name_ok", "postcode_ok")
