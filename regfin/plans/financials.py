"""Financial plans over the landed filing lines (and the register for cohorts)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regfin.functions.text import WHITESPACE
from regfin.operators import estimates
from regfin.operators import financials as fin
from regfin.operators.clean import EXCLUDED_FORMS, HOTEL_NACE, first_enterprises, sector_cohort
from regfin.operators.codes import french_labels, nace_newest_labels
from regfin.operators.groups import nearest_by_value
from regfin.operators.select import preferred_names
from regfin.plans import sql
from regfin.session import staged
from regfin.sources.tables import Tables


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).filing_lines


def gold(spark: SparkSession, root: str) -> DataFrame:
    return fin.gold_kpis(_lines(spark, root))


def read_filings(spark: SparkSession, root: str) -> DataFrame:
    """Landed filing tree as long rows; identity from the path."""
    return fin.read_filings(_lines(spark, root))


READ_FILINGS_SQL = f"""
SELECT regexp_extract(file_path, '{sql.FILING_PATH_SQL}', 1) AS enterprise_number,
       CAST(regexp_extract(file_path, '{sql.FILING_PATH_SQL}', 2) AS INTEGER) AS year,
       regexp_extract(file_path, '{sql.FILING_PATH_SQL}', 3) AS reference,
       line_no, key AS code, value AS raw
FROM filing_lines WHERE regexp_matches(file_path, '{sql.FILING_PATH_SQL}') AND key IS NOT NULL"""


def filing_values(spark: SparkSession, root: str) -> DataFrame:
    """One row per filing with numeric amounts and text values as maps."""
    return fin.filing_values(_lines(spark, root))


_IS_NUMBER = f"coalesce(regexp_matches(e.v, '{sql.NUMERIC_SQL}'), false)"
FILING_VALUES_SQL = f"""WITH {sql.FILING_AMOUNTS_CTE},
entries AS (SELECT file_path, list({{'k': k, 'v': v, 'raw': raw}}) AS l FROM last_lines GROUP BY file_path)
SELECT regexp_extract(file_path, '{sql.FILING_PATH_SQL}', 1) AS enterprise_number,
       CAST(regexp_extract(file_path, '{sql.FILING_PATH_SQL}', 2) AS INTEGER) AS year,
       regexp_extract(file_path, '{sql.FILING_PATH_SQL}', 3) AS reference,
       map_from_entries(list_transform(list_filter(l, lambda e: {_IS_NUMBER}),
                                       lambda e: {{'k': e.k, 'v': CAST(e.v AS DOUBLE)}})) AS amounts,
       map_from_entries(list_transform(list_filter(l, lambda e: NOT {_IS_NUMBER}),
                                       lambda e: {{'k': e.k, 'v': e.raw}})) AS texts
FROM entries"""


def account_measures(spark: SparkSession, root: str) -> DataFrame:
    """Zero-filled account measures per filing (full-build mapping)."""
    return fin.account_measures(fin.filing_values(_lines(spark, root)))


ACCOUNT_MEASURES_SQL = f"WITH {sql.FILING_AMOUNTS_CTE}\nSELECT * FROM measures"


def filing_kpis_gold(spark: SparkSession, root: str) -> DataFrame:
    """Full-build KPIs per filing."""
    return gold(spark, root).select(*fin.GOLD_COLUMNS)


FILING_KPIS_GOLD_SQL = f"WITH {sql.GOLD_WITH}\nSELECT * FROM gold"


def filing_kpis_refresh(spark: SparkSession, root: str) -> DataFrame:
    """KPIs per filing under the yearly refresh's rules."""
    m = fin.account_measures(fin.filing_values(_lines(spark, root)))
    return fin.filing_kpis(m, "refresh").select(*fin.REFRESH_COLUMNS)


FILING_KPIS_REFRESH_SQL = (f"WITH {sql.FILING_AMOUNTS_CTE},\n{sql.kpi_cte('refresh', True, 4)}\n"
                           f"SELECT {', '.join(fin.REFRESH_COLUMNS)} FROM refresh")


def filing_kpis_summary(spark: SparkSession, root: str) -> DataFrame:
    """Zero-filled summary KPIs per filing."""
    return fin.summary_kpis(fin.filing_values(_lines(spark, root)))


FILING_KPIS_SUMMARY_SQL = f"WITH {sql.SUMMARY_WITH}\nSELECT * FROM summary_kpis"


def financial_history(spark: SparkSession, root: str) -> DataFrame:
    """One history per enterprise with filings, newest year first."""
    return fin.financial_history(gold(spark, root))


FINANCIAL_HISTORY_SQL = f"""WITH {sql.GOLD_WITH}
SELECT enterprise_number, CAST(count(*) AS INTEGER) AS n_filings,
       list({{'year': year, 'reference': reference, 'ca': ca, 'ebitda': ebitda, 'resultat_net': resultat_net,
              'roe_pct': roe_pct}} ORDER BY year DESC, reference) AS years
FROM gold GROUP BY enterprise_number"""


def margin_trends(spark: SparkSession, root: str) -> DataFrame:
    """Margins at one decimal, net debt and revenue growth per enterprise and year."""
    return fin.margin_trends(fin.summary_kpis(fin.filing_values(_lines(spark, root))))


_GROWTH = """CASE WHEN {ca} IS NOT NULL AND {prev} IS NOT NULL AND {prev} <> 0
             THEN round(({ca} / {prev} - 1) * 100, 1) END"""

MARGIN_TRENDS_SQL = f"""WITH {sql.SUMMARY_WITH},
one AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY enterprise_number, year ORDER BY reference DESC) AS rn
                 FROM summary_kpis) WHERE rn = 1),
prev AS (
  SELECT *, lag(chiffre_affaires) OVER (PARTITION BY enterprise_number ORDER BY year) AS p FROM one)
SELECT enterprise_number, year,
       CASE WHEN chiffre_affaires <> 0 THEN round(marge_brute / chiffre_affaires * 100, 1) END AS taux_marge_brute,
       CASE WHEN chiffre_affaires <> 0 THEN round(ebitda / chiffre_affaires * 100, 1) END AS taux_ebitda,
       CASE WHEN chiffre_affaires <> 0 THEN round(resultat_net / chiffre_affaires * 100, 1) END AS marge_nette,
       dette_nette, {_GROWTH.format(ca='chiffre_affaires', prev='p')} AS croissance_ca
FROM prev"""


def revenue_growth(spark: SparkSession, root: str, consecutive_only: bool = False) -> DataFrame:
    """Year-on-year revenue growth against the previous filed year."""
    y = fin.one_per_year(gold(spark, root).select("enterprise_number", "year", "reference", "ca"))
    return fin.revenue_growth(y, "ca", consecutive_only).select("enterprise_number", "year", "ca", "growth_pct")


REVENUE_GROWTH_SQL = f"""WITH {sql.GOLD_WITH},
one AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY enterprise_number, year ORDER BY reference DESC) AS rn
                 FROM gold) WHERE rn = 1),
prev AS (SELECT *, lag(ca) OVER (PARTITION BY enterprise_number ORDER BY year) AS p FROM one)
SELECT enterprise_number, year, ca, {_GROWTH.format(ca='ca', prev='p')} AS growth_pct FROM prev"""


def income_flows(spark: SparkSession, root: str, year: int | None = None) -> DataFrame:
    """Six income-statement flow edges per filing."""
    return fin.income_flows(fin.summary_kpis(fin.filing_values(_lines(spark, root))), year)


INCOME_FLOWS_SQL = f"""WITH {sql.SUMMARY_WITH},
one AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY enterprise_number, year ORDER BY reference DESC) AS rn
                 FROM summary_kpis) WHERE rn = 1)
SELECT enterprise_number, year, 'CA' AS source, 'Marge brute' AS target, marge_brute AS value FROM one
UNION ALL SELECT enterprise_number, year, 'CA', 'Coût des ventes', chiffre_affaires - marge_brute FROM one
UNION ALL SELECT enterprise_number, year, 'Marge brute', 'EBITDA', ebitda FROM one
UNION ALL SELECT enterprise_number, year, 'Marge brute', 'Charges opér.', marge_brute - ebitda FROM one
UNION ALL SELECT enterprise_number, year, 'EBITDA', 'Résultat net', resultat_net FROM one
UNION ALL SELECT enterprise_number, year, 'EBITDA', 'Impôts & charges', ebitda - resultat_net FROM one"""


def revenue_series(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and net result by year for enterprises with two or more known revenues."""
    return fin.revenue_series(gold(spark, root)).select("enterprise_number", "year", "reference", "revenue",
                                                         "net_result")


REVENUE_SERIES_SQL = f"""WITH {sql.GOLD_WITH},
known AS (SELECT enterprise_number, year, reference, ca AS revenue, resultat_net AS net_result
          FROM gold WHERE ca IS NOT NULL)
SELECT * FROM known WHERE enterprise_number IN
  (SELECT enterprise_number FROM known GROUP BY enterprise_number HAVING count(*) >= 2)"""


def statement_for_year(spark: SparkSession, root: str, year: int | None = None) -> DataFrame:
    """Per enterprise the requested year's statement, else its latest."""
    g = gold(spark, root).select("enterprise_number", "year", "reference", "ca", "marge_brute", "resultat_net")
    return fin.statement_for_year(g, year)


STATEMENT_FOR_YEAR_SQL = f"""WITH {sql.GOLD_WITH}
SELECT enterprise_number, year, reference, ca, marge_brute, resultat_net,
       coalesce(ca = 0, true) AND coalesce(marge_brute = 0, true) AND coalesce(resultat_net = 0, true)
         AS insufficient
FROM (SELECT *, row_number() OVER (PARTITION BY enterprise_number ORDER BY year DESC, reference DESC) AS rn
      FROM gold) WHERE rn = 1"""


def peer_comparison(spark: SparkSession, root: str, ids: DataFrame | None = None, metric: str = "ca",
                    years=range(2021, 2026)) -> DataFrame:
    """Company-by-year matrix of a metric (all companies with filings by default)."""
    return fin.peer_comparison(gold(spark, root), ids, metric, years)


PEER_COMPARISON_SQL = f"""WITH {sql.GOLD_WITH},
one AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY enterprise_number, year ORDER BY reference DESC) AS rn
                 FROM gold) WHERE rn = 1)
SELECT enterprise_number,
       {', '.join(f"max(CASE WHEN year = {y} THEN ca / 1000000.0 END) AS y{y}" for y in range(2021, 2026))}
FROM one GROUP BY enterprise_number"""


def workforce_kpis(spark: SparkSession, root: str) -> DataFrame:
    """FTE, payroll, income tax and revenue per FTE per filing."""
    return fin.workforce_kpis(fin.filing_values(_lines(spark, root)))


WORKFORCE_KPIS_SQL = f"""WITH {sql.FILING_AMOUNTS_CTE}
SELECT enterprise_number, year, reference, a_9087 AS fte, a_62 AS payroll, a_670_3 AS income_tax,
       CASE WHEN a_9087 <> 0 THEN a_70 / a_9087 END AS revenue_per_fte
FROM amounts"""


def revenue_estimates(spark: SparkSession, root: str) -> DataFrame:
    """Revenue of every filing as its other accounts suggest it, beside the one it states."""
    return estimates.revenue_estimates(fin.filing_values(_lines(spark, root)))


def filing_register_check(spark: SparkSession, root: str) -> DataFrame:
    """Every landed filing against its folder and the register's names and addresses."""
    t = Tables(spark, root)
    return fin.filing_register_check(t.filing_lines, t.denomination, t.address)


_SPACE = f"[{WHITESPACE}]"


def _plain_sql(c: str) -> str:
    return f"replace(lower(strip_accents(regexp_replace({c}, '{_SPACE}', '', 'g'))), 'ß', 'ss')"


_GIVEN_SQL = ", ".join(f"""nullif(regexp_replace(arg_max_null(value, CASE WHEN key = '{key}' THEN line_no END),
    '^["{WHITESPACE}]+|["{WHITESPACE}]+$', '', 'g'), '') AS {name}""" for name, key in fin.CHECKED_KEYS.items())
FILING_REGISTER_CHECK_SQL = f"""WITH f AS (
  SELECT regexp_extract(file_path, '{sql.FILING_PATH_SQL}', 1) AS enterprise_number,
         CAST(regexp_extract(file_path, '{sql.FILING_PATH_SQL}', 2) AS INTEGER) AS year,
         regexp_extract(file_path, '{sql.FILING_PATH_SQL}', 3) AS reference, {_GIVEN_SQL}
  FROM filing_lines WHERE regexp_matches(file_path, '{sql.FILING_PATH_SQL}') AND key IS NOT NULL GROUP BY ALL),
n AS (SELECT {sql.ck('EntityNumber')} AS k, list({_plain_sql('Denomination')}) AS l FROM denomination
      WHERE {_plain_sql('Denomination')} <> '' GROUP BY 1),
z AS (SELECT {sql.ck('EntityNumber')} AS k, list(regexp_replace(Zipcode, '{_SPACE}', '', 'g')) AS l FROM address
      WHERE TypeOfAddress = 'REGO' AND regexp_replace(Zipcode, '{_SPACE}', '', 'g') <> '' GROUP BY 1)
SELECT enterprise_number, year, reference, {sql.ck('number')} = enterprise_number AS number_ok,
       starts_with(period_end, CAST(year AS VARCHAR)) AS period_ok,
       CASE WHEN name IS NOT NULL THEN list_contains(n.l, {_plain_sql('name')}) END AS name_ok,
       CASE WHEN postcode IS NOT NULL THEN list_contains(z.l, regexp_replace(postcode, '{_SPACE}', '', 'g')) END AS postcode_ok
FROM f LEFT JOIN n ON n.k = enterprise_number LEFT JOIN z ON z.k = enterprise_number"""


def hotel_cohort_members(spark: SparkSession, root: str) -> DataFrame:
    """Active hotel enterprises with their preferred legal name."""
    t = Tables(spark, root)
    cohort = sector_cohort(first_enterprises(t.enterprise), t.activity)
    names = preferred_names(t.denomination, {"001": "name"}).withColumnRenamed("EntityNumber", "enterprise_number")
    return cohort.join(names, "enterprise_number", "left")


def hotel_latest_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Active hotel companies: revenue, EBITDA and return on equity of their
    latest filed year (greatest reference within it)."""
    cohort = hotel_cohort_members(spark, root).select("enterprise_number", "name")
    kpis = gold(spark, root).join(cohort.select("enterprise_number"), "enterprise_number", "left_semi")
    best = F.max(F.struct("year", "reference", "ca", "ebitda", "roe_pct")).alias("b")
    latest = kpis.groupBy("enterprise_number").agg(best)
    return latest.join(cohort, "enterprise_number", "inner").select(
        "enterprise_number", "name", F.col("b.year").alias("year"), F.col("b.ca").alias("ca"),
        F.col("b.ebitda").alias("ebitda"), F.col("b.roe_pct").alias("roe_pct"))


HOTEL_CODES_SQL = ", ".join(f"'{c}'" for c in HOTEL_NACE)
EXCLUDED_FORMS_SQL = ", ".join(f"'{c}'" for c in EXCLUDED_FORMS)

COHORT_WITH = f"""{sql.ENT_CTE},
{sql.names_cte('names', {'001': 'name'})},
cohort AS (
  SELECT e.EnterpriseNumber AS enterprise_number, n.name,
         coalesce(list_sort(list_distinct(list(a.NaceCode) FILTER (WHERE a.Classification = 'MAIN'))), []) AS nace_codes
  FROM ent e
  JOIN (SELECT {sql.ck('EntityNumber')} AS k, NaceCode, Classification FROM activity
        WHERE NaceCode IN ({HOTEL_CODES_SQL})) a ON a.k = e.EnterpriseNumber
  LEFT JOIN names n ON n.EntityNumber = e.EnterpriseNumber
  WHERE e.Status = 'AC' AND (e.JuridicalForm IS NULL OR e.JuridicalForm NOT IN ({EXCLUDED_FORMS_SQL}))
  GROUP BY e.EnterpriseNumber, n.name)"""

HOTEL_LATEST_KPIS_SQL = f"""WITH {COHORT_WITH},
{sql.GOLD_WITH}
SELECT enterprise_number, name, year, ca, ebitda, roe_pct FROM (
  SELECT g.*, c.name, row_number() OVER (PARTITION BY g.enterprise_number ORDER BY year DESC, reference DESC) AS rn
  FROM gold g JOIN cohort c USING (enterprise_number)) WHERE rn = 1"""


def latest_filing(kpis: DataFrame, cols) -> DataFrame:
    """Per enterprise its latest year's filing (greatest reference within it)."""
    best = F.max(F.struct("year", "reference", *cols)).alias("b")
    return kpis.groupBy("enterprise_number").agg(best).select(
        "enterprise_number", *[F.col(f"b.{c}").alias(c) for c in ("year", "reference", *cols)])


def closest_peers(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """For each hotel company, the ``k`` companies that share one of its main
    activity codes and come closest in revenue, with the margins of both. The
    figures are those of each company's latest filing."""
    cohort = hotel_cohort_members(spark, root).select("enterprise_number", "main_codes")
    kpis = gold(spark, root).join(cohort.select("enterprise_number"), "enterprise_number", "left_semi")
    latest = staged(latest_filing(kpis, ["ca", "marge_nette_pct"]).where("ca is not null"), "latest-filings")
    coded = cohort.join(latest, "enterprise_number").select(
        F.explode("main_codes").alias("grp"), F.col("enterprise_number").alias("id"), F.col("ca").alias("value"))
    figures = lambda key, prefix: latest.select(F.col("enterprise_number").alias(key), F.col("ca").alias(f"{prefix}ca"),
                                                F.col("marge_nette_pct").alias(f"{prefix}margin"))
    near = nearest_by_value(coded, k).withColumnsRenamed({"id": "enterprise_number", "peer": "peer_number"})
    return near.join(figures("enterprise_number", ""), "enterprise_number").join(figures("peer_number", "peer_"), "peer_number").select(
        "enterprise_number", "rank", "peer_number", "ca", "peer_ca", "margin", "peer_margin")


CLOSEST_PEERS_SQL = f"""WITH {COHORT_WITH},
{sql.GOLD_WITH},
latest AS (
  SELECT * FROM (SELECT g.enterprise_number, g.ca, g.marge_nette_pct AS margin, c.nace_codes,
                        row_number() OVER (PARTITION BY g.enterprise_number ORDER BY year DESC, reference DESC) AS rn
                 FROM gold g JOIN cohort c USING (enterprise_number)) WHERE rn = 1 AND ca IS NOT NULL),
pairs AS (
  SELECT a.enterprise_number, b.enterprise_number AS peer_number, a.ca, b.ca AS peer_ca, a.margin, b.margin AS peer_margin,
         CAST(row_number() OVER (PARTITION BY a.enterprise_number ORDER BY abs(a.ca - b.ca), b.enterprise_number)
              AS INTEGER) AS rank
  FROM latest a JOIN latest b ON a.enterprise_number <> b.enterprise_number AND list_has_any(a.nace_codes, b.nace_codes))
SELECT * FROM pairs WHERE rank <= 5"""


def hotel_sector_summary(spark: SparkSession, root: str) -> DataFrame:
    """Sector benchmark per hotel NACE code among the cohort members' MAIN
    codes (members without one fall under a NULL code): members, members with
    a filing, total latest revenue, average latest net margin and ROE, and
    loss-making members. Every group is a partial aggregate."""
    t = Tables(spark, root)
    cohort = hotel_cohort_members(spark, root)
    per_code = cohort.select("enterprise_number", F.explode_outer("main_codes").alias("NaceCode"))
    latest = latest_filing(gold(spark, root).join(cohort.select("enterprise_number"), "enterprise_number",
                                                  "left_semi"), ["ca", "resultat_net", "marge_nette_pct", "roe_pct"])
    joined = per_code.join(latest, "enterprise_number", "left")
    out = joined.groupBy("NaceCode").agg(
        F.count(F.lit(1)).alias("members"), F.count("year").alias("with_filings"),
        F.sum("ca").alias("revenue_total"), F.round(F.avg("marge_nette_pct"), 2).alias("avg_net_margin_pct"),
        F.round(F.avg("roe_pct"), 2).alias("avg_roe_pct"),
        F.count_if(F.col("resultat_net") < 0).alias("loss_making"))
    labels = nace_newest_labels(french_labels(t.codes))
    return out.join(labels, "NaceCode", "left").select(
        "NaceCode", F.col("DescriptionNace").alias("label"), "members", "with_filings", "revenue_total",
        "avg_net_margin_pct", "avg_roe_pct", "loss_making")


HOTEL_SECTOR_SUMMARY_SQL = f"""WITH {COHORT_WITH},
{sql.GOLD_WITH},
{sql.LABELS_CTE}, {sql.NACE_NEWEST_CTE},
per_code AS (
  SELECT enterprise_number, unnest(CASE WHEN len(nace_codes) = 0 THEN [NULL] ELSE nace_codes END) AS NaceCode
  FROM cohort),
latest AS (
  SELECT * FROM (SELECT g.*, row_number() OVER (PARTITION BY enterprise_number ORDER BY year DESC, reference DESC)
                 AS rn FROM gold g WHERE enterprise_number IN (SELECT enterprise_number FROM cohort)) WHERE rn = 1)
SELECT p.NaceCode, nn.DescriptionNace AS label, count(*) AS members, count(l.year) AS with_filings,
       sum(l.ca) AS revenue_total, round(avg(l.marge_nette_pct), 2) AS avg_net_margin_pct,
       round(avg(l.roe_pct), 2) AS avg_roe_pct, count(*) FILTER (WHERE l.resultat_net < 0) AS loss_making
FROM per_code p LEFT JOIN latest l USING (enterprise_number) LEFT JOIN nace_new nn ON nn.NaceCode = p.NaceCode
GROUP BY p.NaceCode, nn.DescriptionNace"""


def hotel_sector_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per hotel NACE code of the cohort's MAIN codes: members with a filing and
    the quartiles of their latest net margin and ROE (approximate percentiles)."""
    cohort = hotel_cohort_members(spark, root)
    per_code = cohort.select("enterprise_number", F.explode_outer("main_codes").alias("NaceCode"))
    latest = latest_filing(gold(spark, root).join(cohort.select("enterprise_number"), "enterprise_number",
                                                  "left_semi"), ["marge_nette_pct", "roe_pct"])
    return fin.sector_quantiles(per_code.join(latest, "enterprise_number", "inner"), "NaceCode",
                                ["marge_nette_pct", "roe_pct"])


def sector_growth_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Per hotel NACE code, how its members' revenue grew from one year to the
    next: observations, members, shrinking years, and observed percentiles."""
    cohort = hotel_cohort_members(spark, root)
    per_code = cohort.select("enterprise_number", F.explode_outer("main_codes").alias("nace_code"))
    growth = revenue_growth(spark, root, consecutive_only=True).where("growth_pct IS NOT NULL")
    return fin.growth_distribution(per_code.join(growth, "enterprise_number"), "nace_code")


SECTOR_GROWTH_DISTRIBUTION_SQL = f"""WITH {COHORT_WITH},
{sql.GOLD_WITH},
one AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY enterprise_number, year ORDER BY reference DESC) AS rn
                 FROM gold) WHERE rn = 1),
prev AS (SELECT *, lag(ca) OVER w AS p, lag(year) OVER w AS py FROM one
         WINDOW w AS (PARTITION BY enterprise_number ORDER BY year)),
growth AS (SELECT enterprise_number, {_GROWTH.format(ca='ca', prev='p')} AS g FROM prev WHERE py = year - 1),
obs AS (
  SELECT c.nace_code, g.*, row_number() OVER (PARTITION BY nace_code ORDER BY g) AS pos,
         count(*) OVER (PARTITION BY nace_code) AS n
  FROM (SELECT enterprise_number, unnest(CASE WHEN len(nace_codes) = 0 THEN [NULL] ELSE nace_codes END) AS nace_code
        FROM cohort) c JOIN growth g USING (enterprise_number) WHERE g.g IS NOT NULL)
SELECT nace_code, count(DISTINCT enterprise_number) AS members, count(*) AS observations,
       count(*) FILTER (WHERE g < 0) AS shrinking,
       min(g) FILTER (WHERE pos * 100 >= n * 10) AS p10, min(g) FILTER (WHERE pos * 100 >= n * 25) AS p25,
       min(g) FILTER (WHERE pos * 100 >= n * 50) AS median, min(g) FILTER (WHERE pos * 100 >= n * 75) AS p75,
       min(g) FILTER (WHERE pos * 100 >= n * 90) AS p90
FROM obs GROUP BY nace_code"""


def filing_year_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per enterprise with filings: first and last filed year and the years
    in between that have no filing."""
    return fin.filing_year_gaps(gold(spark, root).select("enterprise_number", "year"))


FILING_YEAR_GAPS_SQL = f"""WITH {sql.GOLD_WITH},
y AS (SELECT enterprise_number, min(year) AS first_year, max(year) AS last_year,
             list_sort(list_distinct(list(year))) AS years FROM gold GROUP BY enterprise_number)
SELECT enterprise_number, first_year, last_year, CAST(len(years) AS INTEGER) AS filed_years,
       list_filter(range(first_year, last_year + 1), lambda x: NOT list_contains(years, x)) AS missing_years,
       CAST(len(list_filter(range(first_year, last_year + 1), lambda x: NOT list_contains(years, x))) AS INTEGER)
         AS n_missing
FROM y"""


def _quartile_cols(metric: str) -> str:
    return ", ".join(
        f"max(CASE WHEN {metric} IS NOT NULL AND rn_{metric} = CAST(ceil({q} * n_{metric}) AS BIGINT) "
        f"THEN {metric} END) AS {metric}_{name}"
        for q, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")))


# Exact quartiles (inverted distribution function: the value at rank ceil(p * n)
# among non-NULL values), which the approximate percentiles equal on groups of
# this size.
HOTEL_SECTOR_QUANTILES_SQL = f"""WITH {COHORT_WITH},
{sql.GOLD_WITH},
per_code AS (
  SELECT enterprise_number, unnest(CASE WHEN len(nace_codes) = 0 THEN [NULL] ELSE nace_codes END) AS NaceCode
  FROM cohort),
latest AS (
  SELECT * FROM (SELECT g.*, row_number() OVER (PARTITION BY enterprise_number ORDER BY year DESC, reference DESC)
                 AS rn FROM gold g WHERE enterprise_number IN (SELECT enterprise_number FROM cohort)) WHERE rn = 1),
j AS (
  SELECT p.NaceCode, l.marge_nette_pct, l.roe_pct,
         row_number() OVER (PARTITION BY p.NaceCode ORDER BY l.marge_nette_pct NULLS LAST) AS rn_marge_nette_pct,
         count(l.marge_nette_pct) OVER (PARTITION BY p.NaceCode) AS n_marge_nette_pct,
         row_number() OVER (PARTITION BY p.NaceCode ORDER BY l.roe_pct NULLS LAST) AS rn_roe_pct,
         count(l.roe_pct) OVER (PARTITION BY p.NaceCode) AS n_roe_pct
  FROM per_code p JOIN latest l USING (enterprise_number))
SELECT NaceCode, count(*) AS members, {_quartile_cols('marge_nette_pct')}, {_quartile_cols('roe_pct')}
FROM j GROUP BY NaceCode"""
