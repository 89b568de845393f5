"""Fragments for the reference SQL kept beside each plan.

The reference queries restate what a plan returns in plain SQL over the raw
tables (DuckDB dialect); tests run both and compare. They share these
fragments so that key cleaning, blank handling and label lookup read the same
everywhere.
"""

from __future__ import annotations

from regfin.functions.text import WHITESPACE

KEY_CLASS = f"[.{WHITESPACE}]"
BLANK_RE = f"^[{WHITESPACE}]*$"
EDGE_RE = f"^[{WHITESPACE}]+|[{WHITESPACE}]+$"


def ck(col: str) -> str:
    """Cleaned key."""
    return f"regexp_replace({col}, '{KEY_CLASS}', '', 'g')"


def nb(col: str) -> str:
    """NULL when blank, else the value."""
    return f"(CASE WHEN regexp_matches({col}, '{BLANK_RE}') THEN NULL ELSE {col} END)"


def strip(col: str) -> str:
    return f"regexp_replace({col}, '{EDGE_RE}', '', 'g')"


# French labels: smallest Description per (Category, Code).
LABELS_CTE = """lab AS (
  SELECT Category, Code, min(Description) AS label FROM codes
  WHERE Language IN ('FR', '1') GROUP BY Category, Code)"""

# First enterprise line per non-empty clean key.
ENT_CTE = f"""ent AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT * REPLACE ({ck('EnterpriseNumber')} AS EnterpriseNumber),
           row_number() OVER (PARTITION BY {ck('EnterpriseNumber')} ORDER BY _seq) AS rn
    FROM enterprise WHERE {ck('EnterpriseNumber')} <> '') WHERE rn = 1)"""

# Newest-version NACE label per code.
NACE_NEWEST_CTE = """nace_new AS (
  SELECT Code AS NaceCode, arg_min_null(label, CASE Category WHEN 'Nace2025' THEN 0 WHEN 'Nace2008' THEN 1 ELSE 2 END)
         AS DescriptionNace
  FROM lab WHERE Category IN ('Nace2025', 'Nace2008', 'Nace2003') GROUP BY Code)"""


def names_cte(name: str, types: dict[str, str]) -> str:
    """Preferred names per entity and type: language 1, then 2, then any; then _seq."""
    cols = ",\n         ".join(
        f"arg_min_null(Denomination, CASE WHEN TypeOfDenomination = '{t}' THEN lr * 1e15 + _seq END) AS {col}"
        for t, col in types.items())
    type_list = ", ".join(f"'{t}'" for t in types)
    return f"""{name} AS (
  SELECT EntityNumber, {cols}
  FROM (SELECT {ck('EntityNumber')} AS EntityNumber, TypeOfDenomination, Denomination, _seq,
               CASE Language WHEN '1' THEN 0 WHEN '2' THEN 1 ELSE 2 END AS lr
        FROM denomination WHERE TypeOfDenomination IN ({type_list}))
  GROUP BY EntityNumber)"""


def rego_cte(name: str, prefix: str = "") -> str:
    """Registered address per entity: REGO row with the smallest _seq, French else Dutch."""
    return f"""{name} AS (
  SELECT EntityNumber, Zipcode AS {prefix}CodePostal,
         coalesce({nb('MunicipalityFR')}, {nb('MunicipalityNL')}) AS {prefix}Commune,
         coalesce({nb('StreetFR')}, {nb('StreetNL')}) AS {prefix}Rue,
         HouseNumber AS {prefix}Numero, Box AS {prefix}Boite,
         coalesce({nb('CountryFR')}, {nb('CountryNL')}) AS {prefix}Pays
  FROM (SELECT *, {ck('EntityNumber')} AS EntityNumber_c,
               row_number() OVER (PARTITION BY {ck('EntityNumber')} ORDER BY _seq) AS rn
        FROM address WHERE TypeOfAddress = 'REGO') t
  WHERE rn = 1)""".replace("SELECT EntityNumber,", "SELECT EntityNumber_c AS EntityNumber,", 1)


MAIN_CTE = f"""main AS (
  SELECT EntityNumber, NaceCode, NaceVersion, ActivityGroup FROM (
    SELECT {ck('EntityNumber')} AS EntityNumber, NaceCode, NaceVersion, ActivityGroup,
           row_number() OVER (PARTITION BY {ck('EntityNumber')}
                              ORDER BY TRY_CAST(NaceVersion AS INTEGER) DESC NULLS LAST, _seq) AS rn
    FROM activity WHERE Classification = 'MAIN') WHERE rn = 1)"""

CONTACT_CTE = f"""contacts AS (
  SELECT EntityNumber,
         arg_min_null(Value, CASE WHEN ContactType = 'TEL' THEN _seq END) AS TEL,
         arg_min_null(Value, CASE WHEN ContactType = 'EMAIL' THEN _seq END) AS EMAIL,
         arg_min_null(Value, CASE WHEN ContactType = 'WEB' THEN _seq END) AS WEB,
         arg_min_null(Value, CASE WHEN ContactType = 'FAX' THEN _seq END) AS FAX
  FROM (SELECT {ck('EntityNumber')} AS EntityNumber, ContactType, Value, _seq FROM contact
        WHERE EntityContact = 'ENT')
  GROUP BY EntityNumber)"""

PROFILE_CTE = f"""profile AS (
  SELECT e.EnterpriseNumber, n.NomPrincipal, n.NomCommercial, e.Status, ls.label AS StatutLibelle,
         e.JuridicalSituation, lsi.label AS SituationJuridique, e.JuridicalForm, lf.label AS FormeJuridique,
         e.TypeOfEnterprise, lt.label AS TypeEntreprise, e.StartDate,
         a.CodePostal, a.Commune, a.Rue, a.Numero, a.Boite, a.Pays,
         m.NaceCode, m.NaceVersion, nn.DescriptionNace, c.TEL, c.EMAIL, c.WEB, c.FAX
  FROM ent e
  LEFT JOIN names n ON n.EntityNumber = e.EnterpriseNumber
  LEFT JOIN rego a ON a.EntityNumber = e.EnterpriseNumber
  LEFT JOIN main m ON m.EntityNumber = e.EnterpriseNumber
  LEFT JOIN nace_new nn ON nn.NaceCode = m.NaceCode
  LEFT JOIN contacts c ON c.EntityNumber = e.EnterpriseNumber
  LEFT JOIN lab ls ON ls.Category = 'Status' AND ls.Code = e.Status
  LEFT JOIN lab lsi ON lsi.Category = 'JuridicalSituation' AND lsi.Code = e.JuridicalSituation
  LEFT JOIN lab lf ON lf.Category = 'JuridicalForm' AND lf.Code = e.JuridicalForm
  LEFT JOIN lab lt ON lt.Category = 'TypeOfEnterprise' AND lt.Code = e.TypeOfEnterprise)"""

# All CTEs needed by PROFILE_CTE, in dependency order.
PROFILE_WITH = ",\n".join([LABELS_CTE, ENT_CTE, NACE_NEWEST_CTE,
                           names_cte("names", {"001": "NomPrincipal", "002": "NomCommercial"}),
                           rego_cte("rego"), MAIN_CTE, CONTACT_CTE, PROFILE_CTE])

# ----------------------------------------------------------------- filings

FILING_PATH_SQL = r"^filings/([^/]+)/([0-9]{4})/([^/]+)\.csv$"
NUMERIC_SQL = r"^-?[0-9]+(\.[0-9]+)?$"


def amount_col(code: str) -> str:
    return (f"max(CASE WHEN k = '{code}' AND regexp_matches(v, '{NUMERIC_SQL}') "
            f"THEN CAST(v AS DOUBLE) END)")


FILING_CODES = ("70", "60", "71", "9901", "9904", "54/58", "54", "5", "17", "43", "10/15", "10", "100",
                "9906", "630", "20/58", "9087", "62", "670/3")


def code_alias(code: str) -> str:
    return "a_" + code.replace("/", "_")


# One row per filing with the amount of each code used by the KPIs (NULL when absent).
FILING_AMOUNTS_CTE = f"""lines AS (
  SELECT file_path, line_no,
         regexp_replace(key, '^[ "]+|[ "]+$', '', 'g') AS k,
         regexp_replace(value, '^[ "]+|[ "]+$', '', 'g') AS raw, replace(raw, ',', '.') AS v
  FROM filing_lines
  WHERE regexp_matches(file_path, '{FILING_PATH_SQL}') AND key IS NOT NULL),
last_lines AS (
  SELECT file_path, k, v, raw FROM (
    SELECT *, row_number() OVER (PARTITION BY file_path, k ORDER BY line_no DESC) AS rn FROM lines)
  WHERE rn = 1),
amounts AS (
  SELECT regexp_extract(file_path, '{FILING_PATH_SQL}', 1) AS enterprise_number,
         CAST(regexp_extract(file_path, '{FILING_PATH_SQL}', 2) AS INTEGER) AS year,
         regexp_extract(file_path, '{FILING_PATH_SQL}', 3) AS reference,
         max(CASE WHEN k = 'Accounting period start date' AND NOT coalesce(regexp_matches(v, '{NUMERIC_SQL}'), false) THEN v END) AS period_start,
         max(CASE WHEN k = 'Accounting period end date' AND NOT coalesce(regexp_matches(v, '{NUMERIC_SQL}'), false) THEN v END) AS period_end,
         max(CASE WHEN k = 'Entity name' AND NOT coalesce(regexp_matches(v, '{NUMERIC_SQL}'), false) THEN raw END) AS entity_name,
         max(CASE WHEN k = 'Model code' AND NOT coalesce(regexp_matches(v, '{NUMERIC_SQL}'), false) THEN v END) AS schema_type,
         {(','+chr(10)+'         ').join(f"{amount_col(c)} AS {code_alias(c)}" for c in FILING_CODES)}
  FROM last_lines GROUP BY file_path),
measures AS (
  SELECT enterprise_number, year, reference, period_start, period_end, entity_name, schema_type,
         coalesce(a_70, 0.0) AS ca, coalesce(a_60, 0.0) AS achats, coalesce(a_71, 0.0) AS var_stocks,
         coalesce(a_9901, 0.0) AS ebit, coalesce(a_9904, 0.0) AS resultat_net,
         coalesce(a_54_58, a_54, a_5, 0.0) AS tresorerie,
         coalesce(a_17, 0.0) + coalesce(a_43, 0.0) AS dettes_financieres,
         coalesce(a_10_15, a_10, 0.0) AS fonds_propres, coalesce(a_100, 0.0) AS capital_souscrit,
         coalesce(a_9906, 0.0) AS chiffre_affaires_net, coalesce(a_630, 0.0) AS amortissements
  FROM amounts)"""


def ratio_sql(num: str, den: str, scale: str, digits: int, zero_null: bool) -> str:
    zero = f"WHEN {num} IS NULL OR {num} = 0 THEN NULL " if zero_null else ""
    return (f"(CASE WHEN {den} IS NULL OR {den} = 0 THEN NULL {zero}"
            f"ELSE round({num} / {den} * {scale}, {digits}) END)")


def kpi_cte(name: str, zero_null: bool, liq_digits: int) -> str:
    """Gold or refresh KPIs from ``measures``."""
    mb = "(CASE WHEN ca <> 0 THEN ca - achats + var_stocks END)"
    eb = "(CASE WHEN ebit <> 0 THEN ebit + amortissements END)"
    return f"""{name}_base AS (
  SELECT *, {mb} AS mb, {eb} AS eb FROM measures),
{name} AS (
  SELECT enterprise_number, year, reference,
         nullif(ca, 0) AS ca, nullif(ebit, 0) AS ebit, nullif(resultat_net, 0) AS resultat_net,
         nullif(tresorerie, 0) AS tresorerie, nullif(dettes_financieres, 0) AS dettes_financieres,
         nullif(fonds_propres, 0) AS fonds_propres, nullif(mb, 0) AS marge_brute, nullif(eb, 0) AS ebitda,
         {ratio_sql('resultat_net', 'ca', '100', 2, zero_null)} AS marge_nette_pct,
         {ratio_sql('mb', 'ca', '100', 2, zero_null)} AS marge_brute_pct,
         {ratio_sql('eb', 'ca', '100', 2, True)} AS taux_ebitda_pct,
         {ratio_sql('resultat_net', 'fonds_propres', '100', 2, zero_null)} AS roe_pct,
         {ratio_sql('dettes_financieres', 'fonds_propres', '100', 2, zero_null)} AS taux_endettement_pct,
         {ratio_sql('tresorerie', 'dettes_financieres', '1', liq_digits, zero_null)} AS liquidite
  FROM {name}_base)"""


GOLD_WITH = FILING_AMOUNTS_CTE + ",\n" + kpi_cte("gold", False, 3)

SUMMARY_CTE = f"""summary AS (
  SELECT enterprise_number, year, reference,
         coalesce(a_70, 0.0) AS chiffre_affaires,
         coalesce(a_70, 0.0) - coalesce(a_60, 0.0) AS marge_brute,
         coalesce(a_9901, 0.0) + coalesce(a_630, 0.0) AS ebitda,
         coalesce(a_9904, 0.0) AS resultat_net, coalesce(a_54_58, 0.0) AS tresorerie,
         coalesce(a_17, 0.0) + coalesce(a_43, 0.0) AS dettes_fin, coalesce(a_10_15, 0.0) AS fonds_propres,
         coalesce(a_20_58, 0.0) AS total_actif
  FROM amounts),
summary_kpis AS (
  SELECT *,
         {ratio_sql('resultat_net', 'chiffre_affaires', '100', 2, False)} AS marge_nette,
         {ratio_sql('marge_brute', 'chiffre_affaires', '100', 2, False)} AS taux_marge_brute,
         {ratio_sql('ebitda', 'chiffre_affaires', '100', 2, False)} AS taux_ebitda,
         dettes_fin - tresorerie AS dette_nette,
         {ratio_sql('fonds_propres', 'total_actif', '100', 2, False)} AS autonomie_fin
  FROM summary)"""

SUMMARY_WITH = FILING_AMOUNTS_CTE + ",\n" + SUMMARY_CTE

# ----------------------------------------------------------------- outcomes

FOLD_CTE = f"""ev AS (
  SELECT DISTINCT event_id, {ck('enterprise_number')} AS enterprise_number, status, filings_count, error, "at"
  FROM outcomes),
fold AS (
  SELECT enterprise_number,
         arg_max_null(status, (epoch_us("at"), event_id)) AS status,
         max("at") AS updated_at,
         arg_max_null(filings_count, CASE WHEN status = 'done' THEN (epoch_us("at"), event_id) END) AS done_count,
         arg_max_null(status, CASE WHEN status <> 'in_progress' THEN (epoch_us("at"), event_id) END) AS final_status,
         arg_max_null(error, CASE WHEN status <> 'in_progress' THEN (epoch_us("at"), event_id) END) AS final_error,
         arg_max_null(error, CASE WHEN status = 'failed' THEN (epoch_us("at"), event_id) END) AS failed_error,
         count(CASE WHEN status = 'done' THEN 1 END) AS n_done
  FROM ev GROUP BY enterprise_number)"""

# ----------------------------------------------------------------- deposits

# Deposit catalogue from landed JSON pages: one row per (enterprise, id), the latest fetch describing it.
DEPOSITS_CTE = """dep_pages AS (
  SELECT enterprise_number, fetched_at, page, body FROM landed_pages
  WHERE source = 'deposits' AND status = 200 AND body IS NOT NULL AND ltrim(body) LIKE '{%' AND json_valid(body)),
dep_items AS (
  SELECT enterprise_number, fetched_at, page, unnest(json_extract(body, '$.content[*]')) AS d FROM dep_pages),
dep_rows AS (
  SELECT enterprise_number, d->>'id' AS id, d->>'reference' AS reference, d->>'periodEndDate' AS period_end_date,
         TRY_CAST(d->>'periodEndDateYear' AS INTEGER) AS period_end_year, d->>'depositDate' AS deposit_date,
         d->>'modelCode' AS model_code, TRY_CAST(d->>'migration' AS BOOLEAN) AS migration, fetched_at, page
  FROM dep_items WHERE d->>'id' IS NOT NULL),
catalog AS (
  SELECT * EXCLUDE (rn, fetched_at, page) FROM (
    SELECT *, row_number() OVER (PARTITION BY enterprise_number, id ORDER BY fetched_at DESC, page) AS rn
    FROM dep_rows) WHERE rn = 1),
eligible AS (
  SELECT enterprise_number, reference, year FROM (
    SELECT enterprise_number, coalesce(reference, id) AS reference,
           CAST(coalesce(period_end_year, TRY_CAST(substr(period_end_date, 1, 4) AS INTEGER)) AS INTEGER) AS year,
           migration FROM catalog)
  WHERE year IS NOT NULL AND year >= 2021 AND NOT coalesce(migration, false)),
paths AS (SELECT DISTINCT file_path FROM filing_lines),
targets AS (
  SELECT *, 'filings/' || enterprise_number || '/' || CAST(year AS VARCHAR) || '/' || reference || '.csv'
         AS target_path FROM eligible),
landed AS (SELECT * FROM targets WHERE target_path IN (SELECT file_path FROM paths))"""

# Collection state (interrupted attempts failed) on top of FOLD_CTE.
STATE_CTE = """state AS (
  SELECT enterprise_number, CASE WHEN status = 'in_progress' THEN 'failed' ELSE status END AS status,
         CAST(coalesce(done_count, 0) AS INTEGER) AS filings_count FROM fold),
changed AS (
  SELECT s.enterprise_number, s.filings_count, l.live_count, l.live_count - s.filings_count AS new_count
  FROM state s JOIN (SELECT enterprise_number, count(*) AS live_count FROM eligible GROUP BY 1) l
    USING (enterprise_number)
  WHERE s.status = 'done' AND l.live_count > s.filings_count)"""

# ----------------------------------------------------------------- JSON pages


def json_elements_cte(name: str, source: str, members: tuple[str, ...]) -> str:
    """Elements of the latest status-200 fetch of each (enterprise, page) of a
    source: the body list itself, else the first member present of an object;
    ``s`` is the element, ``i`` its 1-based position in the page."""
    member_cases = " ".join(f"WHEN json_exists(body, '$.{m}') THEN json_extract(body, '$.{m}[*]')" for m in members)
    return f"""{name}_pages AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY enterprise_number, page ORDER BY fetched_at DESC) AS rn
                 FROM landed_pages WHERE source = '{source}' AND status = 200)
  WHERE rn = 1 AND body IS NOT NULL AND json_valid(body)),
{name}_lists AS (
  SELECT enterprise_number, page,
         CASE WHEN ltrim(body) LIKE '[%' THEN json_extract(body, '$[*]')
              WHEN ltrim(body) LIKE '{{%' THEN CASE {member_cases} END END AS l
  FROM {name}_pages),
{name} AS (
  SELECT enterprise_number, page, unnest(l) AS s, generate_subscripts(l, 1) AS i FROM {name}_lists
  WHERE l IS NOT NULL)"""


# ----------------------------------------------------------------- HTML pages (RE2 patterns)

HTML_TABLE = r"(?is)<table\b[^>]*>(.*?)</table>"
HTML_CLASS_TABLE = r"""(?is)<table\b[^>]*\bclass\s*=\s*["'](?:[^"']*\s)?table(?:\s[^"']*)?["'][^>]*>(.*?)</table>"""
HTML_ROW = r"(?is)<tr\b[^>]*>(.*?)</tr>"
HTML_CELL = r"(?is)<td\b[^>]*>(.*?)</td>"
HTML_HREF = r"""(?is)<a\b[^>]*?\bhref\s*=\s*["']([^"']*)["']"""


def quoted(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("'", "''") + "'"


def cells_sql(row: str) -> str:
    """Text of each td of a row: tags removed, white space trimmed."""
    text = strip("regexp_replace(c, '<[^>]*>', '', 'g')")
    return f"list_transform(regexp_extract_all({row}, {quoted(HTML_CELL)}, 1), lambda c: {text})"


def officer_rows_sql(body: str) -> str:
    """Officer cell lists of a register page: rows of class-table tables, the
    first dropped, rows with 3 or more cells kept."""
    rows = (f"flatten(list_transform(regexp_extract_all({body}, {quoted(HTML_CLASS_TABLE)}, 1), "
            f"lambda t: regexp_extract_all(t, {quoted(HTML_ROW)}, 1)))")
    return f"list_filter(list_transform(({rows})[2:], lambda r: {cells_sql('r')}), lambda c: len(c) >= 3)"


def publication_rows_sql(body: str, host: str) -> str:
    """Publication rows of a listing page: every table's rows after its first,
    with 3 or more cells and a digit in the first, as (date, numac, type, link)."""
    per_table = (f"lambda t: list_transform((regexp_extract_all(t, {quoted(HTML_ROW)}, 1))[2:], "
                 f"lambda r: {{'c': {cells_sql('r')}, 'href': regexp_extract(r, {quoted(HTML_HREF)}, 1)}})")
    rows = f"flatten(list_transform(regexp_extract_all({body}, {quoted(HTML_TABLE)}, 1), {per_table}))"
    kept = f"list_filter({rows}, lambda x: len(x.c) >= 3 AND regexp_matches(x.c[1], '[0-9]'))"
    link = f"CASE WHEN starts_with(x.href, '/') THEN {quoted(host)} || x.href ELSE x.href END"
    return f"list_transform({kept}, lambda x: {{'date': x.c[1], 'numac': x.c[2], 'type': x.c[3], 'link': {link}}})"


def first_data_table_sql(body: str) -> str:
    """Cell lists of the first table of a page that has data rows (rows after
    its first with 3 or more cells)."""
    per_table = (f"list_transform(regexp_extract_all({body}, {quoted(HTML_TABLE)}, 1), "
                 f"lambda t: list_filter(list_transform((regexp_extract_all(t, {quoted(HTML_ROW)}, 1))[2:], "
                 f"lambda r: {cells_sql('r')}), lambda c: len(c) >= 3))")
    return f"(list_filter({per_table}, lambda t: len(t) > 0))[1]"


def _not_closing(tag: str) -> str:
    """RE2 for '<' that does not start the closing tag of ``tag``."""
    alts, prefix = ["[^/]"], "/"
    for ch in tag:
        alts.append(f"{prefix}[^{ch}]")
        prefix += ch
    alts.append(prefix + "[^\\s>]")
    return "<(?:" + "|".join(alts) + ")"


def anchor_pattern_re2(keywords, tags) -> str:
    """RE2 form of the heading anchor: an element of ``tags`` whose text before
    its closing tag contains a keyword (one alternative per tag name)."""
    kw = "|".join(keywords)
    alts = [f"<{t}\\b[^>]*>(?:[^<]|{_not_closing(t)}[^>]*>)*?(?:{kw})" for t in tags]
    return "(?:" + "|".join(alts) + ")"


def rows_after_anchor_sql(body: str, keywords, tags, min_cells: int) -> str:
    """Cell lists of the rows after the first of the first table that starts
    after the first anchor element; NULL without anchor or table."""
    anchor = anchor_pattern_re2(keywords, tags)
    prefix = f"regexp_extract({body}, {quoted('(?is)^(.*?)' + anchor)}, 1)"
    found = f"regexp_matches({body}, {quoted('(?is)' + anchor)})"
    rest = f"substr({body}, length({prefix}) + 2)"
    table = f"regexp_extract({rest}, {quoted(HTML_TABLE)}, 1)"
    has_table = f"regexp_matches({rest}, {quoted(HTML_TABLE)})"
    rows = (f"list_filter(list_transform((regexp_extract_all({table}, {quoted(HTML_ROW)}, 1))[2:], "
            f"lambda r: {cells_sql('r')}), lambda c: len(c) >= {min_cells} AND coalesce(c[1], '') <> '')")
    return f"CASE WHEN {found} AND {has_table} THEN {rows} END"
