"""Profile and fact-sheet plans over the register tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regfin.functions.text import clean_key
from regfin.operators import codes, profiles, stats
from regfin.operators.clean import first_enterprises
from regfin.operators.select import dedup_activities, preferred_names, registered_address
from regfin.plans import sql
from regfin.plans.registry import ADDRESS_LINES_CTE, DEDUP_ACTIVITIES_CTE
from regfin.session import staged
from regfin.sources.tables import Tables

ck, nb = sql.ck, sql.nb

ENTERPRISE_PROFILE_COLUMNS = ("EnterpriseNumber", "NomPrincipal", "NomCommercial", "Status", "StatutLibelle",
                              "JuridicalForm", "FormeJuridique", "SituationJuridique", "TypeEntreprise",
                              "StartDate", "CodePostal", "Commune", "Rue", "Pays", "NaceCode", "NaceVersion",
                              "DescriptionNace", "TEL", "EMAIL", "WEB", "FAX")


def full_profile(t: Tables) -> DataFrame:
    """The complete flat profile (every column of the profile table)."""
    return profiles.enterprise_profile(t.enterprise, t.denomination, t.address, t.activity, t.contact,
                                       codes.french_labels(t.codes))


def enterprise_profile(spark: SparkSession, root: str) -> DataFrame:
    """One flat profile per enterprise."""
    return full_profile(Tables(spark, root)).select(*ENTERPRISE_PROFILE_COLUMNS)


ENTERPRISE_PROFILE_SQL = f"WITH {sql.PROFILE_WITH}\nSELECT {', '.join(ENTERPRISE_PROFILE_COLUMNS)} FROM profile"


def establishment_profile(spark: SparkSession, root: str) -> DataFrame:
    """Each establishment with its own name and address and its parent's name and form."""
    t = Tables(spark, root)
    return profiles.establishment_profile(t.establishment, t.enterprise, t.denomination, t.address,
                                          codes.french_labels(t.codes))


PARENT_WITH = f"""{sql.LABELS_CTE}, {sql.ENT_CTE},
{sql.names_cte('pnames', {'001': 'NomPrincipal'})},
parent AS (
  SELECT e.EnterpriseNumber, n.NomPrincipal AS NomEntrepriseParent, l.label AS FormeJuridiqueParent
  FROM ent e LEFT JOIN pnames n ON n.EntityNumber = e.EnterpriseNumber
  LEFT JOIN lab l ON l.Category = 'JuridicalForm' AND l.Code = e.JuridicalForm)"""

ESTABLISHMENT_PROFILE_CTE = f"""{PARENT_WITH},
{sql.names_cte('snames', {'003': 'NomEtablissement'})},
{sql.rego_cte('srego', 'Estab')},
est_profile AS (
  SELECT {ck('s.EstablishmentNumber')} AS EstablishmentNumber, {ck('s.EnterpriseNumber')} AS EnterpriseNumber,
         p.NomEntrepriseParent, p.FormeJuridiqueParent, s.StartDate, n.NomEtablissement,
         a.EstabCodePostal, a.EstabCommune, a.EstabRue, a.EstabNumero, a.EstabPays
  FROM establishment s
  LEFT JOIN snames n ON n.EntityNumber = {ck('s.EstablishmentNumber')}
  LEFT JOIN srego a ON a.EntityNumber = {ck('s.EstablishmentNumber')}
  LEFT JOIN parent p ON p.EnterpriseNumber = {ck('s.EnterpriseNumber')})"""

ESTABLISHMENT_PROFILE_SQL = f"WITH {ESTABLISHMENT_PROFILE_CTE}\nSELECT * FROM est_profile"


def all_activities(spark: SparkSession, root: str) -> DataFrame:
    """Every activity row with its NACE label and the entity's legal name."""
    t = Tables(spark, root)
    return profiles.all_activities(t.activity, t.denomination, codes.french_labels(t.codes))


ALL_ACTIVITIES_CTE = f"""{sql.LABELS_CTE}, {sql.NACE_NEWEST_CTE},
{sql.names_cte('anames', {'001': 'NomPrincipal'})},
all_acts AS (
  SELECT a._seq, {ck('a.EntityNumber')} AS EntityNumber, n.NomPrincipal, a.ActivityGroup, a.NaceVersion,
         a.NaceCode, nn.DescriptionNace, a.Classification
  FROM activity a
  LEFT JOIN anames n ON n.EntityNumber = {ck('a.EntityNumber')}
  LEFT JOIN nace_new nn ON nn.NaceCode = a.NaceCode)"""

ALL_ACTIVITIES_SQL = f"WITH {ALL_ACTIVITIES_CTE}\nSELECT * FROM all_acts"


def branch_profile(spark: SparkSession, root: str) -> DataFrame:
    """Each foreign-company branch with its parent's name and legal form."""
    t = Tables(spark, root)
    return profiles.branch_profile(t.branch, t.enterprise, t.denomination, codes.french_labels(t.codes))


BRANCH_PROFILE_SQL = f"""WITH {PARENT_WITH}
SELECT b.Id AS BranchId, {ck('b.EnterpriseNumber')} AS EnterpriseNumber, p.NomEntrepriseParent,
       p.FormeJuridiqueParent, b.StartDate
FROM branch b LEFT JOIN parent p ON p.EnterpriseNumber = {ck('b.EnterpriseNumber')}"""


def directory(t: Tables) -> DataFrame:
    return profiles.company_directory(full_profile(t), t.establishment, t.activity)


def company_directory(spark: SparkSession, root: str) -> DataFrame:
    """Enterprise profiles with counts of sites, activity rows and distinct codes."""
    return directory(Tables(spark, root)).select("EnterpriseNumber", "NomPrincipal", "NaceCode", "CodePostal",
                                                 "NbEtablissements", "NbActivites", "NbActivitesUniques")


DIRECTORY_CTE = f"""{sql.PROFILE_WITH},
site_counts AS (SELECT {ck('EnterpriseNumber')} AS EnterpriseNumber, count(*) AS NbEtablissements
                FROM establishment GROUP BY 1),
act_counts AS (SELECT {ck('EntityNumber')} AS EnterpriseNumber, count(*) AS NbActivites,
                      count(DISTINCT NaceCode) AS NbActivitesUniques FROM activity GROUP BY 1),
directory AS (
  SELECT p.*, s.NbEtablissements, a.NbActivites, a.NbActivitesUniques
  FROM profile p LEFT JOIN site_counts s USING (EnterpriseNumber) LEFT JOIN act_counts a USING (EnterpriseNumber))"""

COMPANY_DIRECTORY_SQL = (f"WITH {DIRECTORY_CTE}\nSELECT EnterpriseNumber, NomPrincipal, NaceCode, CodePostal, "
                         "NbEtablissements, NbActivites, NbActivitesUniques FROM directory")


def general_info(spark: SparkSession, root: str) -> DataFrame:
    """Fact-sheet header per enterprise: French and Dutch names, dotted and VAT numbers, address line,
    main NACE code with its activity-group label, start date and status."""
    t = Tables(spark, root)
    return profiles.general_info(t.enterprise, t.denomination, t.address, t.activity, codes.french_labels(t.codes))


def _bracket(col: str, cat: str) -> str:
    s = sql.strip(f"e.{col}")
    return (f"CASE WHEN e.{col} IS NOT NULL THEN coalesce((SELECT label FROM lab WHERE Category = '{cat}' "
            f"AND Code = {s}), '[' || {s} || ']') END")


def _dotted(col: str) -> str:
    return (f"CASE WHEN length({col}) = 10 THEN substr({col}, 1, 4) || '.' || substr({col}, 5, 3) || '.' || "
            f"substr({col}, 8, 3) ELSE {col} END")


GENERAL_INFO_SQL = f"""WITH {sql.LABELS_CTE}, {sql.ENT_CTE}, {sql.MAIN_CTE}, {ADDRESS_LINES_CTE},
nl AS (
  SELECT EntityNumber,
         arg_min_null(d, CASE WHEN Language = '1' AND d IS NOT NULL THEN tr * 1e15 + _seq END) AS name_fr,
         arg_min_null(d, CASE WHEN Language = '2' AND d IS NOT NULL THEN tr * 1e15 + _seq END) AS name_nl
  FROM (SELECT {ck('EntityNumber')} AS EntityNumber, Language, _seq, {nb('Denomination')} AS d,
               CASE WHEN TypeOfDenomination = '001' THEN 0 ELSE 1 END AS tr FROM denomination)
  GROUP BY EntityNumber)
SELECT e.EnterpriseNumber, coalesce(n.name_fr, 'N/A') AS name_fr, coalesce(n.name_nl, 'N/A') AS name_nl,
       {_dotted('e.EnterpriseNumber')} AS number_dotted, 'BE ' || {_dotted('e.EnterpriseNumber')} AS vat,
       coalesce(l.address_line, 'N/A') AS address_line,
       CASE WHEN m.NaceCode IS NOT NULL OR m.EntityNumber IS NOT NULL THEN
         m.NaceCode || ' — ' || CASE WHEN m.ActivityGroup IS NOT NULL THEN
           coalesce((SELECT label FROM lab WHERE Category = 'ActivityGroup' AND Code = {sql.strip('m.ActivityGroup')}),
                    '[' || {sql.strip('m.ActivityGroup')} || ']') END END AS main_activity,
       e.StartDate AS start_date, e.Status AS status
FROM ent e LEFT JOIN nl n ON n.EntityNumber = e.EnterpriseNumber
LEFT JOIN lines l ON l.EntityNumber = e.EnterpriseNumber
LEFT JOIN main m ON m.EntityNumber = e.EnterpriseNumber"""


def legal_info(spark: SparkSession, root: str) -> DataFrame:
    """Legal facts per enterprise row: VAT number and the form, situation, type and status labels
    (``[code]`` when a code has no label)."""
    t = Tables(spark, root)
    return profiles.legal_info(t.enterprise, codes.french_labels(t.codes))


LEGAL_INFO_SQL = f"""WITH {sql.LABELS_CTE},
e AS (SELECT * REPLACE ({ck('EnterpriseNumber')} AS EnterpriseNumber) FROM enterprise
      WHERE {ck('EnterpriseNumber')} <> '')
SELECT _seq, EnterpriseNumber, 'BE ' || {_dotted('EnterpriseNumber')} AS vat,
       {_bracket('JuridicalForm', 'JuridicalForm')} AS form,
       {_bracket('JuridicalSituation', 'JuridicalSituation')} AS situation,
       {_bracket('TypeOfEnterprise', 'TypeOfEnterprise')} AS type,
       {_bracket('Status', 'Status')} AS status,
       StartDate AS start_date
FROM e"""


def activity_listing(spark: SparkSession, root: str) -> DataFrame:
    """Each entity's activities with labels, ranked by version then classification."""
    t = Tables(spark, root)
    return profiles.activity_listing(t.activity, codes.french_labels(t.codes))


ACTIVITY_LISTING_SQL = f"""WITH {sql.LABELS_CTE}
SELECT a._seq, {ck('a.EntityNumber')} AS EntityNumber,
       CAST(row_number() OVER (PARTITION BY {ck('a.EntityNumber')}
            ORDER BY TRY_CAST(a.NaceVersion AS INTEGER) DESC NULLS LAST, a.Classification ASC NULLS LAST, a._seq)
            AS INTEGER) AS rank,
       a.NaceCode, coalesce(v.label, g.label) AS nace_label, c.label AS classification_label,
       gr.label AS group_label
FROM activity a
LEFT JOIN lab v ON v.Category = 'Nace' || a.NaceVersion AND v.Code = a.NaceCode
LEFT JOIN lab g ON g.Category = 'NaceCode' AND g.Code = a.NaceCode
LEFT JOIN lab c ON c.Category = 'Classification' AND c.Code = a.Classification
LEFT JOIN lab gr ON gr.Category = 'ActivityGroup' AND gr.Code = a.ActivityGroup"""


def establishment_listing(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """Each enterprise's first sites, newest first, with address line and total."""
    t = Tables(spark, root)
    return profiles.establishment_listing(t.establishment, t.address, n)


_DMY = sql.strip("s.StartDate")
ESTABLISHMENT_LISTING_SQL = f"""WITH {ADDRESS_LINES_CTE},
s AS (
  SELECT {ck('s.EnterpriseNumber')} AS EnterpriseNumber, {ck('s.EstablishmentNumber')} AS EstablishmentNumber,
         s.StartDate,
         CASE WHEN regexp_matches({_DMY}, '^[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}$')
                THEN TRY_CAST(substr({_DMY}, 7, 4) || '-' || substr({_DMY}, 4, 2) || '-' || substr({_DMY}, 1, 2) AS DATE)
         END AS d
  FROM establishment s),
r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY EnterpriseNumber ORDER BY d DESC NULLS LAST, EstablishmentNumber)
                 AS INTEGER) AS position,
         count(*) OVER (PARTITION BY EnterpriseNumber) AS total
  FROM s)
SELECT r.EnterpriseNumber, r.position, r.EstablishmentNumber, r.StartDate,
       coalesce(l.address_line, 'N/A') AS address_line, r.total
FROM r LEFT JOIN lines l ON l.EntityNumber = r.EstablishmentNumber
WHERE r.position <= 20"""


def company_summary(spark: SparkSession, root: str) -> DataFrame:
    """Card summary per enterprise: display name, one-line address, active flag, main activity codes
    and the first three other codes."""
    t = Tables(spark, root)
    return profiles.company_summary(t.enterprise, t.denomination, t.address, t.activity)


COMPANY_SUMMARY_SQL = f"""WITH {sql.ENT_CTE}, {sql.names_cte('n', {'001': 'NomPrincipal'})}, {sql.rego_cte('r')},
{DEDUP_ACTIVITIES_CTE},
acts AS (
  SELECT EntityNumber,
         list(NaceCode ORDER BY first_seq) FILTER (WHERE Classification = 'MAIN') AS main_codes,
         list(NaceCode ORDER BY first_seq) FILTER (WHERE Classification <> 'MAIN') AS other_codes
  FROM dedup GROUP BY EntityNumber)
SELECT e.EnterpriseNumber, coalesce(n.NomPrincipal, e.EnterpriseNumber) AS display_name,
       nullif(concat_ws(' ', r.Rue, r.Numero, r.CodePostal, r.Commune), '') AS address,
       coalesce(starts_with(e.Status, 'AC'), false) AS active,
       coalesce(a.main_codes, []) AS main_codes, coalesce(a.other_codes[1:3], []) AS other_codes
FROM ent e LEFT JOIN n ON n.EntityNumber = e.EnterpriseNumber
LEFT JOIN r ON r.EntityNumber = e.EnterpriseNumber
LEFT JOIN acts a ON a.EntityNumber = e.EnterpriseNumber"""


def nest_children(spark: SparkSession, root: str) -> DataFrame:
    """Names, addresses, activities and contacts nested per enterprise in file order."""
    t = Tables(spark, root)
    nested = profiles.nest_children(t.enterprise, {"denominations": t.denomination, "addresses": t.address,
                                                   "activities": t.activity, "contacts": t.contact})
    return nested.select("EnterpriseNumber", "Status",
                         *[F.size(c).cast("int").alias(f"n_{c}") for c in profiles.CHILD_TABLES],
                         *profiles.CHILD_TABLES)


_CHILD_SOURCES = (("denominations", "denomination", ("Language", "TypeOfDenomination", "Denomination")),
                  ("addresses", "address", ("TypeOfAddress", "CountryNL", "CountryFR", "Zipcode", "MunicipalityNL",
                                            "MunicipalityFR", "StreetNL", "StreetFR", "HouseNumber", "Box",
                                            "ExtraAddressInfo", "DateStrikingOff")),
                  ("activities", "activity", ("ActivityGroup", "NaceVersion", "NaceCode", "Classification")),
                  ("contacts", "contact", ("EntityContact", "ContactType", "Value")))


def _child_list_cte(field: str, table: str, cols) -> str:
    fields = ", ".join([f"'_seq': _seq"] + [f"'{c}': {c}" for c in cols])
    return (f"{field}_l AS (SELECT {ck('EntityNumber')} AS EntityNumber, list({{{fields}}} ORDER BY _seq) AS l "
            f"FROM {table} GROUP BY 1)")


NEST_CHILDREN_SQL = (
    f"WITH {sql.ENT_CTE},\n" + ",\n".join(_child_list_cte(f, t, c) for f, t, c in _CHILD_SOURCES) + "\n"
    + "SELECT e.EnterpriseNumber, e.Status, "
    + ", ".join(f"CAST(coalesce(len({f}_l.l), 0) AS INTEGER) AS n_{f}" for f, _, _ in _CHILD_SOURCES) + ", "
    + ", ".join(f"coalesce({f}_l.l, []) AS {f}" for f, _, _ in _CHILD_SOURCES)
    + "\nFROM ent e "
    + " ".join(f"LEFT JOIN {f}_l ON {f}_l.EntityNumber = e.EnterpriseNumber" for f, _, _ in _CHILD_SOURCES))


def document_tables(t: Tables) -> DataFrame:
    """Clean enterprise documents built from nested register rows."""
    labels = codes.french_labels(t.codes)
    nested = profiles.nest_children(t.enterprise, {
        "denominations": t.denomination, "addresses": t.address,
        "activities": profiles.labelled_activities(t.activity, labels), "contacts": t.contact})
    return profiles.enterprise_documents(nested, labels)


def enterprise_documents(spark: SparkSession, root: str) -> DataFrame:
    """Clean nested enterprise documents: ISO start date, status and form labels, the registered
    address, deduplicated labelled activities and names ordered legal name first, French first."""
    return document_tables(Tables(spark, root))


def entity_dossier(spark: SparkSession, root: str, ids: DataFrame | None = None) -> DataFrame:
    """Fact sheets for requested enterprises (by default those in the collection log)."""
    t = Tables(spark, root)
    if ids is None:
        ids = t.outcomes.select(F.col("enterprise_number").alias("EnterpriseNumber"))
    return profiles.entity_dossier(ids, t.enterprise, t.establishment, t.denomination, t.address, t.activity,
                                   t.contact, codes.french_labels(t.codes))


def lookup_profiles(spark: SparkSession, root: str, ids: DataFrame | None = None) -> DataFrame:
    """Profiles of a list of enterprise numbers in any spelling (by default the
    numbers of the collection log, which come bare or dotted)."""
    t = Tables(spark, root)
    if ids is None:
        ids = t.outcomes.select(F.col("enterprise_number").alias("id"))
    # The wanted rows are picked before names and activities are aggregated.
    wanted = ids.select(clean_key("id").alias("EnterpriseNumber")).distinct()
    children = [stats.rows_of(c, wanted) for c in (t.denomination, t.address, t.activity, t.contact)]
    prof = profiles.enterprise_profile(stats.rows_of(t.enterprise, wanted, "EnterpriseNumber"), *children,
                                       codes.french_labels(t.codes))
    return prof.select("EnterpriseNumber", "NomPrincipal", "Status", "NaceCode")


LOOKUP_PROFILES_SQL = (f"WITH {sql.PROFILE_WITH}\nSELECT EnterpriseNumber, NomPrincipal, Status, NaceCode "
                       f"FROM profile WHERE EnterpriseNumber IN (SELECT {ck('enterprise_number')} FROM outcomes)")

SEARCH_DEFAULT = "hotel"


def search_inputs(t: Tables, hits: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Status and form, address, and activity labels of the ``hits`` alone."""
    labels = codes.french_labels(t.codes)
    ent = first_enterprises(stats.rows_of(t.enterprise, hits, "EnterpriseNumber"))
    decoded = codes.decode_padded(ent.select("EnterpriseNumber", "Status", "JuridicalForm"), labels,
                                  {"Status": ("Status", "StatusLabel"),
                                   "JuridicalForm": ("JuridicalForm", "JuridicalFormLabel")})
    names = preferred_names(stats.rows_of(t.denomination, hits), {"001": "name"}).withColumnRenamed("EntityNumber", "EnterpriseNumber")
    status_form = decoded.join(names, "EnterpriseNumber", "left").select(
        "EnterpriseNumber", "name", F.coalesce("StatusLabel", "Status").alias("status"),
        F.col("JuridicalFormLabel").alias("form"))
    addr = registered_address(stats.rows_of(t.address, hits)).select(
        F.col("EntityNumber").alias("EnterpriseNumber"), F.col("Commune").alias("city"), F.col("CodePostal").alias("zip"))
    acts = codes.nace_label_by_version(dedup_activities(stats.rows_of(t.activity, hits)), labels, out="label")
    nace = (acts.filter(F.coalesce(F.col("label"), F.lit("")) != "")
            .groupBy(F.col("EntityNumber").alias("EnterpriseNumber"))
            .agg(F.array_sort(F.collect_list(F.struct("first_seq", "label"))).alias("l"))
            .select("EnterpriseNumber", F.slice(F.transform("l", lambda s: s["label"]), 1, 2).alias("nace")))
    return status_form, addr, nace


def _padded_label_sql(col: str, cat: str) -> str:
    padded = f"(CASE WHEN length({col}) < 3 THEN lpad({col}, 3, '0') ELSE {col} END)"
    return (f"coalesce((SELECT label FROM lab WHERE Category = '{cat}' AND Code = {col}), "
            f"(SELECT label FROM lab WHERE Category = '{cat}' AND Code = {padded}))")


SEARCH_COMPANIES_SQL = f"""WITH {sql.LABELS_CTE}, {sql.ENT_CTE}, {sql.names_cte('n', {'001': 'name'})},
{sql.rego_cte('r')}, {DEDUP_ACTIVITIES_CTE},
hits AS (
  SELECT EnterpriseNumber FROM ent
  WHERE EnterpriseNumber IN (SELECT {ck('EntityNumber')} FROM denomination
                             WHERE contains(lower(Denomination), '{SEARCH_DEFAULT.lower()}'))
  ORDER BY EnterpriseNumber LIMIT 20),
labelled AS (
  SELECT d.EntityNumber, d.first_seq, coalesce(v.label, g.label) AS label FROM dedup d
  LEFT JOIN lab v ON v.Category = 'Nace' || d.NaceVersion AND v.Code = d.NaceCode
  LEFT JOIN lab g ON g.Category = 'NaceCode' AND g.Code = d.NaceCode),
nace AS (
  SELECT EntityNumber, list(label ORDER BY first_seq) FILTER (WHERE coalesce(label, '') <> '') AS l
  FROM labelled GROUP BY EntityNumber)
SELECT h.EnterpriseNumber, n.name, coalesce({_padded_label_sql('e.Status', 'Status')}, e.Status) AS status,
       {_padded_label_sql('e.JuridicalForm', 'JuridicalForm')} AS form, r.Commune AS city, r.CodePostal AS zip,
       coalesce(x.l[1:2], []) AS nace
FROM hits h JOIN ent e USING (EnterpriseNumber)
LEFT JOIN n ON n.EntityNumber = h.EnterpriseNumber
LEFT JOIN r ON r.EntityNumber = h.EnterpriseNumber
LEFT JOIN nace x ON x.EntityNumber = h.EnterpriseNumber"""


def search_companies(spark: SparkSession, root: str, q: str = SEARCH_DEFAULT) -> DataFrame:
    """Company search by number prefix or literal name text; first 20 hits."""
    t = Tables(spark, root)
    hits = staged(stats.search_hits(first_enterprises(t.enterprise), t.denomination, q), "search-hits")
    return stats.hit_details(hits, *search_inputs(t, hits))


_S_DATE = sql.strip("e.StartDate")
_ISO_SQL = (f"CASE WHEN regexp_matches({_S_DATE}, '^[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}$') "
            f"THEN substr({_S_DATE}, 7, 4) || '-' || substr({_S_DATE}, 4, 2) || '-' || substr({_S_DATE}, 1, 2) "
            f"WHEN regexp_matches({_S_DATE}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN {_S_DATE} "
            f"ELSE e.StartDate END")
_ADDRESS_STRUCT = "{'_seq': _seq, " + ", ".join(f"'{c}': {c}" for c in _CHILD_SOURCES[1][2]) + "}"

ENTERPRISE_DOCUMENTS_SQL = f"""WITH {sql.LABELS_CTE}, {sql.ENT_CTE}, {DEDUP_ACTIVITIES_CTE},
den AS (
  SELECT {ck('EntityNumber')} AS k,
         list({{'Language': Language, 'TypeOfDenomination': TypeOfDenomination, 'Denomination': Denomination}}
              ORDER BY CASE WHEN TypeOfDenomination = '001' THEN 0 ELSE 1 END,
                       CASE WHEN Language = '1' THEN 0 ELSE 1 END, _seq) AS l
  FROM denomination GROUP BY 1),
adr AS (
  SELECT {ck('EntityNumber')} AS k,
         arg_min_null({_ADDRESS_STRUCT}, CASE WHEN TypeOfAddress = 'REGO' THEN _seq END) AS a
  FROM address GROUP BY 1),
acts AS (
  SELECT d.EntityNumber AS k,
         list({{'_seq': d.first_seq, 'ActivityGroup': d.ActivityGroup, 'NaceVersion': d.NaceVersion,
                'NaceCode': d.NaceCode, 'Classification': d.Classification,
                'NaceLabel': coalesce(v.label, g.label, '')}} ORDER BY d.first_seq) AS l
  FROM dedup d
  LEFT JOIN lab v ON v.Category = 'Nace' || d.NaceVersion AND v.Code = d.NaceCode
  LEFT JOIN lab g ON g.Category = 'NaceCode' AND g.Code = d.NaceCode
  GROUP BY 1),
con AS (
  SELECT {ck('EntityNumber')} AS k,
         list({{'_seq': _seq, 'EntityContact': EntityContact, 'ContactType': ContactType, 'Value': Value}}
              ORDER BY _seq) AS l
  FROM contact GROUP BY 1)
SELECT e.EnterpriseNumber, e.Status, coalesce({_padded_label_sql('e.Status', 'Status')}, '') AS StatusLabel,
       e.JuridicalSituation, e.TypeOfEnterprise, e.JuridicalForm,
       coalesce({_padded_label_sql('e.JuridicalForm', 'JuridicalForm')}, '') AS JuridicalFormLabel,
       {_ISO_SQL} AS StartDate, den.l[1].Denomination AS PrimaryName, adr.a AS address,
       coalesce(den.l, []) AS denominations, coalesce(acts.l, []) AS activities, coalesce(con.l, []) AS contacts
FROM ent e
LEFT JOIN den ON den.k = e.EnterpriseNumber
LEFT JOIN adr ON adr.k = e.EnterpriseNumber
LEFT JOIN acts ON acts.k = e.EnterpriseNumber
LEFT JOIN con ON con.k = e.EnterpriseNumber"""


def _struct_sql(cols, alias: str = "c") -> str:
    return "{" + ", ".join(f"'{col}': {alias}.{col}" for col in cols) + "}"


_DOSSIER_IDS = f"SELECT DISTINCT {ck('enterprise_number')} AS EnterpriseNumber FROM outcomes"

ENTITY_DOSSIER_SQL = f"""WITH {sql.LABELS_CTE}, {sql.ENT_CTE},
wanted AS ({_DOSSIER_IDS}),
header AS (SELECT e.* FROM ent e WHERE e.EnterpriseNumber IN (SELECT EnterpriseNumber FROM wanted)),
sites AS (
  SELECT {ck('EnterpriseNumber')} AS EnterpriseNumber, {ck('EstablishmentNumber')} AS EstablishmentNumber,
         StartDate, _seq FROM establishment
  WHERE {ck('EnterpriseNumber')} IN (SELECT EnterpriseNumber FROM wanted)),
members AS (
  SELECT EnterpriseNumber, EnterpriseNumber AS EntityNumber FROM wanted
  UNION ALL SELECT EnterpriseNumber, EstablishmentNumber FROM sites),
den AS (
  SELECT m.EnterpriseNumber,
         list({_struct_sql(('_seq', 'EntityNumber_c', 'Language', 'TypeOfDenomination', 'Denomination'))}
              ORDER BY c._seq) AS denominations
  FROM (SELECT *, {ck('EntityNumber')} AS EntityNumber_c FROM denomination) c
  JOIN members m ON m.EntityNumber = c.EntityNumber_c GROUP BY 1),
adr AS (
  SELECT m.EnterpriseNumber,
         list({_struct_sql(('_seq', 'EntityNumber_c') + _CHILD_SOURCES[1][2])} ORDER BY c._seq) AS addresses
  FROM (SELECT *, {ck('EntityNumber')} AS EntityNumber_c FROM address) c
  JOIN members m ON m.EntityNumber = c.EntityNumber_c GROUP BY 1),
act_rows AS (
  SELECT m.EnterpriseNumber, a.NaceVersion,
         list({{'_seq': a._seq, 'EntityNumber': a.k, 'NaceCode': a.NaceCode,
                'NaceLabel': coalesce(v.label, g.label), 'Classification': a.Classification,
                'ClassificationLabel': CASE WHEN a.Classification IS NOT NULL THEN coalesce(lc.label,
                    '[' || {sql.strip('a.Classification')} || ']') END,
                'ActivityGroup': a.ActivityGroup,
                'ActivityGroupLabel': CASE WHEN a.ActivityGroup IS NOT NULL THEN coalesce(lg.label,
                    '[' || {sql.strip('a.ActivityGroup')} || ']') END}} ORDER BY a._seq) AS rows
  FROM (SELECT *, {ck('EntityNumber')} AS k FROM activity) a
  JOIN members m ON m.EntityNumber = a.k
  LEFT JOIN lab v ON v.Category = 'Nace' || a.NaceVersion AND v.Code = a.NaceCode
  LEFT JOIN lab g ON g.Category = 'NaceCode' AND g.Code = a.NaceCode
  LEFT JOIN lab lc ON lc.Category = 'Classification' AND lc.Code = {sql.strip('a.Classification')}
  LEFT JOIN lab lg ON lg.Category = 'ActivityGroup' AND lg.Code = {sql.strip('a.ActivityGroup')}
  GROUP BY 1, 2),
acts AS (
  SELECT EnterpriseNumber,
         list({{'order': coalesce(-TRY_CAST(NaceVersion AS INTEGER), 0), 'NaceVersion': NaceVersion, 'rows': rows}}
              ORDER BY coalesce(-TRY_CAST(NaceVersion AS INTEGER), 0), NaceVersion) AS activities_by_version
  FROM act_rows GROUP BY 1),
cont AS (
  SELECT {ck('EntityNumber')} AS EnterpriseNumber,
         {", ".join(f"coalesce(list(Value ORDER BY _seq) FILTER (WHERE ContactType = '{t}'), []) AS {t.lower()}_list"
                    for t in ("TEL", "EMAIL", "WEB", "FAX"))}
  FROM contact WHERE {ck('EntityNumber')} IN (SELECT EnterpriseNumber FROM wanted) GROUP BY 1),
site_rows AS (
  SELECT EnterpriseNumber, list({{'_seq': _seq, 'EstablishmentNumber': EstablishmentNumber,
                                  'StartDate': StartDate}} ORDER BY _seq) AS establishments,
         count(*) AS n_establishments
  FROM sites GROUP BY 1)
SELECT h.*,
       {", ".join(f"CASE WHEN h.{c} IS NOT NULL THEN coalesce((SELECT label FROM lab WHERE Category = '{c}' AND Code = {sql.strip('h.' + c)}), '[' || {sql.strip('h.' + c)} || ']') END AS {c}Label" for c in ("Status", "JuridicalForm", "JuridicalSituation", "TypeOfEnterprise"))},
       den.denominations, adr.addresses, acts.activities_by_version,
       cont.tel_list, cont.email_list, cont.web_list, cont.fax_list,
       site_rows.establishments, coalesce(site_rows.n_establishments, 0) AS n_establishments
FROM header h
LEFT JOIN den USING (EnterpriseNumber) LEFT JOIN adr USING (EnterpriseNumber)
LEFT JOIN acts USING (EnterpriseNumber) LEFT JOIN cont USING (EnterpriseNumber)
LEFT JOIN site_rows USING (EnterpriseNumber)"""
