"""Register-level plans: keys, dates, codes, names, addresses, activities, contacts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regfin.operators import clean, codes, profiles, select
from regfin.plans import sql
from regfin.sources.tables import REGISTER_TABLES, Tables

ck, nb = sql.ck, sql.nb


def normalize_ids(spark: SparkSession, root: str) -> DataFrame:
    """Enterprise keys without dots and white space; blank keys dropped."""
    e = Tables(spark, root).enterprise
    out = clean.normalize_ids(e, ["EnterpriseNumber"], suffix="_clean")
    return clean.drop_blank_keys(out, "EnterpriseNumber_clean").select("_seq", "EnterpriseNumber",
                                                                       "EnterpriseNumber_clean")


NORMALIZE_IDS_SQL = f"""
SELECT _seq, EnterpriseNumber, {ck('EnterpriseNumber')} AS EnterpriseNumber_clean
FROM enterprise WHERE {ck('EnterpriseNumber')} <> ''"""


def normalize_dates(spark: SparkSession, root: str) -> DataFrame:
    """Register start dates as ISO text and as a typed date."""
    e = Tables(spark, root).enterprise.select("_seq", "StartDate")
    return clean.normalize_dates(e, "StartDate")


_S = sql.strip("StartDate")
NORMALIZE_DATES_SQL = f"""
WITH d AS (
  SELECT _seq, StartDate,
         CASE WHEN regexp_matches({_S}, '^[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}$')
                THEN substr({_S}, 7, 4) || '-' || substr({_S}, 4, 2) || '-' || substr({_S}, 1, 2)
              WHEN regexp_matches({_S}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN {_S}
              ELSE StartDate END AS iso
  FROM enterprise)
SELECT _seq, StartDate, iso,
       CASE WHEN regexp_matches(iso, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN TRY_CAST(iso AS DATE) END AS start_date
FROM d"""

DECODE_MAPPING = {
    "Status": ("Status", "StatusLabel"),
    "JuridicalForm": ("JuridicalForm", "JuridicalFormLabel"),
    "JuridicalSituation": ("JuridicalSituation", "JuridicalSituationLabel"),
    "TypeOfEnterprise": ("TypeOfEnterprise", "TypeOfEnterpriseLabel"),
}


def decode_codes(spark: SparkSession, root: str) -> DataFrame:
    """French labels of each enterprise row's codes: exact code, else the code
    padded to three characters, else NULL."""
    t = Tables(spark, root)
    out = codes.decode_padded(t.enterprise, codes.french_labels(t.codes), DECODE_MAPPING)
    return out.select("_seq", *[label for _, label in DECODE_MAPPING.values()])


def _padded_label(col: str, cat: str) -> str:
    padded = f"(CASE WHEN length({col}) < 3 THEN lpad({col}, 3, '0') ELSE {col} END)"
    return (f"coalesce((SELECT label FROM lab WHERE Category = '{cat}' AND Code = e.{col}),"
            f" (SELECT label FROM lab WHERE Category = '{cat}' AND Code = {padded.replace(col, 'e.' + col)}))")


DECODE_CODES_SQL = f"""WITH {sql.LABELS_CTE}
SELECT _seq, {', '.join(f"{_padded_label(c, cat)} AS {label}" for c, (cat, label) in DECODE_MAPPING.items())}
FROM enterprise e"""


def notary_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Active enterprises whose legal form needs notarial deeds."""
    t = Tables(spark, root)
    labels = codes.french_labels(t.codes).filter(F.col("Category") == "Status")
    return clean.notary_candidates(clean.first_enterprises(t.enterprise), labels)


NOTARY_CANDIDATES_SQL = f"""WITH {sql.LABELS_CTE}, {sql.ENT_CTE}
SELECT e.EnterpriseNumber AS enterprise_number, e.JuridicalForm FROM ent e
LEFT JOIN lab l ON l.Category = 'Status' AND l.Code = e.Status
WHERE (l.label = 'Actif' OR e.Status = 'AC')
  AND (e.JuridicalForm IS NULL OR e.JuridicalForm NOT IN
       ({', '.join(f"'{f}'" for f in clean.NOTARY_EXEMPT_FORMS)}))"""


def preferred_names(spark: SparkSession, root: str) -> DataFrame:
    """Legal and commercial name per entity, French then Dutch then any."""
    return select.preferred_names(Tables(spark, root).denomination)


PREFERRED_NAMES_SQL = (f"WITH {sql.names_cte('n', {'001': 'NomPrincipal', '002': 'NomCommercial'})}\n"
                       "SELECT EntityNumber, NomPrincipal, NomCommercial FROM n")


def names_by_language(spark: SparkSession, root: str) -> DataFrame:
    """French and Dutch name per entity: the legal name in that language, else any name in it, else
    ``N/A``."""
    return select.names_by_language(Tables(spark, root).denomination)


NAMES_BY_LANGUAGE_SQL = f"""
SELECT EntityNumber,
       coalesce(arg_min_null(d, CASE WHEN Language = '1' AND d IS NOT NULL THEN tr * 1e15 + _seq END), 'N/A') AS name_fr,
       coalesce(arg_min_null(d, CASE WHEN Language = '2' AND d IS NOT NULL THEN tr * 1e15 + _seq END), 'N/A') AS name_nl
FROM (SELECT {ck('EntityNumber')} AS EntityNumber, Language, _seq, {nb('Denomination')} AS d,
             CASE WHEN TypeOfDenomination = '001' THEN 0 ELSE 1 END AS tr FROM denomination)
GROUP BY EntityNumber"""


def registered_address(spark: SparkSession, root: str) -> DataFrame:
    """One registered-office address per entity, French fields else Dutch."""
    return select.registered_address(Tables(spark, root).address)


REGISTERED_ADDRESS_SQL = f"WITH {sql.rego_cte('r')}\nSELECT * FROM r"


def main_activity(spark: SparkSession, root: str) -> DataFrame:
    """Each entity's MAIN activity with the highest NACE version."""
    return select.main_activity(Tables(spark, root).activity)


MAIN_ACTIVITY_SQL = f"WITH {sql.MAIN_CTE}\nSELECT * FROM main"


def label_nace(spark: SparkSession, root: str) -> DataFrame:
    """Every activity row with the French label of its own NACE version."""
    t = Tables(spark, root)
    a = t.activity.select("_seq", "NaceCode", "NaceVersion")
    return select.label_nace(a, codes.french_labels(t.codes)).select("_seq", "NaceCode", "NaceVersion",
                                                                     "DescriptionNace")


LABEL_NACE_SQL = f"""WITH {sql.LABELS_CTE}
SELECT a._seq, a.NaceCode, a.NaceVersion, coalesce(v.label, g.label) AS DescriptionNace
FROM activity a
LEFT JOIN lab v ON v.Category = 'Nace' || a.NaceVersion AND v.Code = a.NaceCode
LEFT JOIN lab g ON g.Category = 'NaceCode' AND g.Code = a.NaceCode"""


def dedup_activities(spark: SparkSession, root: str) -> DataFrame:
    """One activity per entity, NACE code and classification."""
    return select.dedup_activities(Tables(spark, root).activity)


DEDUP_ACTIVITIES_CTE = f"""dedup_src AS (
  SELECT {ck('EntityNumber')} AS EntityNumber, NaceCode, Classification, NaceVersion, ActivityGroup, _seq,
         TRY_CAST(NaceVersion AS INTEGER) AS v FROM activity),
dedup_g AS (
  SELECT EntityNumber, NaceCode, Classification, min(_seq) AS first_seq,
         arg_min_null(v, _seq) AS first_v,
         arg_min_null(NaceVersion, _seq) AS first_version, arg_min_null(ActivityGroup, _seq) AS first_group,
         arg_min_null(NaceVersion, CASE WHEN v IS NOT NULL THEN (-v, _seq) END) AS best_version,
         arg_min_null(ActivityGroup, CASE WHEN v IS NOT NULL THEN (-v, _seq) END) AS best_group
  FROM dedup_src GROUP BY EntityNumber, NaceCode, Classification),
dedup AS (
  SELECT EntityNumber, NaceCode, Classification,
         CASE WHEN first_v IS NULL THEN first_version ELSE best_version END AS NaceVersion,
         CASE WHEN first_v IS NULL THEN first_group ELSE best_group END AS ActivityGroup,
         first_seq
  FROM dedup_g)"""

DEDUP_ACTIVITIES_SQL = f"WITH {DEDUP_ACTIVITIES_CTE}\nSELECT * FROM dedup"


def contact_pivot(spark: SparkSession, root: str) -> DataFrame:
    """One telephone, email, website and fax per entity (enterprise-level contacts)."""
    return profiles.contact_pivot(Tables(spark, root).contact)


CONTACT_PIVOT_SQL = f"WITH {sql.CONTACT_CTE}\nSELECT * FROM contacts"


def address_lines(spark: SparkSession, root: str) -> DataFrame:
    """One printable address line per entity from its registered office, else its first address."""
    return profiles.address_lines(Tables(spark, root).address)


ADDRESS_LINES_CTE = f"""picked AS (
  SELECT EntityNumber, {nb('Zipcode')} AS zip, coalesce({nb('MunicipalityFR')}, {nb('MunicipalityNL')}) AS town,
         coalesce({nb('StreetFR')}, {nb('StreetNL')}) AS street, {nb('HouseNumber')} AS number, {nb('Box')} AS box
  FROM (SELECT *, {ck('EntityNumber')} AS EntityNumber_c,
               row_number() OVER (PARTITION BY {ck('EntityNumber')}
                                  ORDER BY CASE WHEN TypeOfAddress = 'REGO' THEN 0 ELSE 1 END, _seq) AS rn
        FROM address) t
  WHERE rn = 1),
lines AS (
  SELECT EntityNumber,
         coalesce(nullif(concat_ws(', ',
             nullif(concat_ws(' ', street, number, CASE WHEN box IS NOT NULL THEN 'bte ' || box END), ''),
             nullif(concat_ws(' ', zip, town), '')), ''), 'N/A') AS address_line
  FROM picked)""".replace("SELECT EntityNumber, ", "SELECT EntityNumber_c AS EntityNumber, ", 1)

ADDRESS_LINES_SQL = f"WITH {ADDRESS_LINES_CTE}\nSELECT * FROM lines"


def contact_sheet(spark: SparkSession, root: str) -> DataFrame:
    """All contact values per entity and type in file order, plus the address line."""
    t = Tables(spark, root)
    return profiles.contact_sheet(t.contact, t.address)


CONTACT_SHEET_SQL = f"""WITH {ADDRESS_LINES_CTE},
c AS (
  SELECT {ck('EntityNumber')} AS EntityNumber,
         {', '.join(f"coalesce(string_agg(CASE WHEN ContactType = '{t}' THEN Value END, ', ' ORDER BY _seq), '—') AS {t}"
                    for t in profiles.CONTACT_TYPES)}
  FROM contact GROUP BY 1)
SELECT c.*, coalesce(l.address_line, 'N/A') AS address_line FROM c LEFT JOIN lines l USING (EntityNumber)"""

SNAPSHOT_FIELDS = ("SnapshotDate", "ExtractTimestamp", "ExtractType", "ExtractNumber", "Version")


def snapshot_info(spark: SparkSession, root: str) -> DataFrame:
    """The extract metadata as one row of snapshot fields."""
    meta = Tables(spark, root).meta
    return meta.groupBy().pivot("Variable", list(SNAPSHOT_FIELDS)).agg(F.max("Value")).select(*SNAPSHOT_FIELDS)


SNAPSHOT_INFO_SQL = "SELECT " + ", ".join(
    f"max(CASE WHEN Variable = '{v}' THEN Value END) AS {v}" for v in SNAPSHOT_FIELDS) + " FROM meta"


def layer_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Row and column counts of every register table."""
    t = Tables(spark, root)
    parts = []
    for name in REGISTER_TABLES:
        df = getattr(t, name)
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(len(df.columns)).cast("int").alias("column_count")))
    return reduce(DataFrame.unionByName, parts)


LAYER_INVENTORY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS row_count, "
    f"CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = '{name}') AS INTEGER) AS column_count"
    for name in REGISTER_TABLES)


def sector_cohort_flat(spark: SparkSession, root: str, nace_codes=clean.HOTEL_NACE,
                       excluded_forms=clean.EXCLUDED_FORMS) -> DataFrame:
    """Active enterprises of a NACE code set with a non-excluded legal form."""
    t = Tables(spark, root)
    return clean.sector_cohort(clean.first_enterprises(t.enterprise), t.activity, nace_codes, excluded_forms)


def _in_list(values) -> str:
    return ", ".join(f"'{v}'" for v in values)


SECTOR_COHORT_FLAT_SQL = f"""WITH {sql.ENT_CTE}
SELECT e.EnterpriseNumber AS enterprise_number,
       coalesce(list_sort(list_distinct(list(a.NaceCode) FILTER (WHERE a.Classification = 'MAIN'))), []) AS main_codes
FROM ent e
JOIN (SELECT {ck('EntityNumber')} AS k, NaceCode, Classification FROM activity
      WHERE NaceCode IN ({_in_list(clean.HOTEL_NACE)})) a ON a.k = e.EnterpriseNumber
WHERE e.Status = 'AC' AND (e.JuridicalForm IS NULL OR e.JuridicalForm NOT IN ({_in_list(clean.EXCLUDED_FORMS)}))
GROUP BY e.EnterpriseNumber"""



def nace_crosswalk(spark: SparkSession, root: str) -> DataFrame:
    """Activity codes of older versions in terms of the newest one, as shown by
    the entities registered under both."""
    t = Tables(spark, root)
    return codes.nace_crosswalk(t.activity, codes.french_labels(t.codes))


NACE_CROSSWALK_SQL = f"""WITH {sql.LABELS_CTE},
m AS (SELECT DISTINCT {ck('EntityNumber')} AS k, NaceVersion AS v, NaceCode AS c FROM activity
      WHERE Classification = 'MAIN' AND {ck('EntityNumber')} <> ''),
pairs AS (SELECT o.k, o.v AS old_version, o.c AS old_code, n.c AS new_code FROM m o JOIN m n USING (k)
          WHERE o.v IN ('2003', '2008') AND n.v = '2025'),
steps AS (SELECT old_version, old_code, new_code, count(*) AS supporters FROM pairs GROUP BY ALL),
best AS (SELECT *, row_number() OVER (PARTITION BY old_version, old_code
                                      ORDER BY supporters DESC, new_code = old_code DESC, new_code) AS rn FROM steps)
SELECT b.old_version, b.old_code, b.new_code, b.supporters,
       (SELECT count(DISTINCT k) FROM pairs p WHERE p.old_version = b.old_version AND p.old_code = b.old_code) AS entities,
       l.label
FROM best b LEFT JOIN lab l ON l.Category = 'Nace2025' AND l.Code = b.new_code WHERE rn = 1"""
