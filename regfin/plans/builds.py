"""Write jobs: raw (bronze), profile (silver) and statistics (gold) layers,
document exports and the filing KPI build.

Each job writes its tables into a lake folder (by default a fresh folder
under the session's checkpoint root), submits the independent table writes
of a layer as concurrent jobs, counts rows while writing with an
``Observation`` instead of a second pass, and reports one row per table.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from regfin.operators import changes, codes, history, profiles, quality, stats
from regfin.operators import financials as fin
from regfin.operators.clean import first_enterprises, normalize_ids
from regfin.operators.common import first_rows
from regfin.plans import sql
from regfin.plans.profiles import DIRECTORY_CTE, ESTABLISHMENT_PROFILE_CTE
from regfin.plans.stats import ACTIVITY_STATS_CTE
from regfin.session import run_concurrently, staged, work_dir
from regfin.sources import layers
from regfin.sources.registry import read_registry
from regfin.sources.tables import KEY_COLUMNS, REGISTER_TABLES, Tables

LOG = logging.getLogger(__name__)


def _write_counted(df: DataFrame, path: str) -> int:
    obs = Observation()
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
    return int(obs.get["rows"])


def _concurrently(write, names: list[str]) -> list[tuple]:
    """Independent table writes as concurrent jobs, results in ``names`` order."""
    return run_concurrently([lambda name=name: write(name) for name in names])


def _report(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def _load_raw(names: Sequence[str], source: Callable[[str], DataFrame], lake: str, at: datetime | None
              ) -> list[dict]:
    """Write each table into the raw layer, with clean keys and lineage, and
    report its rows, columns and filled cells. The error of a table that fails
    is logged, and the others still load."""
    at = at or datetime.now()

    def load(name: str) -> dict:
        try:
            df = source(name)
            values = [c for c in df.columns if not c.startswith("_")]
            df, obs = normalize_ids(df, KEY_COLUMNS), Observation()
            filled = sum((F.when(F.col(c).cast("string") != "", 1).otherwise(0) for c in values), F.lit(0))
            df = df.observe(obs, F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(filled), F.lit(0)).alias("filled"))
            df = layers.add_lineage(df, "bronze", source=name, at=at)
            layers.write_layer(df, lake, "bronze", name)
            return {"table_name": name, "columns": len(values), "status": "ok", **obs.get}
        except Exception:
            LOG.exception("register table %s failed to load", name)
            return {"table_name": name, "columns": 0, "status": "failed", "rows": 0, "filled": 0}

    return _concurrently(load, list(names))


def bronze_ingest(spark: SparkSession, root: str, lake: str | None = None, at: datetime | None = None,
                  tables=REGISTER_TABLES) -> DataFrame:
    """Raw layer: each register table with clean keys (branch ``Id`` kept),
    ``_bronze_source`` and ``_bronze_loaded_at``; every row kept. ``root``
    holds ``<table>.parquet`` tables. A failing table is reported and the others
    still load."""
    t = Tables(spark, root)
    report = _load_raw(tables, lambda name: getattr(t, name), lake or work_dir(spark, "lake"), at)
    return _report(spark, [(r["table_name"], r["rows"], r["status"]) for r in report],
                   "table_name string, rows bigint, status string")


def register_csv_ingest(spark: SparkSession, csv_root: str, lake: str | None = None, at: datetime | None = None,
                        tables=REGISTER_TABLES) -> DataFrame:
    """Raw layer from the register's CSV extract: ``csv_root`` holds one folder
    of header CSV files per table. Every column is read as text, and ``_seq``
    follows the source lines whatever the files are split into. Reports per
    table the rows, columns and cells that hold a value."""
    source = lambda name: read_registry(spark, f"{csv_root.rstrip('/')}/{name}", name).drop("_source")
    report = _load_raw(tables, source, lake or work_dir(spark, "lake"), at)
    names = ("table_name", "rows", "columns", "filled", "status")
    return _report(spark, [tuple(r[n] for n in names) for r in report],
                   "table_name string, rows bigint, columns int, filled bigint, status string")


class _LayerTables(Tables):
    """Tables of a lake layer (folders without the ``.parquet`` suffix)."""

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.spark.read.parquet(f"{self.root}/{name}")


def silver_build(spark: SparkSession, root: str, lake: str | None = None, at: datetime | None = None) -> DataFrame:
    """Profile layer from the raw layer: enterprise, establishment, activity
    and branch profiles, each with ``_silver_loaded_at``."""
    lake = lake or work_dir(spark, "lake")
    at = at or datetime.now()
    bronze_ingest(spark, root, lake, at)
    b = _LayerTables(spark, f"{lake}/bronze")
    labels = codes.french_labels(b.codes)
    built = {
        "enterprise_profile": profiles.enterprise_profile(b.enterprise, b.denomination, b.address, b.activity,
                                                          b.contact, labels),
        "establishment_profile": profiles.establishment_profile(b.establishment, b.enterprise, b.denomination,
                                                                b.address, labels),
        "all_activities": profiles.all_activities(b.activity, b.denomination, labels),
        "branch_profile": profiles.branch_profile(b.branch, b.enterprise, b.denomination, labels),
    }
    report = _concurrently(
        lambda name: (name, _write_counted(layers.add_lineage(built[name], "silver", at=at),
                                           layers.layer_path(lake, "silver", name))), list(built))
    return _report(spark, report, "table_name string, rows bigint")


def gold_build(spark: SparkSession, root: str, lake: str | None = None, at: datetime | None = None) -> DataFrame:
    """Statistics layer from the profiles: company directory, activity, site
    and geographic statistics, each with ``_gold_loaded_at``."""
    lake = lake or work_dir(spark, "lake")
    at = at or datetime.now()
    silver_build(spark, root, lake, at)
    s = _LayerTables(spark, f"{lake}/silver")
    b = _LayerTables(spark, f"{lake}/bronze")
    profile = s.enterprise_profile.drop("_silver_loaded_at")
    built = {
        "company_directory": profiles.company_directory(profile, b.establishment, b.activity),
        "activity_stats": stats.activity_stats(s.all_activities),
        "establishment_stats": stats.establishment_stats(s.establishment_profile),
        "geo_stats": stats.geo_stats(profile),
    }
    report = _concurrently(
        lambda name: (name, _write_counted(layers.add_lineage(built[name], "gold", at=at),
                                           layers.layer_path(lake, "gold", name))), list(built))
    return _report(spark, report, "table_name string, rows bigint")


def _blank_struct(inner: StructType):
    def blank(e):
        return F.struct(*[(F.coalesce(e[x.name], F.lit("")) if isinstance(x.dataType, StringType)
                           else e[x.name]).alias(x.name) for x in inner.fields])
    return blank


def _blank_strings(df: DataFrame) -> DataFrame:
    """NULL strings become '' at every level (top-level and inside arrays of structs)."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, StringType):
            c = F.coalesce(c, F.lit(""))
        elif isinstance(f.dataType, ArrayType) and isinstance(f.dataType.elementType, StructType):
            c = F.transform(c, _blank_struct(f.dataType.elementType))
        cols.append(c.alias(f.name))
    return df.select(*cols)


COMPANY_CAP = 200_000
SITE_CAP = 50_000


def document_export(spark: SparkSession, root: str) -> DataFrame:
    """The export for the search site: the first 200,000 companies by number
    and the 50,000 companies with most sites."""
    return export_documents(spark, root, company_cap=COMPANY_CAP, site_cap=SITE_CAP)


def export_documents(spark: SparkSession, root: str, out: str | None = None, company_cap: int | None = None,
                     site_cap: int | None = None) -> DataFrame:
    """Export the company directory and site summaries as JSON documents, NULL
    text as ''. All of them, unless a cap asks for the first companies by
    number or those with most sites."""
    out = out or work_dir(spark, "export")
    t = Tables(spark, root)
    labels = codes.french_labels(t.codes)
    profile = profiles.enterprise_profile(t.enterprise, t.denomination, t.address, t.activity, t.contact, labels)
    directory = profiles.company_directory(profile, t.establishment, t.activity)
    sites = stats.establishment_stats(profiles.establishment_profile(t.establishment, t.enterprise, t.denomination,
                                                                     t.address, labels))
    if company_cap is not None:
        directory = first_rows(directory, [F.col("EnterpriseNumber")], company_cap, first_enterprises(t.enterprise))
    if site_cap is not None:
        sites = first_rows(sites, [-F.col("NbEtablissements"), F.col("EnterpriseNumber")], site_cap)
    exports = {"companies": directory, "sites": sites}

    def export(name: str) -> tuple:
        obs = Observation()
        (_blank_strings(exports[name]).observe(obs, F.count(F.lit(1)).alias("rows"))
         .write.mode("overwrite").json(f"{out}/{name}"))
        return name, int(obs.get["rows"])

    return _report(spark, _concurrently(export, list(exports)), "collection string, documents bigint")


def filing_kpi_build(spark: SparkSession, root: str, lake: str | None = None, at: datetime | None = None
                     ) -> DataFrame:
    """Parse every landed filing, compute full-build KPIs, write one history
    document per enterprise (years newest first, stamped) and the KPI rows;
    returns the KPI rows as written."""
    lake = lake or work_dir(spark, "lake")
    at = at or datetime.now()
    kpis = fin.gold_kpis(Tables(spark, root).filing_lines).select(*fin.BUILD_COLUMNS)
    kpi_path = layers.layer_path(lake, "gold", "filing_kpis")
    kpis.write.mode("overwrite").parquet(kpi_path)
    written = spark.read.parquet(kpi_path)
    history = fin.financial_history(written, F.lit(at).cast("timestamp"))
    history.write.mode("overwrite").parquet(layers.layer_path(lake, "gold", "financial_history"))
    return written


def register_changes(spark: SparkSession, old: Mapping[str, DataFrame], new: Mapping[str, DataFrame],
                     lake: str | None = None) -> DataFrame:
    """Bring the stored enterprise profiles from one register extract to the
    next, and report the enterprises that are new, removed or changed.

    An extract maps table names to tables: enterprise, denomination, address,
    activity, contact and codes. Without profiles in the lake, those of the old
    extract are stored first. Afterwards they equal a full build from the new
    extract, though only enterprises that differ were computed again."""
    table = f"{lake or work_dir(spark, 'profiles')}/silver/enterprise_profile_current"
    if layers.latest_version(spark, table) is None:
        tables = [old[name] for name in ("enterprise", *changes.PROFILE_TABLES)]
        layers.write_version(profiles.enterprise_profile(*tables, codes.french_labels(old["codes"])), table, 0)
    found = staged(changes.compare_enterprises(old["enterprise"], new["enterprise"]), "changes")
    touched = staged(changes.touched_enterprises(found, old, new), "touched")
    current = layers.latest_version(spark, table)
    stored = spark.read.parquet(layers.version_path(table, current))
    layers.write_version(changes.updated_profiles(stored, touched, new), table, current + 1)
    return found


def register_quality(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Test the register against its rules before a build: the rows that break
    each rule, per table. They are written to the lake's quarantine table, each
    with its table and rule; the register itself stays as it is."""
    t = Tables(spark, root)
    register = {name: getattr(t, name) for name in (*quality.RULES, "codes")}
    path = layers.layer_path(lake or work_dir(spark, "quality"), "quarantine", "register_rows")
    # One folder per table, so that all tables are tested at the same time.
    _concurrently(lambda name: quality.failing_rows(register, name).drop("table_name").write.mode("overwrite")
                  .parquet(f"{path}/table_name={name}"), list(quality.RULES))
    broken = spark.read.schema(quality.QUARANTINE).parquet(path).groupBy("table_name", "rule").agg(F.count("*").alias("failed"))
    rules = spark.createDataFrame([(name, rule) for name, rules in quality.RULES.items() for rule in rules], "table_name string, rule string")
    return rules.join(broken, ["table_name", "rule"], "left").select("table_name", "rule", F.coalesce("failed", F.lit(0)).alias("failed"))


BRONZE_INGEST_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS rows, 'ok' AS status FROM {name}" for name in REGISTER_TABLES)

SILVER_BUILD_SQL = f"""
SELECT 'enterprise_profile' AS table_name, count(DISTINCT {sql.ck('EnterpriseNumber')}) AS rows FROM enterprise
  WHERE {sql.ck('EnterpriseNumber')} <> ''
UNION ALL SELECT 'establishment_profile', count(*) FROM establishment
UNION ALL SELECT 'all_activities', count(*) FROM activity
UNION ALL SELECT 'branch_profile', count(*) FROM branch"""

GOLD_BUILD_SQL = f"""WITH {DIRECTORY_CTE},
{ACTIVITY_STATS_CTE.replace(sql.LABELS_CTE + ", " + sql.NACE_NEWEST_CTE + ",", "", 1)},
{ESTABLISHMENT_PROFILE_CTE.replace(sql.LABELS_CTE + ", " + sql.ENT_CTE + ",", "", 1)}
SELECT 'company_directory' AS table_name, count(*) AS rows FROM directory
UNION ALL SELECT 'activity_stats', count(*) FROM act_stats
UNION ALL SELECT 'establishment_stats', count(*) FROM (SELECT DISTINCT EnterpriseNumber, NomEntrepriseParent
                                                       FROM est_profile)
UNION ALL SELECT 'geo_stats', count(*) FROM (SELECT DISTINCT CodePostal, Commune FROM profile
                                             WHERE CodePostal IS NOT NULL)"""

DOCUMENT_EXPORT_SQL = f"""WITH {DIRECTORY_CTE},
{ESTABLISHMENT_PROFILE_CTE.replace(sql.LABELS_CTE + ", " + sql.ENT_CTE + ",", "", 1)}
SELECT 'companies' AS collection, least(count(*), {COMPANY_CAP}) AS documents FROM directory
UNION ALL SELECT 'sites', least(count(*), {SITE_CAP}) FROM (SELECT DISTINCT EnterpriseNumber, NomEntrepriseParent
                                                            FROM est_profile)"""

FILING_KPI_BUILD_SQL = f"WITH {sql.GOLD_WITH}\nSELECT {', '.join(fin.BUILD_COLUMNS)} FROM gold"

_KNOWN_DAY = " OR ".join(f"try_strptime({sql.strip('StartDate')}, '{form}') IS NOT NULL AND length({sql.strip('StartDate')}) = 10"
                         for form in ("%d-%m-%Y", "%Y-%m-%d"))
_BAD_DATE = f"{sql.strip('StartDate')} <> '' AND NOT ({_KNOWN_DAY})"
_ENTITY_TESTS = {"blank_key": f"{sql.ck('EntityNumber')} = ''",
                 "unknown_entity": f"{sql.ck('EntityNumber')} <> '' AND {sql.ck('EntityNumber')} NOT IN (SELECT k FROM entities)"}
_TESTS = {
    "enterprise": {"blank_key": f"{sql.ck('EnterpriseNumber')} = ''", "bad_date": _BAD_DATE,
                   "repeated_key": f"{sql.ck('EnterpriseNumber')} <> '' AND _seq > (SELECT s FROM firsts WHERE k = {sql.ck('EnterpriseNumber')})"},
    **{name: {"unknown_parent": f"{sql.ck('EnterpriseNumber')} NOT IN (SELECT k FROM firsts WHERE k <> '')", "bad_date": _BAD_DATE}
       for name in ("establishment", "branch")},
    **{name: _ENTITY_TESTS for name in ("denomination", "address", "contact")},
    "activity": _ENTITY_TESTS | {"unknown_code": "('Nace' || NaceVersion, NaceCode) NOT IN (SELECT (Category, Code) FROM codes)"},
}
REGISTER_QUALITY_SQL = f"""WITH firsts AS (SELECT {sql.ck('EnterpriseNumber')} AS k, min(_seq) AS s FROM enterprise GROUP BY 1),
entities AS (SELECT k FROM firsts UNION SELECT {sql.ck('EstablishmentNumber')} FROM establishment UNION SELECT {sql.ck('Id')} FROM branch)
""" + "\nUNION ALL\n".join(f"SELECT '{name}' AS table_name, '{rule}' AS rule, count(*) FILTER ({test}) AS failed FROM {name}"
                           for name, tests in _TESTS.items() for rule, test in tests.items())


def register_history(spark: SparkSession, extracts: Iterable[tuple[int, DataFrame]], lake: str | None = None) -> DataFrame:
    """Load numbered extracts of the enterprise table one after another into the
    stored history in ``lake``, and return all versions in it."""
    lake = lake or work_dir(spark, "register-history")
    for number, enterprise in extracts:
        history.load_extract(enterprise, number, lake)
    return history.read_history(spark, lake)
