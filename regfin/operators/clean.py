"""Cleansing and filters: keys, dates, one row per enterprise, cohorts."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regfin.functions.dates import as_date, iso_text
from regfin.functions.text import clean_key
from regfin.operators.common import best_per_key

# Hotel-sector NACE codes (accommodation, division 55).
HOTEL_NACE = ("55100", "55101", "55102", "55201", "55202", "55203", "55204", "55209",
              "55210", "55220", "55231", "55232", "55233", "55300", "55400", "55900")
# Public-sector legal forms left out of the collection cohort.
EXCLUDED_FORMS = ("110", "114", "116", "117", "301", "302", "303", "310", "320", "330",
                  "340", "350", "400") + tuple(str(f) for f in range(411, 421))
# Legal forms that need no notarial deed.
NOTARY_EXEMPT_FORMS = ("009", "017", "018", "025", "026", "027", "051", "052")


def normalize_ids(df: DataFrame, cols: Iterable[str], suffix: str = "") -> DataFrame:
    """Remove dots and white space from the key columns present.

    With an empty ``suffix`` the columns are replaced, otherwise cleaned copies
    ``<col><suffix>`` are added next to the raw ones.
    """
    out = df
    for c in cols:
        if c in df.columns:
            out = out.withColumn(f"{c}{suffix}", clean_key(c))
    return out


def drop_blank_keys(df: DataFrame, key: str) -> DataFrame:
    """Rows whose (cleaned) key is non-empty."""
    return df.filter(F.col(key).isNotNull() & (F.col(key) != ""))


def normalize_dates(df: DataFrame, col: str, iso_col: str = "iso", date_col: str = "start_date") -> DataFrame:
    """ISO text and typed date next to a register date column."""
    return df.withColumn(iso_col, iso_text(col)).withColumn(date_col, as_date(F.col(iso_col)))


def first_enterprises(enterprise: DataFrame) -> DataFrame:
    """One row per non-empty clean EnterpriseNumber: its first line by ``_seq``."""
    cleaned = drop_blank_keys(normalize_ids(enterprise, ["EnterpriseNumber"]), "EnterpriseNumber")
    cols = [c for c in cleaned.columns if c != "EnterpriseNumber"]
    return best_per_key(cleaned, ["EnterpriseNumber"], [F.col("_seq")], cols)


def sector_cohort(enterprises: DataFrame, activity: DataFrame, nace_codes: Sequence[str] = HOTEL_NACE,
                  excluded_forms: Sequence[str] = EXCLUDED_FORMS) -> DataFrame:
    """Active enterprises with any activity row in ``nace_codes`` (any
    classification) and a legal form that is NULL or not excluded.

    ``enterprises`` is :func:`first_enterprises` output. Returns
    ``enterprise_number`` and ``main_codes``, the sorted distinct codes of the
    set among its ``MAIN`` rows (possibly empty).
    """
    act = (activity.filter(F.col("NaceCode").isin(*nace_codes))
           .select(clean_key("EntityNumber").alias("enterprise_number"), "NaceCode", "Classification"))
    per_ent = (act.groupBy("enterprise_number")
               .agg(F.array_sort(F.collect_set(F.when(F.col("Classification") == "MAIN", F.col("NaceCode"))))
                    .alias("main_codes")))
    active = (enterprises
              .filter((F.col("Status") == "AC")
                      & (F.col("JuridicalForm").isNull() | ~F.col("JuridicalForm").isin(*excluded_forms)))
              .select(F.col("EnterpriseNumber").alias("enterprise_number")))
    return active.join(per_ent, "enterprise_number", "inner")


def notary_candidates(enterprises: DataFrame, status_labels: DataFrame,
                      exempt_forms: Sequence[str] = NOTARY_EXEMPT_FORMS) -> DataFrame:
    """Active enterprises (label ``Actif`` or code ``AC``) whose legal form is
    NULL or outside the exempt forms. ``status_labels`` is (Code, label)."""
    labels = status_labels.select(F.col("Code").alias("__sc"), F.col("label").alias("__sl"))
    joined = enterprises.join(labels, enterprises["Status"] == labels["__sc"], "left")
    keep = ((F.col("__sl") == "Actif") | (F.col("Status") == "AC")) & (
        F.col("JuridicalForm").isNull() | ~F.col("JuridicalForm").isin(*exempt_forms))
    return joined.filter(keep).select(F.col("EnterpriseNumber").alias("enterprise_number"), "JuridicalForm")
