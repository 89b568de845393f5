"""One chronology of everything dated that is known about a company."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regfin.functions.dates import any_date
from regfin.functions.text import clean_key
from regfin.operators.common import rank_within

# Where each kind of event has its company, date, subject and label.
EVENT_COLUMNS = {
    "site": ("EnterpriseNumber", "StartDate", "EstablishmentNumber", None),
    "officer": ("enterprise_number", "depuis", "nom", "fonction"),
    "link": ("enterprise_number", "since", "linked_entity", "link_type"),
    "deposit": ("enterprise_number", "deposit_date", "id", "model_code"),
    "publication": ("enterprise_number", "date", "numac", "type"),
    "deed": ("enterprise_number", "deed_date", "document_id", "title"),
}
_EVENT = ("enterprise_number", "kind", "subject", "label")


def events(enterprises: DataFrame, sources: Mapping[str, DataFrame]) -> DataFrame:
    """The start of each of ``enterprises`` and the events of ``sources``, tables
    by the kinds of ``EVENT_COLUMNS``: (enterprise_number, kind, subject, label,
    date_text, event_date). Rows without a company are left out."""
    none = F.lit(None).cast("string")
    found = [enterprises.select(F.col("EnterpriseNumber").alias("enterprise_number"), F.lit("start").alias("kind"), none.alias("subject"),
                                none.alias("label"), F.col("StartDate").alias("date_text"))]
    for kind, rows in sources.items():
        company, date, subject, label = EVENT_COLUMNS[kind]
        about = clean_key(subject) if kind == "site" else F.col(subject)
        found.append(rows.select(clean_key(company).alias("enterprise_number"), F.lit(kind).alias("kind"), about.alias("subject"),
                                 (none if label is None else F.col(label)).alias("label"), F.col(date).alias("date_text")))
    return reduce(DataFrame.unionAll, found).where("enterprise_number <> ''").withColumn("event_date", any_date("date_text"))


def undated(found: DataFrame) -> DataFrame:
    """Events whose date is missing, impossible or written in another way."""
    return found.where("event_date is null").select(*_EVENT, "date_text").distinct()


def chronology(found: DataFrame) -> DataFrame:
    """The dated events of each company, each once, numbered in order of time. A
    company with very many events is numbered by many tasks."""
    dated = found.where("event_date is not null").select(*_EVENT, "event_date").distinct()
    order = [F.col(c) for c in ("event_date", "kind", "subject", "label")]
    return rank_within(dated, "enterprise_number", order, "event_no").select("enterprise_number", "event_no", "event_date", "kind", "subject", "label")
