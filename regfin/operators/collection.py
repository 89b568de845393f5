"""Collection state and incremental refresh.

Fetching happens outside; these operators read the collection log, landed
deposit catalogues and landed files, and say what the state is, what is
missing and what must be recomputed. Folding the log is a set of ``max``
aggregates over ``(at, event_id)``: replayed events change nothing, events
arriving late still fall in their place, and the fold can be merged across
batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regfin.functions.text import strip_ws
from regfin.functions.text import clean_key
from regfin.operators.common import best_per_key

ERROR_LIMIT = 200


def outcome_fold(outcomes: DataFrame) -> DataFrame:
    """Per enterprise, the mergeable summary of its events:
    ``latest`` (at, event_id, status), ``last_done`` (.., filings_count),
    ``last_final`` (latest event that is not ``in_progress``: .., status, error),
    ``last_failed`` (.., error)."""
    e = outcomes.select(clean_key("enterprise_number").alias("enterprise_number"), "event_id", "status",
                        "filings_count", "error", "at")
    return e.groupBy("enterprise_number").agg(*fold_aggregates())


def fold_aggregates() -> list[Column]:
    st = F.col("status")
    return [
        F.max(F.struct("at", "event_id", "status")).alias("latest"),
        F.max(F.when(st == "done", F.struct("at", "event_id", "filings_count"))).alias("last_done"),
        F.max(F.when(st != "in_progress", F.struct("at", "event_id", "status", "error"))).alias("last_final"),
        F.max(F.when(st == "failed", F.struct("at", "event_id", "error"))).alias("last_failed"),
    ]


def merge_folds(folds: DataFrame) -> DataFrame:
    """Merge several fold rows of one enterprise (e.g. stored state and a new batch)."""
    return folds.groupBy("enterprise_number").agg(
        F.max("latest").alias("latest"), F.max("last_done").alias("last_done"),
        F.max("last_final").alias("last_final"), F.max("last_failed").alias("last_failed"))


def state_from_fold(fold: DataFrame, interrupted_as_failed: bool = False) -> DataFrame:
    """State rows from folds.

    Plain fold: status of the latest event; count of the latest ``done``
    (else 0); error of the latest final event when it failed.
    ``interrupted_as_failed``: a latest ``in_progress`` reads ``failed`` with
    error ``interrupted``.
    """
    status = F.col("latest.status")
    count = F.coalesce(F.col("last_done.filings_count"), F.lit(0)).cast("int")
    cut = F.substring(F.col("last_final.error"), 1, ERROR_LIMIT)
    error = F.when(F.col("last_final.status") == "failed", cut)
    if interrupted_as_failed:
        error = (F.when(status == "done", F.lit(None).cast("string"))
                 .when(status == "in_progress", F.lit("interrupted"))
                 .otherwise(F.substring(F.col("last_failed.error"), 1, ERROR_LIMIT)))
        status = F.when(status == "in_progress", F.lit("failed")).otherwise(status)
    return fold.select("enterprise_number", status.alias("status"), count.alias("filings_count"),
                       error.alias("error"), F.col("latest.at").alias("updated_at"))


def apply_outcomes(outcomes: DataFrame) -> DataFrame:
    """Fold the collection log into one state row per enterprise."""
    return state_from_fold(outcome_fold(outcomes))


def collection_state(outcomes: DataFrame) -> DataFrame:
    """Folded state where interrupted attempts read as failed."""
    return state_from_fold(outcome_fold(outcomes), interrupted_as_failed=True)


def recover_interrupted(state: DataFrame, at: Column) -> DataFrame:
    """``in_progress`` rows become ``failed`` with error ``interrupted`` at time ``at``."""
    hit = F.col("status") == "in_progress"
    return state.select("enterprise_number",
                        F.when(hit, F.lit("failed")).otherwise(F.col("status")).alias("status"),
                        "filings_count",
                        F.when(hit, F.lit("interrupted")).otherwise(F.col("error")).alias("error"),
                        F.when(hit, at).otherwise(F.col("updated_at")).alias("updated_at"))


def insert_missing(target: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Target rows unchanged plus rows whose key the target lacks."""
    new = rows.join(target.select(key), key, "left_anti")
    return target.unionByName(new.select(*target.columns), allowMissingColumns=False)


def upsert(target: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Rows replace the target's rows of the same key (columns missing from
    ``rows`` keep the target's value); other target rows are untouched."""
    supplied = [c for c in rows.columns if c != key]
    t = target.alias("t")
    r = rows.withColumn("__present", F.lit(True)).alias("r")
    joined = t.join(r, F.col(f"t.{key}") == F.col(f"r.{key}"), "full_outer")
    cols = [F.coalesce(F.col(f"r.{key}"), F.col(f"t.{key}")).alias(key)]
    for c in target.columns:
        if c == key:
            continue
        if c in supplied:
            cols.append(F.when(F.col("r.__present"), F.col(f"r.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        else:
            cols.append(F.col(f"t.{c}").alias(c))
    extra = [F.col(f"r.{c}").alias(c) for c in supplied if c not in target.columns]
    return joined.select(*cols, *extra)


def seed_state(state: DataFrame, cohort: DataFrame) -> DataFrame:
    """Existing state rows plus new cohort members as ``pending`` with 0 filings."""
    new = cohort.select("enterprise_number", F.lit("pending").alias("status"),
                        F.lit(0).cast("int").alias("filings_count"), F.lit(None).cast("string").alias("error"))
    base = state.select("enterprise_number", "status", "filings_count", "error")
    return insert_missing(base, new, "enterprise_number")


def select_by_status(state: DataFrame, statuses: Sequence[str] = ("pending", "failed")) -> DataFrame:
    return state.filter(F.col("status").isin(*statuses))


# ---------------------------------------------------------- deposit catalogue

DEPOSIT_ITEM = ("struct<id:string,reference:string,enterpriseNumber:string,periodEndDate:string,"
                "periodEndDateYear:string,depositDate:string,modelCode:string,migration:string>")
DEPOSIT_PAGE = f"struct<totalElements:string,totalPages:string,number:string,content:array<{DEPOSIT_ITEM}>>"


def deposit_rows(pages: DataFrame) -> DataFrame:
    """One row per (enterprise, deposit id) from landed catalogue pages, the
    latest fetch describing it; no ranking (see :func:`deposit_catalog`)."""
    p = pages.filter((F.col("source") == "deposits") & (F.col("status") == 200) & F.col("body").isNotNull())
    is_object = strip_ws("body").startswith("{")
    parsed = p.filter(is_object).select("enterprise_number", "fetched_at", "page",
                                        F.from_json("body", DEPOSIT_PAGE).alias("j"))
    items = parsed.filter(F.col("j.content").isNotNull()).select(
        "enterprise_number", "fetched_at", "page", F.posexplode("j.content").alias("pos", "d"))
    items = items.filter(F.col("d.id").isNotNull())
    cols = ["reference", "period_end_date", "period_end_year", "deposit_date", "model_code", "migration"]
    flat = items.select(
        "enterprise_number", F.col("d.id").alias("id"), "fetched_at", "page", "pos",
        F.col("d.reference").alias("reference"), F.col("d.periodEndDate").alias("period_end_date"),
        F.expr("try_cast(d.periodEndDateYear as int)").alias("period_end_year"),
        F.col("d.depositDate").alias("deposit_date"), F.col("d.modelCode").alias("model_code"),
        F.expr("try_cast(d.migration as boolean)").alias("migration"))
    # A deposit seen on several fetches: the latest fetch describes it.
    return best_per_key(flat, ["enterprise_number", "id"],
                        [-F.unix_micros("fetched_at"), F.col("page"), F.col("pos")], cols)


def deposit_catalog(pages: DataFrame) -> DataFrame:
    """Deposit rows ranked per enterprise by period end and deposit date
    descending, then id."""
    order = [F.col("period_end_date").desc_nulls_last(), F.col("deposit_date").desc_nulls_last(), F.col("id")]
    # A company has a few dozen deposits at most, so a plain window serves.
    rank = F.row_number().over(Window.partitionBy("enterprise_number").orderBy(*order))
    return deposit_rows(pages).withColumn("rank", rank)


def eligible_deposits(catalog: DataFrame, min_year: int = 2021) -> DataFrame:
    """Deposits that should have a CSV file: readable year from ``min_year``
    on and not migrated (NULL counts as false); reference falls back to id."""
    year = F.coalesce(F.col("period_end_year"), F.expr("try_cast(substring(period_end_date, 1, 4) as int)"))
    out = catalog.select("enterprise_number", F.coalesce("reference", "id").alias("reference"),
                         year.alias("year"), "migration")
    return (out.filter(F.col("year").isNotNull() & (F.col("year") >= min_year)
                       & ~F.coalesce(F.col("migration"), F.lit(False)))
            .select("enterprise_number", "reference", F.col("year").cast("int").alias("year")))


def filing_target(enterprise: Column, year: Column, reference: Column) -> Column:
    return F.concat(F.lit("filings/"), enterprise, F.lit("/"), year.cast("string"), F.lit("/"), reference,
                    F.lit(".csv"))


def landed_paths(lines: DataFrame) -> DataFrame:
    return lines.select("file_path").distinct()


def missing_filings(eligible: DataFrame, paths: DataFrame) -> DataFrame:
    """Eligible deposits with no landed file, and the path where it belongs."""
    e = eligible.withColumn("target_path", filing_target(F.col("enterprise_number"), F.col("year"),
                                                         F.col("reference")))
    return e.join(paths, e["target_path"] == paths["file_path"], "left_anti").select(
        "enterprise_number", "year", "reference", "target_path")


def landed_deposits(eligible: DataFrame, paths: DataFrame) -> DataFrame:
    e = eligible.withColumn("target_path", filing_target(F.col("enterprise_number"), F.col("year"),
                                                         F.col("reference")))
    return e.join(paths, e["target_path"] == paths["file_path"], "left_semi")


def detect_new_filings(state: DataFrame, eligible: DataFrame) -> DataFrame:
    """``done`` enterprises whose eligible deposit count exceeds the stored count."""
    live = eligible.groupBy("enterprise_number").agg(F.count(F.lit(1)).alias("live_count"))
    done = state.filter(F.col("status") == "done").select("enterprise_number", "filings_count")
    j = done.join(live, "enterprise_number", "inner").filter(F.col("live_count") > F.col("filings_count"))
    return j.withColumn("new_count", F.col("live_count") - F.col("filings_count"))


def recount_filings(state: DataFrame, changed: DataFrame, eligible: DataFrame, paths: DataFrame) -> DataFrame:
    """For changed enterprises: previous count, landed eligible deposits now, status."""
    landed = (landed_deposits(eligible.join(changed.select("enterprise_number"), "enterprise_number", "left_semi"),
                              paths)
              .groupBy("enterprise_number").agg(F.count(F.lit(1)).alias("n")))
    base = changed.select("enterprise_number").join(state, "enterprise_number", "left")
    out = base.join(landed, "enterprise_number", "left")
    return out.select("enterprise_number", F.col("filings_count").alias("previous_count"),
                      F.coalesce("n", F.lit(0)).cast("long").alias("filings_count"), "status")


def refreshed_state(state: DataFrame, eligible: DataFrame, paths: DataFrame, at: Column) -> DataFrame:
    """The state after a refresh: ``done`` enterprises with more eligible
    deposits than stored filings get their count anew, from the deposits whose
    files have landed, and the time ``at``; other rows stay as they are.

    ``recounted`` tells which; ``open_filings`` is how many deposits of a
    ``done`` enterprise the next refresh still finds new."""
    target = filing_target(F.col("enterprise_number"), F.col("year"), F.col("reference"))
    known = paths.select(F.col("file_path").alias("__path")).distinct()
    counts = eligible.join(known, target == F.col("__path"), "left").groupBy("enterprise_number").agg(
        F.count("*").alias("__live"), F.count("__path").alias("__landed"))
    rows = state.join(counts, "enterprise_number", "left").fillna(0, ["__live", "__landed"])
    rows = rows.withColumn("recounted", (F.col("status") == "done") & (F.col("__live") > F.col("filings_count")))
    rows = rows.withColumns({
        "filings_count": F.when(F.col("recounted"), F.col("__landed")).otherwise(F.col("filings_count")).cast("int"),
        "updated_at": F.when(F.col("recounted"), at).otherwise(F.col("updated_at"))})
    still = F.when(F.col("status") == "done", F.greatest(F.col("__live") - F.col("filings_count"), F.lit(0))).otherwise(0)
    return rows.select("enterprise_number", "status", "filings_count", "error", "recounted", still.cast("long").alias("open_filings"), "updated_at")


def collection_progress(state: DataFrame, histories: DataFrame, paths: DataFrame) -> DataFrame:
    """Dashboard figures in one row, from one aggregate over the three inputs
    tagged and stacked (no join between them)."""
    none = F.lit(None).cast("string")
    stacked = (state.select(F.lit("s").alias("t"), "status", F.col("filings_count").cast("long").alias("n"),
                            none.alias("v"))
               .unionByName(histories.select(F.lit("h").alias("t"), none.alias("status"),
                                             F.lit(None).cast("long").alias("n"), F.col("enterprise_number").alias("v")))
               .unionByName(paths.select(F.lit("f").alias("t"), none.alias("status"),
                                         F.lit(None).cast("long").alias("n"), F.col("file_path").alias("v"))))
    is_state = F.col("t") == "s"
    counts = [F.count_if(is_state & (F.col("status") == st)).alias(st)
              for st in ("pending", "in_progress", "done", "failed")]
    s = stacked.agg(*counts, F.count_if(is_state).alias("total"),
                    F.coalesce(F.sum(F.when(is_state, F.col("n"))), F.lit(0)).cast("long").alias("filings"),
                    F.countDistinct(F.when(F.col("t") == "h", F.col("v"))).alias("histories"),
                    F.countDistinct(F.when(F.col("t") == "f", F.col("v"))).alias("files"))
    pct = F.when(F.col("total") > 0, F.round(F.col("done") * 100.0 / F.col("total"), 1)).otherwise(F.lit(0.0))
    return s.select("pending", "in_progress", "done", "failed", "total", "filings", pct.alias("pct_done"),
                    "histories", "files")
