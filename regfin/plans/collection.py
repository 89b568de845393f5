"""Collection-state and refresh plans over the collection log, landed
catalogues and landed filing files."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regfin.operators import collection as col
from regfin.operators import financials as fin
from regfin.operators import profiles, stats
from regfin.operators.clean import first_enterprises
from regfin.plans import sql
from regfin.plans.financials import COHORT_WITH, hotel_cohort_members
from regfin.session import run_concurrently, work_dir, staged
from regfin.sources import layers
from regfin.sources.tables import Tables

LOG = logging.getLogger(__name__)

# Time (UTC) stamped on rows changed by a recovery after an interruption.
RECOVERY_TIME = datetime(2027, 1, 1, 6, 0, 0)

ck = sql.ck


def apply_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """The collection log folded into one state row per enterprise."""
    return col.apply_outcomes(Tables(spark, root).outcomes)


_FINAL_ERROR = "CASE WHEN final_status = 'failed' THEN substr(final_error, 1, 200) END"
APPLY_OUTCOMES_SQL = f"""WITH {sql.FOLD_CTE}
SELECT enterprise_number, status, CAST(coalesce(done_count, 0) AS INTEGER) AS filings_count,
       {_FINAL_ERROR} AS error, updated_at
FROM fold"""


def state_table(spark: SparkSession, root: str) -> DataFrame:
    """Collection state with interrupted attempts read as failed."""
    return col.collection_state(Tables(spark, root).outcomes)


def collection_state(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Fold the log into the state table (replacing it) and return the written table."""
    lake = lake or work_dir(spark, "collection")
    path = layers.write_layer(state_table(spark, root), lake, "silver", "collection_state")
    return spark.read.parquet(path)


COLLECTION_STATE_SQL = f"""WITH {sql.FOLD_CTE}
SELECT enterprise_number, CASE WHEN status = 'in_progress' THEN 'failed' ELSE status END AS status,
       CAST(coalesce(done_count, 0) AS INTEGER) AS filings_count,
       CASE WHEN status = 'done' THEN NULL WHEN status = 'in_progress' THEN 'interrupted'
            ELSE substr(failed_error, 1, 200) END AS error,
       updated_at
FROM fold"""


def recover_interrupted(spark: SparkSession, root: str, at: datetime = RECOVERY_TIME) -> DataFrame:
    """After a crash: enterprises still in progress become failed ('interrupted')."""
    instant = F.lit(at.strftime("%Y-%m-%dT%H:%M:%SZ")).cast("timestamp")
    return col.recover_interrupted(col.apply_outcomes(Tables(spark, root).outcomes), instant)


RECOVER_INTERRUPTED_SQL = f"""WITH {sql.FOLD_CTE}
SELECT enterprise_number, CASE WHEN status = 'in_progress' THEN 'failed' ELSE status END AS status,
       CAST(coalesce(done_count, 0) AS INTEGER) AS filings_count,
       CASE WHEN status = 'in_progress' THEN 'interrupted' ELSE {_FINAL_ERROR} END AS error,
       CASE WHEN status = 'in_progress' THEN TIMESTAMPTZ '{RECOVERY_TIME.isoformat()}+00:00' ELSE updated_at END
         AS updated_at
FROM fold"""


def cohort_rows(spark: SparkSession, root: str) -> DataFrame:
    c = hotel_cohort_members(spark, root)
    return c.select("enterprise_number", "name", F.col("main_codes").alias("nace_codes"),
                    F.lit("pending").alias("status"), F.lit(0).cast("int").alias("filings_count"))


def hotel_cohort(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Select active hotel enterprises and seed new ones into the stored state
    as pending, stamped with the time; existing members keep their row."""
    lake = lake or work_dir(spark, "cohort")
    cohort = cohort_rows(spark, root)
    state = stored_state(spark, root, lake)
    new = cohort.select("enterprise_number", "status", "filings_count", F.lit(None).cast("string").alias("error"),
                        F.current_timestamp().alias("updated_at"))
    store_state(spark, col.insert_missing(state, new, "enterprise_number"), lake)
    return cohort


def _state_path(lake: str) -> str:
    return f"{lake}/silver/collection_members"


def stored_state(spark: SparkSession, root: str, lake: str) -> DataFrame:
    """The state as last stored in this lake, with what the log has learnt
    since: a row of the log counts where it is newer than the stored one."""
    log = state_table(spark, root)
    stored = layers.read_latest(spark, _state_path(lake))
    if stored is None:
        return log
    both = log.select("*", F.lit(0).alias("__kept")).unionByName(stored.select("*", F.lit(1).alias("__kept")))
    names = [c for c in log.columns if c != "enterprise_number"]
    newest = F.max_by(F.struct(*names), F.struct(F.coalesce(F.col("updated_at"), F.timestamp_seconds(F.lit(0))), "__kept"))
    return both.groupBy("enterprise_number").agg(newest.alias("s")).select("enterprise_number", *[f"s.{c}" for c in names])


def store_state(spark: SparkSession, state: DataFrame, lake: str) -> DataFrame:
    """Write the state as the next version and read it back."""
    latest = layers.latest_version(spark, _state_path(lake))
    path = layers.write_version(state, _state_path(lake), 0 if latest is None else latest + 1)
    return spark.read.parquet(path)


HOTEL_COHORT_SQL = f"""WITH {COHORT_WITH}
SELECT enterprise_number, name, nace_codes, 'pending' AS status, CAST(0 AS INTEGER) AS filings_count FROM cohort"""


def seed_state(spark: SparkSession, root: str) -> DataFrame:
    """State rows unchanged plus new cohort members as pending with zero filings."""
    return col.seed_state(state_table(spark, root), cohort_rows(spark, root))


SEED_WITH = f"""{sql.FOLD_CTE},
st AS (
  SELECT enterprise_number, CASE WHEN status = 'in_progress' THEN 'failed' ELSE status END AS status,
         CAST(coalesce(done_count, 0) AS INTEGER) AS filings_count,
         CASE WHEN status = 'done' THEN NULL WHEN status = 'in_progress' THEN 'interrupted'
              ELSE substr(failed_error, 1, 200) END AS error
  FROM fold),
{COHORT_WITH},
seeded AS (
  SELECT * FROM st
  UNION ALL
  SELECT enterprise_number, 'pending', 0, NULL FROM cohort
  WHERE enterprise_number NOT IN (SELECT enterprise_number FROM st))"""

SEED_STATE_SQL = f"WITH {SEED_WITH}\nSELECT * FROM seeded"


def select_by_status(spark: SparkSession, root: str, statuses=("pending", "failed")) -> DataFrame:
    """Backlog (pending, failed) or refresh set (done) of the seeded state."""
    return col.select_by_status(seed_state(spark, root), statuses).select("enterprise_number", "status")


SELECT_BY_STATUS_SQL = (f"WITH {SEED_WITH}\nSELECT enterprise_number, status FROM seeded "
                        "WHERE status IN ('pending', 'failed')")


def catalog(t: Tables) -> DataFrame:
    return col.deposit_catalog(t.landed_pages)


def deposit_catalog(spark: SparkSession, root: str) -> DataFrame:
    """One row per landed deposit, ranked newest first per enterprise."""
    return catalog(Tables(spark, root))


DEPOSIT_CATALOG_SQL = f"""WITH {sql.DEPOSITS_CTE}
SELECT *, CAST(row_number() OVER (PARTITION BY enterprise_number
                                  ORDER BY period_end_date DESC NULLS LAST, deposit_date DESC NULLS LAST, id)
               AS INTEGER) AS rank
FROM catalog"""


def eligible(t: Tables) -> DataFrame:
    return col.eligible_deposits(col.deposit_rows(t.landed_pages))


def eligible_deposits(spark: SparkSession, root: str) -> DataFrame:
    """Deposits that should have a CSV file."""
    return eligible(Tables(spark, root))


ELIGIBLE_DEPOSITS_SQL = f"WITH {sql.DEPOSITS_CTE}\nSELECT * FROM eligible"


def missing_filings(spark: SparkSession, root: str) -> DataFrame:
    """Eligible deposits without a landed file, with their target path."""
    t = Tables(spark, root)
    return col.missing_filings(eligible(t), col.landed_paths(t.filing_lines))


MISSING_FILINGS_SQL = f"""WITH {sql.DEPOSITS_CTE}
SELECT enterprise_number, year, reference, target_path FROM targets
WHERE target_path NOT IN (SELECT file_path FROM paths)"""

CHANGED_WITH = f"{sql.DEPOSITS_CTE},\n{sql.FOLD_CTE},\n{sql.STATE_CTE}"


def changed_enterprises(t: Tables) -> DataFrame:
    return col.detect_new_filings(col.collection_state(t.outcomes), eligible(t))


def detect_new_filings(spark: SparkSession, root: str) -> DataFrame:
    """Done enterprises with more eligible deposits than stored filings."""
    return changed_enterprises(Tables(spark, root))


DETECT_NEW_FILINGS_SQL = f"WITH {CHANGED_WITH}\nSELECT * FROM changed"


def recount_filings(spark: SparkSession, root: str) -> DataFrame:
    """Stored filing count of changed enterprises set to their landed eligible deposits."""
    t = Tables(spark, root)
    state = col.collection_state(t.outcomes)
    return col.recount_filings(state, changed_enterprises(t), eligible(t), col.landed_paths(t.filing_lines))


RECOUNT_FILINGS_SQL = f"""WITH {CHANGED_WITH}
SELECT c.enterprise_number, c.filings_count AS previous_count,
       CAST((SELECT count(*) FROM landed l WHERE l.enterprise_number = c.enterprise_number) AS BIGINT) AS filings_count,
       s.status
FROM changed c JOIN state s USING (enterprise_number)"""


def history_table(spark: SparkSession, lines: DataFrame, table: str, version: int) -> DataFrame:
    """Write the financial history of all enterprises with filings as one version."""
    layers.write_version(fin.financial_history(fin.gold_kpis(lines)), table, version)
    return spark.read.parquet(layers.version_path(table, version))


def refresh_histories(spark: SparkSession, lines: DataFrame, changed: DataFrame, table: str,
                      current: int | None = None) -> DataFrame:
    """Recompute all years of changed enterprises and upsert their histories
    as a new version (after ``current``, by default the latest); other
    histories are carried over untouched. Returns the recomputed rows as
    written."""
    current = layers.latest_version(spark, table) if current is None else current
    previous = spark.read.parquet(layers.version_path(table, current))
    touched = lines.withColumn("enterprise_number", F.regexp_extract("file_path", fin.FILING_PATH, 1)).join(
        changed.select("enterprise_number").distinct(), "enterprise_number", "left_semi").drop("enterprise_number")
    rebuilt = fin.financial_history(fin.gold_kpis(touched))
    merged = previous.join(rebuilt.select("enterprise_number"), "enterprise_number", "left_anti").unionByName(rebuilt)
    path = layers.write_version(merged, table, current + 1)
    return spark.read.parquet(path).join(changed.select("enterprise_number").distinct(), "enterprise_number",
                                         "left_semi")


def refresh_financials(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Recompute the histories of changed enterprises only and upsert them
    into the history table; enterprises without files keep their history."""
    lake = lake or work_dir(spark, "refresh")
    t = Tables(spark, root)
    table = f"{lake}/gold/financial_history"
    if layers.latest_version(spark, table) is None:
        history_table(spark, t.filing_lines, table, 0)
    rebuilt = refresh_histories(spark, t.filing_lines, changed_enterprises(t), table)
    return rebuilt.select("enterprise_number", "n_filings")


REFRESH_FINANCIALS_SQL = f"""WITH {CHANGED_WITH},
{sql.FILING_AMOUNTS_CTE}
SELECT enterprise_number, CAST(count(*) AS INTEGER) AS n_filings FROM amounts
WHERE enterprise_number IN (SELECT enterprise_number FROM changed) GROUP BY enterprise_number"""


def _refreshed(spark: SparkSession, root: str, lake: str, eligible_rows: DataFrame, at: datetime | None) -> DataFrame:
    """The state in this lake after recounting, as one stored table."""
    now = F.current_timestamp() if at is None else F.lit(at).cast("timestamp")
    paths = col.landed_paths(Tables(spark, root).filing_lines)
    return staged(col.refreshed_state(stored_state(spark, root, lake), eligible_rows, paths, now), "refreshed-state")


def state_after_refresh(spark: SparkSession, root: str, lake: str | None = None, at: datetime | None = None) -> DataFrame:
    """Recount the filings of enterprises with new deposits and store the
    state where the next refresh in this lake reads it. A second run finds only
    what has landed since."""
    lake = lake or work_dir(spark, "refresh-state")
    refreshed = _refreshed(spark, root, lake, eligible(Tables(spark, root)), at)
    store_state(spark, refreshed.drop("recounted", "open_filings"), lake)
    return refreshed


# Without the update time, which is the time of the run for recounted rows.
STATE_AFTER_REFRESH_SQL = f"""WITH {CHANGED_WITH},
counts AS (SELECT e.enterprise_number, count(*) AS live, count(p.file_path) AS landed
           FROM targets e LEFT JOIN paths p ON p.file_path = e.target_path GROUP BY 1),
whole AS ({COLLECTION_STATE_SQL.replace(f"WITH {sql.FOLD_CTE}", "")}),
s AS (SELECT w.*, c.live, x.enterprise_number IS NOT NULL AS recounted,
             CAST(CASE WHEN x.enterprise_number IS NOT NULL THEN c.landed ELSE w.filings_count END AS INTEGER) AS stored
      FROM whole w LEFT JOIN counts c USING (enterprise_number) LEFT JOIN changed x USING (enterprise_number))
SELECT enterprise_number, status, stored AS filings_count, error, recounted,
       CASE WHEN status = 'done' THEN greatest(coalesce(live, 0) - stored, 0) ELSE 0 END AS open_filings FROM s"""


def yearly_refresh(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """The yearly job: list missing files, recount changed enterprises,
    recompute their histories, and report (and log) checked, changed, downloaded
    and recomputed counts. Recounts are stored, so the next run in the same lake
    finds only what has changed since; other histories stay as they are."""
    lake = lake or work_dir(spark, "yearly")
    t = Tables(spark, root)
    elig = staged(eligible(t), "eligible")
    state = _refreshed(spark, root, lake, elig, None)
    changed = state.where("recounted").select("enterprise_number")
    theirs = elig.join(changed, "enterprise_number", "left_semi")
    paths = col.landed_paths(t.filing_lines)
    table = f"{lake}/gold/financial_history"
    # The missing-file list, the recounted state and the first history are independent writes.
    writes = [lambda: layers.write_layer(col.missing_filings(theirs, paths), lake, "silver", "missing_filings"),
              lambda: store_state(spark, state.drop("recounted", "open_filings"), lake)]
    if layers.latest_version(spark, table) is None:
        writes.append(lambda: history_table(spark, t.filing_lines, table, 0))
    run_concurrently(writes)
    rebuilt = refresh_histories(spark, t.filing_lines, changed, table)
    # An enterprise has downloads if some of its deposits have landed: its new count says so.
    counts = state.agg(F.count_if(F.col("status") == "done"), F.count_if("recounted"),
                       F.count_if(F.col("recounted") & (F.col("filings_count") > 0))).first()
    report = (*counts, rebuilt.select("enterprise_number").distinct().count())
    LOG.info("refresh: %d checked, %d changed, %d downloaded, %d recomputed", *report)
    return spark.createDataFrame([report], "checked bigint, changed bigint, downloaded bigint, recomputed bigint")


YEARLY_REFRESH_SQL = f"""WITH {CHANGED_WITH},
{sql.FILING_AMOUNTS_CTE}
SELECT (SELECT count(*) FROM state WHERE status = 'done') AS checked,
       (SELECT count(*) FROM changed) AS changed,
       (SELECT count(DISTINCT enterprise_number) FROM landed
        WHERE enterprise_number IN (SELECT enterprise_number FROM changed)) AS downloaded,
       (SELECT count(DISTINCT enterprise_number) FROM amounts
        WHERE enterprise_number IN (SELECT enterprise_number FROM changed)) AS recomputed"""


def cohort_state(spark: SparkSession, root: str) -> DataFrame:
    """Cohort members with their collection state (pending, 0 when absent)."""
    t = Tables(spark, root)
    cohort = hotel_cohort_members(spark, root).select("enterprise_number")
    st = col.collection_state(t.outcomes)
    return cohort.join(st, "enterprise_number", "left").select(
        "enterprise_number", F.coalesce("status", F.lit("pending")).alias("status"),
        F.coalesce("filings_count", F.lit(0)).alias("filings_count"), "error", "updated_at")


def collection_progress(spark: SparkSession, root: str) -> DataFrame:
    """Collection dashboard figures in one row."""
    t = Tables(spark, root)
    histories = fin.read_filings(t.filing_lines).select("enterprise_number")
    return col.collection_progress(cohort_state(spark, root), histories, t.filing_lines.select("file_path"))


COLLECTION_PROGRESS_SQL = f"""WITH {COHORT_WITH},
{sql.FOLD_CTE},
{sql.GOLD_WITH},
cs AS (
  SELECT c.enterprise_number,
         coalesce(CASE WHEN f.status = 'in_progress' THEN 'failed' ELSE f.status END, 'pending') AS status,
         coalesce(f.done_count, 0) AS filings_count
  FROM cohort c LEFT JOIN fold f USING (enterprise_number))
SELECT count(*) FILTER (WHERE status = 'pending') AS pending,
       count(*) FILTER (WHERE status = 'in_progress') AS in_progress,
       count(*) FILTER (WHERE status = 'done') AS done, count(*) FILTER (WHERE status = 'failed') AS failed,
       count(*) AS total, CAST(coalesce(sum(filings_count), 0) AS BIGINT) AS filings,
       CASE WHEN count(*) > 0 THEN round(count(*) FILTER (WHERE status = 'done') * 100.0 / count(*), 1)
            ELSE 0.0 END AS pct_done,
       (SELECT count(DISTINCT enterprise_number) FROM gold) AS histories,
       (SELECT count(DISTINCT file_path) FROM filing_lines) AS files
FROM cs"""


def recent_completions(spark: SparkSession, root: str, n: int = 8) -> DataFrame:
    """The most recently completed enterprises with their cohort name."""
    t = Tables(spark, root)
    names = hotel_cohort_members(spark, root).select("enterprise_number", "name")
    return stats.recent_completions(col.collection_state(t.outcomes), names, n)


RECENT_COMPLETIONS_SQL = f"""WITH {sql.FOLD_CTE}, {COHORT_WITH}
SELECT CAST(row_number() OVER (ORDER BY f.updated_at DESC, f.enterprise_number) AS INTEGER) AS rank,
       f.enterprise_number, substr(c.name, 1, 45) AS name, CAST(coalesce(f.done_count, 0) AS INTEGER) AS filings_count,
       f.updated_at
FROM fold f LEFT JOIN cohort c USING (enterprise_number)
WHERE f.status = 'done' ORDER BY f.updated_at DESC, f.enterprise_number LIMIT 8"""


def enterprise_card(spark: SparkSession, root: str) -> DataFrame:
    """Per enterprise: collection status and filed years."""
    t = Tables(spark, root)
    return profiles.enterprise_card(first_enterprises(t.enterprise), col.collection_state(t.outcomes),
                                    fin.read_filings(t.filing_lines))


ENTERPRISE_CARD_SQL = f"""WITH {sql.ENT_CTE}, {sql.FOLD_CTE}, {sql.GOLD_WITH},
yrs AS (SELECT enterprise_number, count(DISTINCT year) AS financial_years FROM gold GROUP BY 1)
SELECT e.EnterpriseNumber,
       coalesce(CASE WHEN f.status = 'in_progress' THEN 'failed' ELSE f.status END, 'not_scraped') AS scrape_status,
       CAST(coalesce(f.done_count, 0) AS INTEGER) AS filings_count, y.financial_years
FROM ent e LEFT JOIN fold f ON f.enterprise_number = e.EnterpriseNumber
LEFT JOIN yrs y ON y.enterprise_number = e.EnterpriseNumber"""


def collection_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per cohort member: collection status, eligible deposits, how many of
    them have a landed file, how many are missing, the latest eligible year,
    and whether the member is complete (some eligible deposits, none missing)."""
    t = Tables(spark, root)
    elig = eligible(t)
    landed = col.landed_deposits(elig, col.landed_paths(t.filing_lines)).withColumn("is_landed", F.lit(1))
    per = (elig.join(landed.select("enterprise_number", "reference", "year", "is_landed").distinct(),
                     ["enterprise_number", "reference", "year"], "left")
           .groupBy("enterprise_number").agg(F.count(F.lit(1)).alias("eligible"),
                                             F.count("is_landed").alias("landed"),
                                             F.max("year").alias("latest_year")))
    out = cohort_state(spark, root).select("enterprise_number", "status").join(per, "enterprise_number", "left")
    eligible_n = F.coalesce("eligible", F.lit(0))
    landed_n = F.coalesce("landed", F.lit(0))
    return out.select("enterprise_number", "status", eligible_n.alias("eligible"), landed_n.alias("landed"),
                      (eligible_n - landed_n).alias("missing"), F.col("latest_year").cast("int").alias("latest_year"),
                      ((eligible_n > 0) & (eligible_n == landed_n)).alias("complete"))


COLLECTION_COVERAGE_SQL = f"""WITH {sql.DEPOSITS_CTE},
{sql.FOLD_CTE},
{sql.STATE_CTE},
{COHORT_WITH},
per AS (
  SELECT e.enterprise_number, count(*) AS eligible,
         count(*) FILTER (WHERE e.target_path IN (SELECT file_path FROM paths)) AS landed, max(e.year) AS latest_year
  FROM targets e GROUP BY e.enterprise_number)
SELECT c.enterprise_number, coalesce(s.status, 'pending') AS status, coalesce(p.eligible, 0) AS eligible,
       coalesce(p.landed, 0) AS landed, coalesce(p.eligible, 0) - coalesce(p.landed, 0) AS missing,
       CAST(p.latest_year AS INTEGER) AS latest_year,
       coalesce(p.eligible, 0) > 0 AND coalesce(p.eligible, 0) = coalesce(p.landed, 0) AS complete
FROM cohort c LEFT JOIN state s USING (enterprise_number) LEFT JOIN per p USING (enterprise_number)"""
