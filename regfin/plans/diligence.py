"""Due diligence over companies and the people and links between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regfin.functions.text import WHITESPACE
from regfin.operators import distress, groups, names, timeline
from regfin.operators import extract as ex
from regfin.operators import financials as fin
from regfin.operators.clean import first_enterprises
from regfin.operators.collection import deposit_rows
from regfin.plans import sql
from regfin.plans.extraction import (CORPORATE_GROUPS_SQL, DEEDS_CTE, ENTITY_LINKS_SQL, LEGAL_PUBLICATIONS_SQL,
                                     OFFICERS_FROM_TABLE_SQL)
from regfin.plans.financials import COHORT_WITH, gold, hotel_cohort_members
from regfin.session import staged, work_dir
from regfin.sources.layers import write_layer
from regfin.sources.tables import Tables


def shared_officers(spark: SparkSession, root: str) -> DataFrame:
    """People who hold office in several companies, and whether the register
    links those companies too."""
    pages = Tables(spark, root).landed_pages
    return groups.shared_officers(ex.officers_from_table(pages), groups.corporate_groups(ex.entity_links(pages)))


SHARED_OFFICERS_SQL = f"""WITH officers AS ({OFFICERS_FROM_TABLE_SQL}), company_groups AS ({CORPORATE_GROUPS_SQL}),
held AS (SELECT DISTINCT trim(regexp_replace(replace(lower(strip_accents(nom)), 'ß', 'ss'), '[{WHITESPACE}]+', ' ', 'g')) AS person,
                enterprise_number, fonction FROM officers)
SELECT person, count(DISTINCT h.enterprise_number) AS companies, count(*) AS offices,
       list_sort(list_distinct(list(h.enterprise_number))) AS enterprises,
       count(group_id) = count(*) AND count(DISTINCT group_id) = 1 AS linked
FROM held h LEFT JOIN company_groups g ON g.enterprise_number = h.enterprise_number
WHERE person <> '' GROUP BY person HAVING count(DISTINCT h.enterprise_number) > 1"""


def group_accounts(spark: SparkSession, root: str) -> DataFrame:
    """The yearly accounts of each corporate group, added up over its companies."""
    kpis = fin.one_per_year(gold(spark, root).select(*fin.FILING_KEYS, *groups.GROUP_AMOUNTS))
    return groups.group_accounts(kpis, groups.corporate_groups(ex.entity_links(Tables(spark, root).landed_pages)))


GROUP_ACCOUNTS_SQL = f"""WITH {sql.GOLD_WITH}, company_groups AS ({CORPORATE_GROUPS_SQL}),
one AS (SELECT * FROM gold QUALIFY row_number() OVER (PARTITION BY enterprise_number, year ORDER BY reference DESC) = 1)
SELECT coalesce(group_id, enterprise_number) AS group_id, year, coalesce(max(group_size), 1) AS group_size, count(*) AS filers,
       count(ca) AS ca_filers, {', '.join(f'sum({c}) AS {c}' for c in groups.GROUP_AMOUNTS)}
FROM one LEFT JOIN company_groups USING (enterprise_number) GROUP BY 1, 2"""


def early_warnings(spark: SparkSession, root: str) -> DataFrame:
    """Early signs of trouble in the filings of active hotel companies."""
    t = Tables(spark, root)
    cohort = hotel_cohort_members(spark, root).select("enterprise_number")
    values = fin.filing_values(t.filing_lines).join(cohort, "enterprise_number", "left_semi")
    return distress.early_warnings(values, deposit_rows(t.landed_pages))


# Runs of years are followed back one by one here.
EARLY_WARNINGS_SQL = f"""WITH RECURSIVE {COHORT_WITH},
{sql.GOLD_WITH},
{sql.DEPOSITS_CTE},
flags AS (SELECT regexp_extract(file_path, '{sql.FILING_PATH_SQL}', 1) AS enterprise_number,
                 CAST(regexp_extract(file_path, '{sql.FILING_PATH_SQL}', 2) AS INTEGER) AS year,
                 regexp_extract(file_path, '{sql.FILING_PATH_SQL}', 3) AS reference, upper(raw) = 'TRUE' AS in_liquidation
          FROM last_lines WHERE k = '{distress.LIQUIDATION}'),
one AS (SELECT m.*, coalesce(a_10_15, a_10) AS equity, f.in_liquidation
        FROM measures m JOIN amounts USING (enterprise_number, year, reference)
        LEFT JOIN flags f USING (enterprise_number, year, reference)
        WHERE enterprise_number IN (SELECT enterprise_number FROM cohort)
        QUALIFY row_number() OVER (PARTITION BY enterprise_number, year ORDER BY reference DESC) = 1),
signs AS (SELECT a.*, a.resultat_net < 0 AS loss, coalesce(a.ca <> 0 AND b.ca <> 0 AND round((a.ca / b.ca - 1) * 100, 1) < 0, false) AS falling
          FROM one a LEFT JOIN one b ON b.enterprise_number = a.enterprise_number AND b.year = a.year - 1),
latest AS (SELECT * FROM signs QUALIFY row_number() OVER (PARTITION BY enterprise_number ORDER BY year DESC) = 1),
losses AS (SELECT enterprise_number, year FROM latest WHERE loss UNION ALL
           SELECT s.enterprise_number, s.year FROM losses l JOIN signs s ON s.enterprise_number = l.enterprise_number AND s.year = l.year - 1 AND s.loss),
falls AS (SELECT enterprise_number, year FROM latest WHERE falling UNION ALL
          SELECT s.enterprise_number, s.year FROM falls l JOIN signs s ON s.enterprise_number = l.enterprise_number AND s.year = l.year - 1 AND s.falling)
SELECT l.enterprise_number, l.year, l.reference,
       (SELECT count(*) FROM losses x WHERE x.enterprise_number = l.enterprise_number) AS loss_years,
       (SELECT count(*) FROM falls x WHERE x.enterprise_number = l.enterprise_number) AS falling_years,
       CASE WHEN capital_souscrit <> 0 AND equity IS NOT NULL THEN equity < capital_souscrit / 2 END AS equity_low,
       (SELECT min(date_diff('day', TRY_CAST(period_end_date AS DATE), TRY_CAST(deposit_date AS DATE))) FROM catalog c
        WHERE c.enterprise_number = l.enterprise_number AND coalesce(c.reference, c.id) = l.reference) AS deposit_days,
       in_liquidation
FROM latest l"""


def match_companies(spark: SparkSession, root: str, wanted: DataFrame, store: str | None = None) -> DataFrame:
    """Enterprise numbers for an outside list of names and postcodes. The name
    index is kept in the folder ``store`` for later searches."""
    t = Tables(spark, root)
    store = store or work_dir(spark, "name-index")
    names.write_name_index(t.denomination, first_enterprises(t.enterprise), t.address, store)
    return names.match_companies(names.read_name_index(spark, store), wanted)


def company_timeline(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Everything dated that is known about each company, in one chronology.
    Events without a valid date go to the table ``review/undated_events`` of
    the folder ``lake``."""
    t = Tables(spark, root)
    pages = t.landed_pages
    events = staged(timeline.events(first_enterprises(t.enterprise), {
        "site": t.establishment, "officer": ex.officers_from_table(pages), "link": ex.entity_links(pages), "deposit": deposit_rows(pages),
        "publication": ex.legal_publications(pages), "deed": ex.completed_statutes(pages)}), "events")
    write_layer(timeline.undated(events), lake or work_dir(spark, "timeline"), "review", "undated_events")
    return timeline.chronology(events)


COMPANY_TIMELINE_SQL = f"""WITH {sql.ENT_CTE},
{sql.DEPOSITS_CTE},
{DEEDS_CTE},
officers AS ({OFFICERS_FROM_TABLE_SQL}), entity_links AS ({ENTITY_LINKS_SQL}), publications AS ({LEGAL_PUBLICATIONS_SQL}),
events(company, day, kind, subject, label) AS (
  SELECT EnterpriseNumber, StartDate, 'start', NULL, NULL FROM ent UNION ALL
  SELECT EnterpriseNumber, StartDate, 'site', {sql.ck('EstablishmentNumber')}, NULL FROM establishment UNION ALL
  SELECT enterprise_number, depuis, 'officer', nom, fonction FROM officers UNION ALL
  SELECT enterprise_number, since, 'link', linked_entity, link_type FROM entity_links UNION ALL
  SELECT enterprise_number, deposit_date, 'deposit', id, model_code FROM catalog UNION ALL
  SELECT enterprise_number, date, 'publication', numac, type FROM publications UNION ALL
  SELECT enterprise_number, deed_date, 'deed', document_id, title FROM completed),
dated AS (
  SELECT DISTINCT {sql.ck('company')} AS enterprise_number, kind, subject, label, CAST(coalesce(
           CASE WHEN regexp_full_match(d, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}') THEN try_strptime(d, '%d-%m-%Y') END,
           CASE WHEN regexp_full_match(d, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime(d, '%Y-%m-%d') END,
           CASE WHEN regexp_full_match(d, '[0-9]{{8}}') THEN try_strptime(d, '%Y%m%d') END) AS DATE) AS event_date
  FROM (SELECT *, {sql.strip('day')} AS d FROM events))
SELECT enterprise_number, CAST(row_number() OVER (PARTITION BY enterprise_number ORDER BY event_date, kind, subject NULLS FIRST, label NULLS FIRST)
                               AS INTEGER) AS event_no, event_date, kind, subject, label
FROM dated WHERE event_date IS NOT NULL AND enterprise_number <> ''"""
