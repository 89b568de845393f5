"""Statistics and ranking plans over profiles and activities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regfin.operators import codes, profiles, stats
from regfin.plans import sql
from regfin.plans.profiles import (ALL_ACTIVITIES_CTE, DIRECTORY_CTE, ESTABLISHMENT_PROFILE_CTE, directory,
                                   full_profile)
from regfin.sources.tables import Tables


def all_activity_rows(t: Tables) -> DataFrame:
    return profiles.all_activities(t.activity, t.denomination, codes.french_labels(t.codes))


def activity_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per NACE code and label: distinct entities and occurrences."""
    return stats.activity_stats(all_activity_rows(Tables(spark, root)))


ACTIVITY_STATS_CTE = f"""{ALL_ACTIVITIES_CTE},
act_stats AS (SELECT NaceCode, DescriptionNace, count(DISTINCT EntityNumber) AS NbEntreprises,
                     count(*) AS NbOccurrences FROM all_acts GROUP BY NaceCode, DescriptionNace)"""

ACTIVITY_STATS_SQL = f"WITH {ACTIVITY_STATS_CTE}\nSELECT * FROM act_stats"


def site_profiles(t: Tables) -> DataFrame:
    return profiles.establishment_profile(t.establishment, t.enterprise, t.denomination, t.address,
                                          codes.french_labels(t.codes))


def establishment_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per enterprise: number of sites and their sorted list."""
    return stats.establishment_stats(site_profiles(Tables(spark, root)))


ESTABLISHMENT_STATS_SQL = f"""WITH {ESTABLISHMENT_PROFILE_CTE}
SELECT EnterpriseNumber, NomEntrepriseParent, count(*) AS NbEtablissements,
       list({{'EstablishmentNumber': EstablishmentNumber, 'EstabCodePostal': EstabCodePostal,
              'EstabCommune': EstabCommune, 'EstabRue': EstabRue}}
            ORDER BY EstablishmentNumber NULLS FIRST, EstabCodePostal NULLS FIRST, EstabCommune NULLS FIRST,
                     EstabRue NULLS FIRST) AS ListeEtablissements
FROM est_profile GROUP BY EnterpriseNumber, NomEntrepriseParent"""


def top_site_owners(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The enterprises with most establishments."""
    return stats.top_site_owners(site_profiles(Tables(spark, root)), n)


TOP_SITE_OWNERS_SQL = f"""WITH {ESTABLISHMENT_PROFILE_CTE},
c AS (SELECT EnterpriseNumber, NomEntrepriseParent, count(*) AS NbEtablissements FROM est_profile GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY NbEtablissements DESC, EnterpriseNumber NULLS FIRST) AS INTEGER) AS rank, *
FROM c ORDER BY rank LIMIT 10"""


def geo_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per postcode and town: distinct enterprises and main activity codes."""
    return stats.geo_stats(full_profile(Tables(spark, root)))


GEO_STATS_SQL = f"""WITH {sql.PROFILE_WITH}
SELECT CodePostal, Commune, count(DISTINCT EnterpriseNumber) AS NbEntreprises,
       count(DISTINCT NaceCode) AS NbSecteurs
FROM profile WHERE CodePostal IS NOT NULL GROUP BY CodePostal, Commune"""


def top_towns(spark: SparkSession, root: str, n: int = 15) -> DataFrame:
    """The towns with most enterprises, and their number of sectors."""
    return stats.top_towns(stats.geo_stats(full_profile(Tables(spark, root))), n)


TOP_TOWNS_SQL = f"""WITH geo AS ({GEO_STATS_SQL})
SELECT CAST(row_number() OVER (ORDER BY NbEntreprises DESC, CodePostal, Commune NULLS LAST) AS INTEGER) AS rank, *
FROM geo ORDER BY rank LIMIT 15"""


def legal_form_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Top 10 legal forms by enterprises."""
    return stats.legal_form_distribution(full_profile(Tables(spark, root)))


LEGAL_FORM_DISTRIBUTION_SQL = f"""WITH {sql.PROFILE_WITH},
c AS (SELECT FormeJuridique, count(*) AS NbEntreprises FROM profile WHERE FormeJuridique IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY NbEntreprises DESC, FormeJuridique) AS INTEGER) AS rank,
       FormeJuridique, NbEntreprises
FROM c ORDER BY NbEntreprises DESC, FormeJuridique LIMIT 10"""


def active_by_municipality(spark: SparkSession, root: str) -> DataFrame:
    """Top 10 towns by active enterprises among Brussels postcodes."""
    return stats.active_by_municipality(directory(Tables(spark, root)))


ACTIVE_BY_MUNICIPALITY_SQL = f"""WITH {DIRECTORY_CTE},
c AS (SELECT Commune, count(*) AS NbEntreprises FROM directory
      WHERE Status = 'AC' AND regexp_matches(CodePostal, '^[0-9]{{4}}$')
        AND CAST(CodePostal AS INTEGER) BETWEEN 1000 AND 1210 GROUP BY Commune)
SELECT CAST(row_number() OVER (ORDER BY NbEntreprises DESC, Commune ASC NULLS LAST) AS INTEGER) AS rank,
       Commune, NbEntreprises
FROM c ORDER BY NbEntreprises DESC, Commune ASC NULLS LAST LIMIT 10"""


def top_sectors(spark: SparkSession, root: str, n: int = 15) -> DataFrame:
    """Top sectors by enterprises with a 50-character label."""
    return stats.top_sectors(stats.activity_stats(all_activity_rows(Tables(spark, root))), n)


TOP_SECTORS_SQL = f"""WITH {ACTIVITY_STATS_CTE}
SELECT CAST(row_number() OVER (ORDER BY NbEntreprises DESC, NaceCode) AS INTEGER) AS rank, NaceCode,
       substr(coalesce(DescriptionNace, NaceCode), 1, 50) AS label, NbEntreprises
FROM act_stats ORDER BY NbEntreprises DESC, NaceCode LIMIT 15"""
