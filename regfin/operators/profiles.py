"""Profiles and fact sheets: joins of the register tables on the entity key.

Every child table is first reduced to one row per key by an aggregate that is
hash-partitioned on that key, so the left joins that follow line up on the
same partitioning and need no further exchange. Only dictionary sides are
broadcast; parent tables grow with the data and are left to adaptive
execution, whose skew handling splits the partition of a parent that owns a
large share of the sites.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regfin.functions.dates import dmy_date, iso_text
from regfin.functions.text import blank_to_null, clean_key, dotted_number, first_present, vat_number
from regfin.operators.clean import drop_blank_keys, first_enterprises
from regfin.operators.common import best_per_key, desc_int_nulls_last, rank_within
from regfin.operators.codes import (decode_bracketed, decode_exact, decode_padded,
                                    nace_label_by_version, nace_newest_labels)
from regfin.operators.select import (dedup_activities, main_activity, names_by_language, preferred_names,
                                     registered_address)

CONTACT_TYPES = ("TEL", "EMAIL", "WEB", "FAX")

PROFILE_CODES = {
    "Status": ("Status", "StatutLibelle"),
    "JuridicalSituation": ("JuridicalSituation", "SituationJuridique"),
    "JuridicalForm": ("JuridicalForm", "FormeJuridique"),
    "TypeOfEnterprise": ("TypeOfEnterprise", "TypeEntreprise"),
}

PROFILE_COLUMNS = ("EnterpriseNumber", "NomPrincipal", "NomCommercial", "Status", "StatutLibelle",
                   "JuridicalSituation", "SituationJuridique", "JuridicalForm", "FormeJuridique",
                   "TypeOfEnterprise", "TypeEntreprise", "StartDate", "CodePostal", "Commune", "Rue",
                   "Numero", "Boite", "Pays", "NaceCode", "NaceVersion", "DescriptionNace",
                   "TEL", "EMAIL", "WEB", "FAX")


def _by_enterprise(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("EntityNumber", "EnterpriseNumber")


def contact_pivot(contact: DataFrame, types=CONTACT_TYPES) -> DataFrame:
    """Per entity with an ``ENT`` contact: the first value by ``_seq`` of each type."""
    c = (contact.filter(F.col("EntityContact") == "ENT")
         .select(clean_key("EntityNumber").alias("EntityNumber"), "ContactType", "_seq", "Value"))
    aggs = [F.min(F.when(F.col("ContactType") == t, F.struct("_seq", "Value"))).alias(f"__{t}") for t in types]
    return c.groupBy("EntityNumber").agg(*aggs).select(
        "EntityNumber", *[F.col(f"__{t}.Value").alias(t) for t in types])


def enterprise_profile(enterprise: DataFrame, denomination: DataFrame, address: DataFrame,
                       activity: DataFrame, contact: DataFrame, labels: DataFrame) -> DataFrame:
    """One flat profile per enterprise (first row by ``_seq`` of each clean key)."""
    ent = first_enterprises(enterprise).select("EnterpriseNumber", "Status", "JuridicalSituation",
                                               "TypeOfEnterprise", "JuridicalForm", "StartDate")
    main = (_by_enterprise(main_activity(activity)).drop("ActivityGroup")
            .join(nace_newest_labels(labels), "NaceCode", "left"))
    prof = (ent.join(_by_enterprise(preferred_names(denomination)), "EnterpriseNumber", "left")
            .join(_by_enterprise(registered_address(address)), "EnterpriseNumber", "left")
            .join(main, "EnterpriseNumber", "left")
            .join(_by_enterprise(contact_pivot(contact)), "EnterpriseNumber", "left"))
    return decode_exact(prof, labels, PROFILE_CODES).select(*PROFILE_COLUMNS)


def parent_info(enterprise: DataFrame, denomination: DataFrame, labels: DataFrame) -> DataFrame:
    """(EnterpriseNumber, NomEntrepriseParent, FormeJuridiqueParent) per enterprise."""
    ent = first_enterprises(enterprise).select("EnterpriseNumber", "JuridicalForm")
    names = _by_enterprise(preferred_names(denomination, {"001": "NomEntrepriseParent"}))
    joined = ent.join(names, "EnterpriseNumber", "left")
    return decode_exact(joined, labels, {"JuridicalForm": ("JuridicalForm", "FormeJuridiqueParent")}).select(
        "EnterpriseNumber", "NomEntrepriseParent", "FormeJuridiqueParent")


def establishment_profile(establishment: DataFrame, enterprise: DataFrame, denomination: DataFrame,
                          address: DataFrame, labels: DataFrame) -> DataFrame:
    """Each site with its own type 003 name and ``REGO`` address, and its
    parent's name and legal form (NULL for orphans)."""
    est = establishment.select(clean_key("EstablishmentNumber").alias("EstablishmentNumber"),
                               clean_key("EnterpriseNumber").alias("EnterpriseNumber"), "StartDate")
    names = preferred_names(denomination, {"003": "NomEtablissement"}).withColumnRenamed(
        "EntityNumber", "EstablishmentNumber")
    addr = registered_address(address, prefix="Estab").withColumnRenamed("EntityNumber", "EstablishmentNumber")
    own = (est.join(names, "EstablishmentNumber", "left")
           .join(addr.drop("EstabBoite"), "EstablishmentNumber", "left"))
    full = own.join(parent_info(enterprise, denomination, labels), "EnterpriseNumber", "left")
    return full.select("EstablishmentNumber", "EnterpriseNumber", "NomEntrepriseParent", "FormeJuridiqueParent",
                       "StartDate", "NomEtablissement", "EstabCodePostal", "EstabCommune", "EstabRue",
                       "EstabNumero", "EstabPays")


def all_activities(activity: DataFrame, denomination: DataFrame, labels: DataFrame) -> DataFrame:
    """Every activity row, key cleaned, with the newest-version NACE label and
    the entity's preferred legal name (no deduplication)."""
    a = activity.select("_seq", clean_key("EntityNumber").alias("EntityNumber"), "ActivityGroup",
                        "NaceVersion", "NaceCode", "Classification")
    names = preferred_names(denomination, {"001": "NomPrincipal"})
    out = (a.join(names, "EntityNumber", "left")
           .join(nace_newest_labels(labels), "NaceCode", "left"))
    return out.select("_seq", "EntityNumber", "NomPrincipal", "ActivityGroup", "NaceVersion", "NaceCode",
                      "DescriptionNace", "Classification")


def branch_profile(branch: DataFrame, enterprise: DataFrame, denomination: DataFrame,
                   labels: DataFrame) -> DataFrame:
    """Each branch row with its parent's name and legal form; ``Id`` kept as stored."""
    b = branch.select(F.col("Id").alias("BranchId"), clean_key("EnterpriseNumber").alias("EnterpriseNumber"),
                      "StartDate")
    out = b.join(parent_info(enterprise, denomination, labels), "EnterpriseNumber", "left")
    return out.select("BranchId", "EnterpriseNumber", "NomEntrepriseParent", "FormeJuridiqueParent", "StartDate")


def company_directory(profile: DataFrame, establishment: DataFrame, activity: DataFrame) -> DataFrame:
    """Profiles plus site and activity counts; NULL, not 0, without children."""
    sites = (establishment.groupBy(clean_key("EnterpriseNumber").alias("EnterpriseNumber"))
             .agg(F.count(F.lit(1)).alias("NbEtablissements")))
    acts = (activity.groupBy(clean_key("EntityNumber").alias("EnterpriseNumber"))
            .agg(F.count(F.lit(1)).alias("NbActivites"), F.countDistinct("NaceCode").alias("NbActivitesUniques")))
    return profile.join(sites, "EnterpriseNumber", "left").join(acts, "EnterpriseNumber", "left")


# ---------------------------------------------------------------- fact sheets

def address_lines(address: DataFrame) -> DataFrame:
    """``street number[ bte box], zip town`` from the ``REGO`` address, else the
    first address; absent parts are left out, ``N/A`` when nothing remains."""
    a = address.select(clean_key("EntityNumber").alias("EntityNumber"), "TypeOfAddress", "_seq",
                       blank_to_null("Zipcode").alias("zip"),
                       first_present("MunicipalityFR", "MunicipalityNL").alias("town"),
                       first_present("StreetFR", "StreetNL").alias("street"),
                       blank_to_null("HouseNumber").alias("number"), blank_to_null("Box").alias("box"))
    picked = best_per_key(a, ["EntityNumber"], [F.when(F.col("TypeOfAddress") == "REGO", 0).otherwise(1),
                                                F.col("_seq")], ["zip", "town", "street", "number", "box"])
    first = F.concat_ws(" ", "street", "number", F.when(F.col("box").isNotNull(), F.concat(F.lit("bte "), "box")))
    second = F.concat_ws(" ", "zip", "town")
    line = F.concat_ws(", ", F.nullif(first, F.lit("")), F.nullif(second, F.lit("")))
    return picked.select("EntityNumber", F.coalesce(F.nullif(line, F.lit("")), F.lit("N/A")).alias("address_line"))


def general_info(enterprise: DataFrame, denomination: DataFrame, address: DataFrame, activity: DataFrame,
                 labels: DataFrame) -> DataFrame:
    """Fact-sheet header per enterprise."""
    ent = first_enterprises(enterprise).select("EnterpriseNumber", "StartDate", "Status")
    main = decode_bracketed(_by_enterprise(main_activity(activity)), labels,
                            {"ActivityGroup": ("ActivityGroup", "group_label")})
    main = main.select("EnterpriseNumber", F.concat(F.col("NaceCode"), F.lit(" — "), F.col("group_label"))
                       .alias("main_activity"))
    out = (ent.join(_by_enterprise(names_by_language(denomination)), "EnterpriseNumber", "left")
           .join(_by_enterprise(address_lines(address)), "EnterpriseNumber", "left")
           .join(main, "EnterpriseNumber", "left"))
    return out.select(
        "EnterpriseNumber",
        F.coalesce("name_fr", F.lit("N/A")).alias("name_fr"),
        F.coalesce("name_nl", F.lit("N/A")).alias("name_nl"),
        dotted_number("EnterpriseNumber").alias("number_dotted"),
        vat_number("EnterpriseNumber").alias("vat"),
        F.coalesce("address_line", F.lit("N/A")).alias("address_line"),
        "main_activity",
        F.col("StartDate").alias("start_date"),
        F.col("Status").alias("status"))


LEGAL_CODES = {
    "JuridicalForm": ("JuridicalForm", "form"),
    "JuridicalSituation": ("JuridicalSituation", "situation"),
    "TypeOfEnterprise": ("TypeOfEnterprise", "type"),
    "Status": ("Status", "status"),
}


def legal_info(enterprise: DataFrame, labels: DataFrame) -> DataFrame:
    """Legal facts per enterprise row (non-empty clean key), labels with a
    ``[code]`` fallback."""
    e = drop_blank_keys(enterprise.withColumn("EnterpriseNumber", clean_key("EnterpriseNumber")),
                        "EnterpriseNumber")
    e = e.select("_seq", "EnterpriseNumber", "JuridicalForm", "JuridicalSituation", "TypeOfEnterprise",
                 F.col("Status").alias("status_code"), "StartDate")
    mapping = dict(LEGAL_CODES)
    mapping["status_code"] = mapping.pop("Status")
    out = decode_bracketed(e, labels, mapping)
    return out.select("_seq", "EnterpriseNumber", vat_number("EnterpriseNumber").alias("vat"), "form",
                      "situation", "type", "status", F.col("StartDate").alias("start_date"))


def activity_listing(activity: DataFrame, labels: DataFrame) -> DataFrame:
    """Every activity row with its labels and its rank within the entity:
    version descending (non-integers last), classification, then ``_seq``.
    The rank is computed with :func:`rank_within`, so an entity with a huge
    number of rows is numbered across many tasks."""
    a = activity.select("_seq", clean_key("EntityNumber").alias("EntityNumber"), "NaceCode", "NaceVersion",
                        "Classification", "ActivityGroup", F.expr("try_cast(NaceVersion as int)").alias("__v"))
    order = [*desc_int_nulls_last(F.col("__v")), F.col("Classification").asc_nulls_last(), F.col("_seq")]
    ranked = rank_within(a, "EntityNumber", order)
    ranked = nace_label_by_version(ranked, labels, out="nace_label")
    ranked = decode_exact(ranked, labels, {"Classification": ("Classification", "classification_label"),
                                           "ActivityGroup": ("ActivityGroup", "group_label")})
    return ranked.select("_seq", "EntityNumber", "rank", "NaceCode", "nace_label", "classification_label",
                         "group_label")


def establishment_listing(establishment: DataFrame, address: DataFrame, n: int = 20) -> DataFrame:
    """Each enterprise's first ``n`` sites, newest ``DD-MM-YYYY`` start date
    first (other text last), with
    their address line and the total number of sites.

    The ``row_number() <= n`` filter lets Spark keep only ``n`` rows per
    parent in each task before the shuffle, so a chain with a large share of
    all sites costs no more than any other parent.
    """
    est = establishment.select(clean_key("EnterpriseNumber").alias("EnterpriseNumber"),
                               clean_key("EstablishmentNumber").alias("EstablishmentNumber"), "StartDate")
    d = dmy_date(F.col("StartDate"))
    w = Window.partitionBy("EnterpriseNumber").orderBy(d.desc_nulls_last(), F.col("EstablishmentNumber"))
    top = est.withColumn("position", F.row_number().over(w)).filter(F.col("position") <= n)
    totals = est.groupBy("EnterpriseNumber").agg(F.count(F.lit(1)).alias("total"))
    lines = address_lines(address).withColumnRenamed("EntityNumber", "EstablishmentNumber")
    out = top.join(lines, "EstablishmentNumber", "left").join(totals, "EnterpriseNumber", "left")
    return out.select("EnterpriseNumber", F.col("position").cast("int").alias("position"), "EstablishmentNumber",
                      "StartDate", F.coalesce("address_line", F.lit("N/A")).alias("address_line"), "total")


def contact_sheet(contact: DataFrame, address: DataFrame, types=CONTACT_TYPES, none: str = "—") -> DataFrame:
    """All values per entity and type in file order joined with ``, ``."""
    c = contact.select(clean_key("EntityNumber").alias("EntityNumber"), "ContactType", "_seq", "Value")
    aggs = [F.array_sort(F.collect_list(F.when(F.col("ContactType") == t, F.struct("_seq", "Value")))).alias(t)
            for t in types]
    g = c.groupBy("EntityNumber").agg(*aggs)
    cols = [F.coalesce(F.nullif(F.array_join(F.transform(F.col(t), lambda s: s["Value"]), ", "), F.lit("")),
                       F.lit(none)).alias(t) for t in types]
    out = g.select("EntityNumber", *cols).join(address_lines(address), "EntityNumber", "left")
    return out.select("EntityNumber", *types, F.coalesce("address_line", F.lit("N/A")).alias("address_line"))


def company_summary(enterprise: DataFrame, denomination: DataFrame, address: DataFrame,
                    activity: DataFrame) -> DataFrame:
    """Card summary per enterprise: display name, joined address, active flag,
    main activity codes and the first three others in first-seen order."""
    ent = first_enterprises(enterprise).select("EnterpriseNumber", "Status")
    names = _by_enterprise(preferred_names(denomination, {"001": "NomPrincipal"}))
    addr = _by_enterprise(registered_address(address)).select(
        "EnterpriseNumber", F.nullif(F.concat_ws(" ", "Rue", "Numero", "CodePostal", "Commune"), F.lit(""))
        .alias("address"))
    acts = (dedup_activities(activity).groupBy(F.col("EntityNumber").alias("EnterpriseNumber"))
            .agg(F.array_sort(F.collect_list(F.struct("first_seq", "NaceCode", "Classification"))).alias("acts")))
    acts = acts.select(
        "EnterpriseNumber",
        F.transform(F.filter("acts", lambda a: a["Classification"] == "MAIN"), lambda a: a["NaceCode"])
        .alias("main_codes"),
        F.slice(F.transform(F.filter("acts", lambda a: ~(a["Classification"] == "MAIN")), lambda a: a["NaceCode"]),
                1, 3).alias("other_codes"))
    out = ent.join(names, "EnterpriseNumber", "left").join(addr, "EnterpriseNumber", "left").join(
        acts, "EnterpriseNumber", "left")
    empty = F.array().cast("array<string>")
    return out.select("EnterpriseNumber", F.coalesce("NomPrincipal", "EnterpriseNumber").alias("display_name"),
                      "address", F.coalesce(F.col("Status").startswith("AC"), F.lit(False)).alias("active"),
                      F.coalesce("main_codes", empty).alias("main_codes"),
                      F.coalesce("other_codes", empty).alias("other_codes"))


# ----------------------------------------------------------------- documents

CHILD_TABLES = ("denominations", "addresses", "activities", "contacts")


def nest_children(enterprise: DataFrame, children: Mapping[str, DataFrame], key: str = "EntityNumber") -> DataFrame:
    """Attach child tables to each enterprise as arrays of structs in ``_seq``
    order. The first enterprise row by ``_seq`` wins; children of unknown
    entities vanish; no children gives an empty array. Rebuilding is idempotent.
    """
    ent = first_enterprises(enterprise)
    out = ent
    for field, child in children.items():
        cols = [c for c in child.columns if c != key and c != "_seq"]
        per = (child.withColumn(key, clean_key(key)).groupBy(F.col(key).alias("EnterpriseNumber"))
               .agg(F.array_sort(F.collect_list(F.struct("_seq", *cols))).alias(field)))
        out = out.join(per, "EnterpriseNumber", "left")
    for field, child in children.items():
        cols = [c for c in child.columns if c != key and c != "_seq"]
        element = "struct<" + ",".join(["_seq:bigint"] + [f"{c}:string" for c in cols]) + ">"
        out = out.withColumn(field, F.coalesce(F.col(field), F.array().cast(f"array<{element}>")))
    return out


def enterprise_documents(nested: DataFrame, labels: DataFrame) -> DataFrame:
    """Clean documents: ISO start date, status and form labels (exact code,
    then padded, else empty), the first ``REGO`` address, deduplicated and
    labelled activities, names ordered by type 001 then French."""
    docs = decode_padded(nested, labels, {"Status": ("Status", "StatusLabel"),
                                          "JuridicalForm": ("JuridicalForm", "JuridicalFormLabel")})
    # Stable order of names: legal name type first, then French, then file order.
    names = F.array_sort(F.transform(
        "denominations", lambda d: F.struct(F.when(d["TypeOfDenomination"] == "001", 0).otherwise(1).alias("t"),
                                            F.when(d["Language"] == "1", 0).otherwise(1).alias("l"),
                                            d["_seq"].alias("_seq"), d["Language"].alias("Language"),
                                            d["TypeOfDenomination"].alias("TypeOfDenomination"),
                                            d["Denomination"].alias("Denomination"))))
    rego = F.filter("addresses", lambda a: a["TypeOfAddress"] == "REGO")
    return docs.select(
        "EnterpriseNumber", "Status", F.coalesce("StatusLabel", F.lit("")).alias("StatusLabel"),
        "JuridicalSituation", "TypeOfEnterprise", "JuridicalForm",
        F.coalesce("JuridicalFormLabel", F.lit("")).alias("JuridicalFormLabel"),
        iso_text("StartDate").alias("StartDate"),
        F.get(names, 0)["Denomination"].alias("PrimaryName"),
        F.get(rego, 0).alias("address"),
        F.transform(names, lambda d: F.struct(d["Language"].alias("Language"),
                                              d["TypeOfDenomination"].alias("TypeOfDenomination"),
                                              d["Denomination"].alias("Denomination"))).alias("denominations"),
        "activities", "contacts")


def labelled_activities(activity: DataFrame, labels: DataFrame) -> DataFrame:
    """Deduplicated activities with their version's French label (``NaceLabel``),
    as rows keyed by entity, ready to be nested."""
    dedup = dedup_activities(activity)
    lab = nace_label_by_version(dedup, labels, out="NaceLabel")
    return lab.select(F.col("EntityNumber"), F.col("first_seq").alias("_seq"), "ActivityGroup", "NaceVersion",
                      "NaceCode", "Classification", F.coalesce("NaceLabel", F.lit("")).alias("NaceLabel"))


def enterprise_card(enterprises: DataFrame, state: DataFrame, filings: DataFrame) -> DataFrame:
    """Per enterprise: collection status (``not_scraped`` by default), stored
    filing count (0 by default) and the number of distinct filed years."""
    years = filings.groupBy(F.col("enterprise_number").alias("EnterpriseNumber")).agg(
        F.countDistinct("year").alias("financial_years"))
    st = state.select(F.col("enterprise_number").alias("EnterpriseNumber"), "status", "filings_count")
    out = enterprises.select("EnterpriseNumber").join(st, "EnterpriseNumber", "left").join(
        years, "EnterpriseNumber", "left")
    return out.select("EnterpriseNumber", F.coalesce("status", F.lit("not_scraped")).alias("scrape_status"),
                      F.coalesce("filings_count", F.lit(0)).cast("int").alias("filings_count"), "financial_years")


def entity_dossier(ids: DataFrame, enterprise: DataFrame, establishment: DataFrame, denomination: DataFrame,
                   address: DataFrame, activity: DataFrame, contact: DataFrame, labels: DataFrame) -> DataFrame:
    """Fact sheet per requested enterprise (``ids`` has ``EnterpriseNumber``,
    any spelling): decoded header, raw child rows of the enterprise and its
    sites, activities grouped by version descending, contact lists, site count."""
    wanted = ids.select(clean_key("EnterpriseNumber").alias("EnterpriseNumber")).distinct()
    ent = first_enterprises(enterprise).join(wanted, "EnterpriseNumber", "left_semi")
    header = decode_bracketed(ent, labels, {"Status": ("Status", "StatusLabel"),
                                            "JuridicalForm": ("JuridicalForm", "JuridicalFormLabel"),
                                            "JuridicalSituation": ("JuridicalSituation", "JuridicalSituationLabel"),
                                            "TypeOfEnterprise": ("TypeOfEnterprise", "TypeOfEnterpriseLabel")})
    sites = (establishment.select(clean_key("EnterpriseNumber").alias("EnterpriseNumber"),
                                  clean_key("EstablishmentNumber").alias("EstablishmentNumber"), "StartDate", "_seq")
             .join(wanted, "EnterpriseNumber", "left_semi"))
    # Entities of the dossier: the enterprise and its sites.
    members = (wanted.select("EnterpriseNumber", F.col("EnterpriseNumber").alias("EntityNumber"))
               .unionByName(sites.select("EnterpriseNumber", F.col("EstablishmentNumber").alias("EntityNumber"))))

    def rows_of(child: DataFrame, field: str) -> DataFrame:
        cols = [c for c in child.columns if c not in ("EntityNumber", "_seq")]
        c = child.withColumn("EntityNumber", clean_key("EntityNumber")).join(members, "EntityNumber", "inner")
        return c.groupBy("EnterpriseNumber").agg(
            F.array_sort(F.collect_list(F.struct("_seq", "EntityNumber", *cols))).alias(field))

    acts = decode_bracketed(activity, labels, {"Classification": ("Classification", "ClassificationLabel"),
                                               "ActivityGroup": ("ActivityGroup", "ActivityGroupLabel")})
    acts = nace_label_by_version(acts, labels, out="NaceLabel")
    acts = (acts.withColumn("EntityNumber", clean_key("EntityNumber")).join(members, "EntityNumber", "inner")
            .groupBy("EnterpriseNumber", "NaceVersion")
            .agg(F.array_sort(F.collect_list(F.struct("_seq", "EntityNumber", "NaceCode", "NaceLabel",
                                                      "Classification", "ClassificationLabel",
                                                      "ActivityGroup", "ActivityGroupLabel"))).alias("rows"))
            .groupBy("EnterpriseNumber")
            .agg(F.array_sort(F.collect_list(F.struct(
                F.coalesce(-F.expr("try_cast(NaceVersion as int)"), F.lit(0)).alias("order"),
                "NaceVersion", "rows"))).alias("activities_by_version")))
    ent_contacts = contact.withColumn("EntityNumber", clean_key("EntityNumber")).join(
        wanted.withColumnRenamed("EnterpriseNumber", "EntityNumber"), "EntityNumber", "left_semi")
    lists = ent_contacts.groupBy(F.col("EntityNumber").alias("EnterpriseNumber")).agg(*[
        F.transform(F.array_sort(F.collect_list(F.when(F.col("ContactType") == t, F.struct("_seq", "Value")))),
                    lambda s: s["Value"]).alias(f"{t.lower()}_list") for t in CONTACT_TYPES])
    site_rows = sites.groupBy("EnterpriseNumber").agg(
        F.array_sort(F.collect_list(F.struct("_seq", "EstablishmentNumber", "StartDate"))).alias("establishments"),
        F.count(F.lit(1)).alias("n_establishments"))
    out = (header.join(rows_of(denomination, "denominations"), "EnterpriseNumber", "left")
           .join(rows_of(address, "addresses"), "EnterpriseNumber", "left")
           .join(acts, "EnterpriseNumber", "left")
           .join(lists, "EnterpriseNumber", "left")
           .join(site_rows, "EnterpriseNumber", "left"))
    return out.withColumn("n_establishments", F.coalesce("n_establishments", F.lit(0)))
