"""Denormalize the source database into the extracts that the target system imports.

Where a job takes ``rules``, they override those in the ``migration_rule`` table.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.functions.casts import columns_to_text
from rowferry.functions.matching import (
    first_true_index,
    normalize_for_match,
    is_unset,
    matches,
    recode,
)
from rowferry.functions.text import (
    first_nonblank,
    full_name,
    join_labels,
    null_to_empty,
)
from rowferry.operators.joins import Lookup, lookup_join, star_join
from rowferry.operators.numbering import number_rows
from rowferry.sinks.csv_files import write_csv
from rowferry.sources.crm import CrmSource
from rowferry.sources.extract import Extract
from rowferry.sources.rules import Rules
from rowferry.storage import checkpoint, resolve_output_folder

# Lookups referenced by a client's ``<name>_id`` columns. All are stored in the crm_type table.
TYPE_LOOKUPS = (
    "brand sub_brand client_status remote_model stb_model tv_service pms tv_server tent_card "
    "wifi_system"
).split()

# Property export columns, grouped by the page they appear on in the target system's form.
PROPERTY_PAGES = {
    "main": """client_id client_name client_class client_status property_type phone phone2 fax
        address1 address2 city state_code zip country website contract_holder account_manager
        brand sub_brand""",
    "tv": """tv_service number_of_tvs stb_model remote_model tv_models tv_server pms
        number_of_channels channel_provider encryption_type tv_notes""",
    "details": "property_code previous_names number_of_rooms",
    "casting": """cast_tv_brands cast_tv_models cast_remote installed_by cast_notes cast_box_type
        cast_hdmi_port cast_ssid cast_wifi_password cast_account cast_account_password
        cast_account_recovery cast_app_id cast_app_name cast_country_code cast_url""",
    "instruction_cards": "tent_card tent_is_custom tent_card_cost tent_card_notes toll_free",
    "integrations": """time_zone external_id monitor_user monitor_token has_card_transactions
        has_pms_transactions has_house_merchant merchant_account""",
    "network": """wifi_system has_wired_internet monitoring_name system_summary device_locations
        troubleshooting_notes ip_info isp_info circuit_size convention_details conference_tool_url
        convention_portal_url convention_notes auth_notes portal_page_url landing_page
        has_pms_integration""",
    "history": "created_date last_updated_date last_updated_by_id",
}
PROPERTY_COLUMNS = [name for page in PROPERTY_PAGES.values() for name in page.split()]

_ADDRESS_COLUMNS = "address1 address2 city state_code zip country".split()
_LEAD_COLUMNS = (
    """company_name salesperson management_company city zip country company_vs_property
    crm_property_type new_property_type new_company_type""".split()
)
_CONTACT_COLUMNS = (
    """crm_person_id crm_lead_id first_name last_name email job_position phone city
    country contact_relationship""".split()
)

# The class assigned by each classification rule, in evaluation order.
CLASS_BY_RULE = ["Property", "Property", "Company", "Property", "Company", "Unknown"]

# Null marker for exports, to distinguish null from an empty string.
NULL_TEXT = "NULL"


def first_matching_rule(rules: Rules) -> Column:
    """Return the number of the first classification rule that matches a client."""
    property_type = F.col("property_type")
    return first_true_index(
        [
            F.col("number_of_rooms") > 1,
            matches(F.col("client_id"), rules.override_ids, rules.exact),
            matches(property_type, rules.company_types, rules.exact),
            matches(property_type, rules.venue_types, rules.exact),
            F.col("is_parent_company") == 1,
            F.lit(True),
        ]
    )


def is_individual(rules: Rules) -> Column:
    """Return whether a client is an individual. Individuals are neither classified nor exported."""
    return matches(F.col("property_type"), ["Individual"], rules.exact)


def client_class(rules: Rules) -> Column:
    """Return ``Property``, ``Company`` or ``Unknown`` using the raw type; null for individuals."""
    return F.when(
        ~is_individual(rules),
        F.element_at(F.lit(CLASS_BY_RULE), first_matching_rule(rules)),
    )


def exclusion_reasons(rules: Rules) -> dict[str, Column]:
    """Return null-safe exclusion predicates for the property and company exports, by reason."""
    return {
        "deleted": ~is_unset(F.col("is_deleted")),
        "prospect": ~is_unset(F.col("is_prospect")),
        "individual": is_individual(rules),
        "admin_company": F.col("is_admin_company").eqNullSafe(1),
        "excluded_id": matches(F.col("client_id"), rules.exclude_ids, rules.exact),
    }


def lookup_rows(crm: CrmSource, lookup_name: str) -> DataFrame:
    """Return the ``crm_type`` rows for one lookup."""
    return crm.table("crm_type").filter(F.col("lookup_name") == lookup_name)


def with_type_names(
    crm: CrmSource, clients: DataFrame, *lookup_names: str
) -> DataFrame:
    """Resolve each ``<lookup>_id`` to its type name, in a column named after the lookup.

    Every join uses the unfiltered ``crm_type``, so that Spark reads and broadcasts it only once.
    """
    type_names = crm.table("crm_type").select(
        _type_key(F.col("lookup_name"), "type_id"), "type_name"
    )
    join_keys = {
        f"{name}_key": _type_key(F.lit(name), f"{name}_id") for name in lookup_names
    }
    lookups = [
        Lookup(type_names.toDF(key, name), [key])
        for key, name in zip(join_keys, lookup_names)
    ]
    return star_join(clients.withColumns(join_keys), lookups, ["client_id"]).drop(
        *join_keys
    )


def clients_with_property_type(crm: CrmSource) -> DataFrame:
    """Return all clients with their raw ``property_type``, which is null if they have none."""
    return with_type_names(crm, crm.table("crm_client"), "property_type")


def address_lookup(crm: CrmSource, *columns: str) -> Lookup:
    """Build a lookup for the given columns of a client's main address."""
    return Lookup(
        crm.table("crm_address").select("address_id", *columns), ["address_id"]
    )


def classify_clients(
    spark: SparkSession, data_dir: str, rules: Rules | None = None
) -> DataFrame:
    """Classify all clients except individuals, and report which rule matched.

    The first match applies: more than one room or an override id (Property), an organisation type
    (Company), a venue type (Property), the parent company flag (Company). The rest are Unknown.
    """
    crm = CrmSource(spark, data_dir, rules)
    clients = clients_with_property_type(crm).filter(~is_individual(crm.rules))
    return clients.select(
        "client_id",
        "property_type",
        client_class(crm.rules).alias("client_class"),
        first_matching_rule(crm.rules).alias("rule_no"),
    )


def export_properties(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules | None = None,
) -> DataFrame:
    """Denormalize active, non-prospect properties into 82 columns, sorted by status.

    A client fans out to one row per lead source matching its legacy key; ``legacy_key_fanout``
    lists those keys. The rows are also written as CSV, with a load's string formats and headers.
    """
    crm = CrmSource(spark, data_dir, rules)
    properties, sort_columns = _property_rows(crm)
    export_df = number_rows(properties, sort_columns, "export_pos").select(
        "export_pos", *PROPERTY_COLUMNS
    )
    csv_df = export_df.select(*columns_to_text(export_df, PROPERTY_COLUMNS)).toDF(
        *_property_headers(crm.rules)
    )
    write_csv(csv_df, resolve_output_folder(spark, out_dir, "properties"), NULL_TEXT)
    return export_df


def property_extract(crm: CrmSource) -> Extract:
    """Return the property export as a loadable extract, with the same sort order and headers."""
    properties, sort_columns = _property_rows(crm)
    return Extract.from_table(
        properties, sort_columns, PROPERTY_COLUMNS, _property_headers(crm.rules)
    )


def company_rows(crm: CrmSource) -> DataFrame:
    """Return active clients classified as companies, with address, manager and company type."""
    lookups = [
        address_lookup(crm, "address1", "city", "state_code", "zip", "country"),
        _manager_lookup(crm),
        _management_company_lookup(crm),
    ]
    return star_join(
        _exportable_clients(crm, "Company"), lookups, ["client_id"]
    ).select(
        "client_id",
        F.col("client_name").alias("company_name"),
        _company_type(crm.rules).alias("company_type"),
        "management_company",
        _manager_name().alias("account_manager"),
        *("phone", "website", "address1", "city", "state_code", "zip"),
        _recode_country(crm.rules).alias("country"),
    )


def export_companies(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules | None = None,
) -> DataFrame:
    """Build the company extract, with recoded countries, and write it as CSV."""
    export_df = checkpoint(company_rows(CrmSource(spark, data_dir, rules)))
    write_csv(export_df, resolve_output_folder(spark, out_dir, "companies"), NULL_TEXT)
    return export_df


def export_leads(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules | None = None,
) -> DataFrame:
    """Build the lead extract from prospects, sorted by raw property type, and write it as CSV."""
    leads = _lead_rows(CrmSource(spark, data_dir, rules)).select(
        "client_id", *_LEAD_COLUMNS
    )
    numbered_leads = number_rows(
        leads,
        [normalize_for_match(F.col("crm_property_type")), "client_id"],
        "export_pos",
    )
    write_csv(
        numbered_leads.drop("export_pos"),
        resolve_output_folder(spark, out_dir, "leads"),
        NULL_TEXT,
    )
    return numbered_leads.select("client_id", "export_pos", *_LEAD_COLUMNS)


def lead_extract(crm: CrmSource, columns: Iterable[str]) -> Extract:
    """Return a lead extract with the given columns. Columns missing from the source are null."""
    grouped_sources = lookup_rows(crm, "lead_source").groupBy(
        F.col("old_type_id").alias("lead_source_id")
    )
    deduped_sources = grouped_sources.agg(
        F.min_by("type_name", "type_id").alias("lead_source")
    )
    leads = with_type_names(crm, _lead_rows(crm), "client_status", "brand", "sub_brand")
    leads = lookup_join(
        leads, deduped_sources, ["lead_source_id"], ["client_id"]
    ).withColumns(
        {
            "crm_client_id": F.col("client_id"),
            "salesperson_id": F.col("account_manager_id"),
            "lead_status": F.lit("New"),
            "crm_status": F.col("client_status"),
            "street": F.col("address1"),
            "street2": F.col("address2"),
            "phone_number": F.col("phone"),
            "property_id": F.coalesce("custom_id", "import_id"),
            "type_order": normalize_for_match(F.col("crm_property_type")),
        }
    )
    return _to_extract(leads, ["type_order", "client_id"], list(columns))


def export_lead_contacts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the prospect contact extract, with roles joined in one column, and write it as CSV."""
    export_df = checkpoint(
        _contact_rows(CrmSource(spark, data_dir)).select(*_CONTACT_COLUMNS)
    )
    write_csv(
        export_df, resolve_output_folder(spark, out_dir, "lead-contacts"), NULL_TEXT
    )
    return export_df


def contact_extract(crm: CrmSource, columns: Iterable[str]) -> Extract:
    """Return a contact extract with the given columns, sorted by role with empty roles last."""
    roles = F.col("contact_relationship")
    contacts = _contact_rows(crm).select(
        *(*_CONTACT_COLUMNS, "birthday", "mobile", "internal_notes", "state_code"),
        F.col("address1").alias("street_1"),
        F.col("address2").alias("street_2"),
        roles.alias("primary_contact_relationship"),
        (roles == "").alias("has_no_role"),
    )
    sort_columns = ["has_no_role", "contact_relationship", "crm_person_id"]
    return _to_extract(contacts, sort_columns, list(columns))


def _to_extract(df: DataFrame, sort_columns: list[str], columns: list[str]) -> Extract:
    missing_columns = {
        name: F.lit(None).cast("string") for name in columns if name not in df.columns
    }
    return Extract.from_table(df.withColumns(missing_columns), sort_columns, columns)


def _lead_rows(crm: CrmSource) -> DataFrame:
    """Return active prospects with their source columns, address and ``_LEAD_COLUMNS``."""
    prospects = clients_with_property_type(crm).filter(
        _is_active_prospect() & ~is_individual(crm.rules)
    )
    lookups = [
        address_lookup(crm, *_ADDRESS_COLUMNS),
        _manager_lookup(crm),
        _management_company_lookup(crm),
    ]
    classified_prospects = prospects.withColumn("client_class", client_class(crm.rules))
    return star_join(classified_prospects, lookups, ["client_id"]).withColumns(
        {
            "company_name": F.col("client_name"),
            "salesperson": _manager_name(),
            "company_vs_property": F.col("client_class"),
            "crm_property_type": F.col("property_type"),
            "new_property_type": _recode_property_type(crm.rules),
            "new_company_type": _company_type(crm.rules),
        }
    )


def _contact_rows(crm: CrmSource) -> DataFrame:
    """Return active prospects' contacts, adding the prospect's address and ``_CONTACT_COLUMNS``."""
    prospects = (
        crm.table("crm_client")
        .filter(_is_active_prospect())
        .select("client_id", "address_id")
    )
    prospect_addresses = star_join(
        prospects, [address_lookup(crm, *_ADDRESS_COLUMNS)], ["client_id"]
    )
    contacts = lookup_join(
        crm.table("crm_person"),
        prospect_addresses,
        ["client_id"],
        ["person_id"],
        "inner",
    )
    role_flags = {
        role: F.col(f"is_{role.lower()}")
        for role in ("Primary", "Billing", "Technical")
    }
    return contacts.withColumns(
        {
            "crm_person_id": F.col("person_id"),
            "crm_lead_id": F.col("client_id"),
            "contact_relationship": join_labels(role_flags),
        }
    )


def _property_rows(crm: CrmSource) -> tuple[DataFrame, list[str]]:
    """Return the unsorted property export and its sort columns."""
    lead_sources = lookup_rows(crm, "lead_source").select(
        F.col("old_type_id").alias("lead_source_id"),
        F.col("type_id").alias("lead_source_no"),
    )
    lookups = [
        address_lookup(crm, *_ADDRESS_COLUMNS),
        _manager_lookup(crm),
        Lookup(lead_sources, ["lead_source_id"]),
    ]
    properties = with_type_names(
        crm, _exportable_clients(crm, "Property"), *TYPE_LOOKUPS
    )
    joined_df = star_join(properties, lookups, ["client_id"])
    non_null_columns = ("brand", "sub_brand", "tv_server", "pms")
    derived_columns = {
        "property_type": _recode_property_type(crm.rules),
        "country": _recode_country(crm.rules),
        "contract_holder": F.coalesce(
            first_nonblank(F.col("legal_name")), "client_name"
        ),
        "account_manager": _manager_name(),
        "property_code": F.coalesce("custom_id", "import_id"),
        "toll_free": first_nonblank(
            F.col("tent_toll_free"), F.col("call_center_phone")
        ),
        "status_order": normalize_for_match(F.col("client_status")),
        **{name: null_to_empty(F.col(name)) for name in non_null_columns},
    }
    export_df = joined_df.withColumns(derived_columns).select(
        *PROPERTY_COLUMNS, "status_order", "lead_source_no"
    )
    return export_df, ["status_order", "client_id", "lead_source_no"]


def _type_key(lookup_name: Column, id_column: str) -> Column:
    return F.concat(lookup_name, F.lit(":"), F.col(id_column).cast("string"))


def _property_headers(rules: Rules) -> list[str]:
    return [rules.export_headers.get(name, name) for name in PROPERTY_COLUMNS]


def _exportable_clients(crm: CrmSource, class_label: str) -> DataFrame:
    """Return clients of the given class that match no exclusion predicate."""
    clients = clients_with_property_type(crm).withColumn(
        "client_class", client_class(crm.rules)
    )
    for is_excluded in exclusion_reasons(crm.rules).values():
        clients = clients.filter(~is_excluded)
    return clients.filter(F.col("client_class") == class_label)


def _is_active_prospect() -> Column:
    return (F.col("is_prospect") == 1) & is_unset(F.col("is_deleted"))


def _manager_lookup(crm: CrmSource) -> Lookup:
    managers = crm.table("crm_person").select(
        F.col("person_id").alias("account_manager_id"), "first_name", "last_name"
    )
    return Lookup(managers, ["account_manager_id"])


def _management_company_lookup(crm: CrmSource) -> Lookup:
    companies = crm.table("crm_client").select(
        F.col("client_id").alias("management_company_id"),
        F.col("client_name").alias("management_company"),
    )
    return Lookup(companies, ["management_company_id"])


def _manager_name() -> Column:
    return full_name(F.col("first_name"), F.col("last_name"))


def _recode_property_type(rules: Rules) -> Column:
    return recode(F.col("property_type"), rules.type_map, rules.exact)


def _recode_country(rules: Rules) -> Column:
    return recode(F.col("country"), rules.country_map, rules.exact)


def _company_type(rules: Rules) -> Column:
    is_management_company = matches(
        F.col("property_type"), ["Managing Company"], rules.exact
    )
    is_property = F.col("client_class") == "Property"
    return F.when(is_property, "Property Itself").when(
        is_management_company, "Management Company"
    )
