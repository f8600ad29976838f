"""Projections, filters and parent joins on the stored objects, used to build the extracts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from crmloom.functions.fiscal import FiscalYear
from crmloom.plans import extracts, objects
from crmloom.queries import shared_sql as sql
from crmloom.queries.defaults import REPORTING_YEAR
from crmloom.sources.service import SERVICE_FIELD_NAMES
from crmloom.sources.stored import Crm


def scan_object(
    spark: SparkSession,
    data_dir: str,
    table: str = "forecast",
    fields: Sequence[str] = (
        "forecast_id",
        "account.account_name",
        "forecast_date",
        "amount",
    ),
    where: str | None = "amount > 0",
) -> DataFrame:
    """Return an object's matching rows, flattened. Defaults to forecasts with positive revenue."""
    return objects.scan_object(
        Crm(spark, data_dir), table, fields, where, separator="__"
    )


SCAN_OBJECT_SQL = """
SELECT forecast_id, account_name AS account__account_name, forecast_date, amount
FROM forecast LEFT JOIN crm_account USING (account_id) WHERE amount > 0
"""


# Spark SQL: positive forecasts for a European account or subsidiary, created by a non-Europe user.
FOREIGN_FORECAST_FILTER = """
amount > 0 AND 'Europe' IN (account.region, account.parent.region)
AND created_by.user_region IS DISTINCT FROM 'Europe'
"""
_FORECAST_FIELDS = {
    "forecast_id": "forecast_id",
    "account_id": "account_id",
    "account_name": "account.account_name",
    "created_by_name": "created_by.user_name",
    "forecast_date": "forecast_date",
    "amount": "amount",
    "currency_iso_code": "currency_iso_code",
}


def scan_by_parent_fields(
    spark: SparkSession,
    data_dir: str,
    table: str = "forecast",
    fields: Mapping[str, str] = _FORECAST_FIELDS,
    where: str = FOREIGN_FORECAST_FILTER,
) -> DataFrame:
    """Filter an object on its own and its parents' fields, which need not be selected.

    ``fields`` maps each output column name to its source field path.
    """
    df = objects.scan_object(Crm(spark, data_dir), table, list(fields.values()), where)
    return df.toDF(*fields)


SCAN_BY_PARENT_FIELDS_SQL = """
SELECT forecast_id, f.account_id, a.account_name, user_name AS created_by_name, forecast_date,
       amount, currency_iso_code
FROM forecast f
LEFT JOIN crm_account a ON a.account_id = f.account_id
LEFT JOIN crm_account p ON p.account_id = a.parent_account_id
LEFT JOIN crm_user ON user_id = created_by_id
WHERE amount > 0 AND (a.region = 'Europe' OR p.region = 'Europe')
  AND (user_region IS NULL OR user_region <> 'Europe')
"""


def project_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each deal's amount, record type name, owner region and parent account name."""
    fields = [
        "opportunity_id",
        "amount",
        "record_type.record_type_name",
        "owner.user_region",
        "account.parent.account_name",
    ]
    return objects.scan_object(
        Crm(spark, data_dir), "opportunity", fields, separator="__"
    )


PROJECT_FIELDS_SQL = """
SELECT opportunity_id, amount, record_type_name AS record_type__record_type_name,
       user_region AS owner__user_region, p.account_name AS account__parent__account_name
FROM opportunity o
LEFT JOIN record_type USING (record_type_id)
LEFT JOIN crm_user ON user_id = owner_id
LEFT JOIN crm_account a ON a.account_id = o.account_id
LEFT JOIN crm_account p ON p.account_id = a.parent_account_id
"""


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the ingestion timestamp and deduplicate the change log to match the source service."""
    return extracts.deduplicate_log(Crm(spark, data_dir)["lead_history"])


DROP_COLUMNS_SQL = "SELECT DISTINCT * EXCLUDE (landed_at) FROM lead_history"


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the forecast columns to the service's field names, which the report tables use."""
    return Crm(spark, data_dir)["forecast"].withColumnsRenamed(
        SERVICE_FIELD_NAMES["forecast"]
    )


RENAME_COLUMNS_SQL = """
SELECT forecast_id AS Id, account_id AS Account__c, created_date AS CreatedDate,
       forecast_date AS Date__c, amount AS Amount__c, created_by_id AS CreatedById,
       currency_iso_code AS CurrencyIsoCode, business_line AS Business_line__c,
       product_family AS Product_Family__c
FROM forecast
"""


def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return won deals across all years and record types."""
    return Crm(spark, data_dir)["opportunity"].filter(extracts.is_won())


FILTER_EQUALS_SQL = "SELECT * FROM opportunity WHERE stage_name = 'Closed Won'"


def filter_not_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deals that are not won, including those with a null stage."""
    return Crm(spark, data_dir)["opportunity"].filter(extracts.is_not_won())


FILTER_NOT_EQUALS_SQL = (
    "SELECT * FROM opportunity WHERE stage_name IS DISTINCT FROM 'Closed Won'"
)


def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecasts with a non-null account ID."""
    return Crm(spark, data_dir)["forecast"].filter(extracts.has_account())


FILTER_NOT_NULL_SQL = "SELECT * FROM forecast WHERE account_id IS NOT NULL"


def filter_boolean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change log rows that record an owner change, without deduplicating them."""
    return Crm(spark, data_dir)["lead_history"].filter(extracts.is_owner_change())


FILTER_BOOLEAN_SQL = f"SELECT * FROM lead_history WHERE {sql.IS_OWNER_CHANGE}"


def filter_parent_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deals whose record type is named "Main Opportunity"."""
    return extracts.get_main_deals(Crm(spark, data_dir))


FILTER_PARENT_FIELD_SQL = f"SELECT * FROM opportunity WHERE {sql.IS_MAIN_RECORD_TYPE}"


def filter_fiscal_year(
    spark: SparkSession, data_dir: str, year: FiscalYear = REPORTING_YEAR
) -> DataFrame:
    """Return deals whose close date falls in the given fiscal year."""
    return Crm(spark, data_dir)["opportunity"].filter(year.contains("close_date"))


FILTER_FISCAL_YEAR_SQL = (
    f"SELECT * FROM opportunity WHERE close_date {sql.IN_FISCAL_YEAR}"
)


def join_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each deal to its account name, account region and owner name; null if unmatched."""
    crm = Crm(spark, data_dir)
    return objects.with_parent_fields(
        crm,
        "opportunity",
        crm["opportunity"].select("opportunity_id", "account_id", "owner_id"),
        account_name="account.account_name",
        account_region="account.region",
        owner_name="owner.user_name",
    )


JOIN_PARENT_SQL = """
SELECT opportunity_id, account_id, owner_id, account_name, region AS account_region,
       user_name AS owner_name
FROM opportunity LEFT JOIN crm_account USING (account_id) LEFT JOIN crm_user ON user_id = owner_id
"""


def join_parent_multihop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the lead's current owner to each change log row using a two-hop join."""
    crm = Crm(spark, data_dir)
    return objects.with_parent_fields(
        crm,
        "lead_history",
        crm["lead_history"].select("history_id", "lead_id"),
        lead_owner_id="lead.owner_id",
        lead_owner_name="lead.owner.user_name",
    )


JOIN_PARENT_MULTIHOP_SQL = """
SELECT history_id, lead_id, owner_id AS lead_owner_id, user_name AS lead_owner_name
FROM lead_history LEFT JOIN crm_lead USING (lead_id) LEFT JOIN crm_user ON user_id = owner_id
"""


def parent_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and orphaned foreign keys in the stored objects before reports join on them."""
    return objects.audit_links(Crm(spark, data_dir))


PARENT_LINK_AUDIT_SQL = " UNION ALL ".join(
    f"""
    SELECT '{child}.{foreign_key}' AS link, count(*) AS row_count,
           count(*) - count(c.{foreign_key}) AS null_count,
           count(c.{foreign_key}) FILTER (p.{parent_key} IS NULL) AS orphan_count,
           count(DISTINCT c.{foreign_key}) FILTER (p.{parent_key} IS NULL) AS orphan_ids
    FROM {child} c LEFT JOIN {parent} p ON p.{parent_key} = c.{foreign_key}"""
    for child, foreign_key, parent, parent_key in [
        ("opportunity", "account_id", "crm_account", "account_id"),
        ("opportunity", "owner_id", "crm_user", "user_id"),
        ("opportunity", "record_type_id", "record_type", "record_type_id"),
        ("forecast", "account_id", "crm_account", "account_id"),
        ("forecast", "created_by_id", "crm_user", "user_id"),
        ("lead_history", "lead_id", "crm_lead", "lead_id"),
        ("crm_lead", "owner_id", "crm_user", "user_id"),
    ]
)
