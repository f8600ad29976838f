"""Load saved response pages into the normalized object tables used by the stored-table reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha1, struct

from crmloom.jobs.intake import Intake
from crmloom.operators.reshape import stack
from crmloom.sources.pages import VERSION_ORDER_COLUMNS, get_latest_records
from crmloom.sources.schemas import SCHEMAS, id_column
from crmloom.sources.service import FORECAST, LEAD_HISTORY, OPPORTUNITY
from crmloom.sources.tables import TableFolder

LOAD_QUARANTINE_TABLE = "Load Quarantine"

# NESTED_PARENTS maps each parent table to its sources. Each source is a tuple of (child object,
# path to the nested parent, foreign key field, mapping of target column to parent field).
_LEAD_FIELDS = {
    "sdr_owner_id": "SDROwner__c",
    "sales_owner_id": "SalesOwner__c",
    "owner_id": "OwnerId",
}
NESTED_PARENTS = {
    "crm_account": (
        (OPPORTUNITY, "Account", "AccountId", {"account_name": "Name"}),
        (
            FORECAST,
            "Account__r",
            "Account__c",
            {"account_name": "Name", "region": "Region__c"},
        ),
    ),
    "crm_user": (
        (
            OPPORTUNITY,
            "Owner",
            "OwnerId",
            {"user_name": "Name", "user_region": "UserRegion__c"},
        ),
        (FORECAST, "CreatedBy", "CreatedById", {"user_name": "Name"}),
        (LEAD_HISTORY, "Lead.Owner", "Lead.OwnerId", {"user_name": "Name"}),
    ),
    "crm_lead": ((LEAD_HISTORY, "Lead", "LeadId", _LEAD_FIELDS),),
}


def load_objects(pages: DataFrame, folder: str, strict: bool = False) -> None:
    """Overwrite the seven object tables in ``folder`` so that ``Crm`` can read them.

    Records are deduplicated to their latest version. Each parent field is taken from the latest of
    those records that includes it. Unreadable pages are written to ``Load Quarantine``. With
    ``strict``, unreadable pages and pagination breaks fail the job before anything is written.
    """
    intake = Intake.of(pages, OPPORTUNITY, FORECAST, LEAD_HISTORY)
    intake.check(strict)
    deals = intake.records(OPPORTUNITY).withColumn(
        "record_type_id", sha1("record_type_name")
    )
    landing_times = pages.select("page_id", col("fetched_at").alias("landed_at"))
    latest_records = intake.last_nested()
    tables = {
        "opportunity": deals,
        "record_type": deals.select("record_type_id", "record_type_name")
        .dropna()
        .distinct(),
        "forecast": intake.records(FORECAST),
        "lead_history": get_latest_records(intake.nested, LEAD_HISTORY).join(
            landing_times, "page_id"
        ),
        **{
            table: _extract_parent_records(latest_records, table)
            for table in NESTED_PARENTS
        },
    }
    output_tables = {
        f"{table}.parquet": df.to(SCHEMAS[table]) for table, df in tables.items()
    }
    TableFolder(pages.sparkSession, folder).write(
        output_tables | {LOAD_QUARANTINE_TABLE: intake.quarantine()}
    )


def _extract_parent_records(records: DataFrame, table: str) -> DataFrame:
    def build_versioned_value(parent_path: str, field: str) -> Column:
        return struct(
            *VERSION_ORDER_COLUMNS, col(f"record.{parent_path}.{field}").alias("value")
        )

    parent_versions = stack(
        records.filter(col("object_name") == child_object.name)
        .filter(f"record.{parent_path} IS NOT NULL AND record.{id_field} IS NOT NULL")
        .select(
            col(f"record.{id_field}").alias(id_column(table)),
            *(
                build_versioned_value(parent_path, field).alias(column)
                for column, field in fields.items()
            ),
        )
        for child_object, parent_path, id_field, fields in NESTED_PARENTS[table]
    )
    latest_values = (
        F.max(column)["value"].alias(column) for column in parent_versions.columns[1:]
    )
    return parent_versions.groupBy(id_column(table)).agg(*latest_values)
