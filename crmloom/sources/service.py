"""Query service object definitions and their field-to-column mappings."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql.types import DataType, DoubleType, StructType

from crmloom.functions.columns import MONEY_TYPE
from crmloom.sources.schemas import DATE, TEXT, TIMESTAMP


@dataclass(frozen=True)
class Field:
    """A record field. ``path`` uses dot notation for fields of nested parent objects."""

    path: str
    column: str
    data_type: DataType = TEXT

    @property
    def is_time(self) -> bool:
        """Whether the field is a date or timestamp, which arrives as a string and needs parsing."""
        return self.data_type in (TIMESTAMP, DATE)


@dataclass(frozen=True)
class ServiceObject:
    """An object type in the query service. Its first field is the record ID."""

    name: str
    fields: tuple[Field, ...]

    @property
    def id_column(self) -> str:
        """The name of the record ID column."""
        return self.fields[0].column

    @property
    def columns(self) -> list[str]:
        """The library's column names for all fields."""
        return [field.column for field in self.fields]

    @property
    def paths(self) -> dict[str, str]:
        """The service's path, such as ``Account.Name``, for each of the library's columns."""
        return {field.column: field.path for field in self.fields}


# The fields that the reports request from the service, in report column order.
OPPORTUNITY = ServiceObject(
    "Opportunity",
    (
        Field("Id", "opportunity_id"),
        Field("AccountId", "account_id"),
        Field("Account.Name", "account_name"),
        Field("Name", "opportunity_name"),
        Field("StageName", "stage_name"),
        Field("CreatedDate", "created_date", TIMESTAMP),
        Field("CloseDate", "close_date", DATE),
        Field("Amount", "amount", MONEY_TYPE),
        Field("OwnerId", "owner_id"),
        Field("Owner.Name", "owner_name"),
        Field("Owner.UserRegion__c", "owner_region"),
        Field("CurrencyIsoCode", "currency_iso_code"),
        Field("Type", "opportunity_type"),
        Field("Ramp_up_time_years__c", "ramp_up_years", DoubleType()),
        Field("BusinessLine__c", "business_line"),
        Field("RecordType.Name", "record_type_name"),
    ),
)
FORECAST = ServiceObject(
    "Forecast__c",
    (
        Field("Id", "forecast_id"),
        Field("Account__c", "account_id"),
        Field("Account__r.Name", "account_name"),
        Field("CreatedDate", "created_date", TIMESTAMP),
        Field("Date__c", "forecast_date", DATE),
        Field("Amount__c", "amount", MONEY_TYPE),
        Field("CreatedById", "created_by_id"),
        Field("CreatedBy.Name", "created_by_name"),
        Field("Account__r.Region__c", "account_region"),
        Field("CurrencyIsoCode", "currency_iso_code"),
        Field("Business_line__c", "business_line"),
        Field("Product_Family__c", "product_family"),
    ),
)
LEAD_HISTORY = ServiceObject(
    "LeadHistory",
    (
        Field("Id", "history_id"),
        Field("LeadId", "lead_id"),
        Field("Field", "field_name"),
        Field("OldValue", "old_value"),
        Field("NewValue", "new_value"),
        Field("DataType", "data_type"),
        Field("CreatedById", "created_by_id"),
        Field("CreatedDate", "created_date", TIMESTAMP),
        Field("Lead.SDROwner__c", "lead_sdr_owner_id"),
        Field("Lead.SalesOwner__c", "lead_sales_owner_id"),
        Field("Lead.OwnerId", "lead_owner_id"),
        Field("Lead.Owner.Name", "lead_owner_name"),
    ),
)
SERVICE_OBJECTS = (OPPORTUNITY, FORECAST, LEAD_HISTORY)

# Service API names for the stored tables, their columns and their parent relationships.
SERVICE_OBJECT_NAMES = {
    "opportunity": OPPORTUNITY.name,
    "forecast": FORECAST.name,
    "lead_history": LEAD_HISTORY.name,
    "crm_account": "Account",
    "crm_lead": "Lead",
    "crm_user": "User",
    "record_type": "RecordType",
}
SERVICE_FIELD_NAMES = {
    "opportunity": {
        **OPPORTUNITY.paths,
        "record_type_id": "RecordTypeId",
        "account": "Account",
        "owner": "Owner",
        "record_type": "RecordType",
    },
    "forecast": {**FORECAST.paths, "account": "Account__r", "created_by": "CreatedBy"},
    "lead_history": {**LEAD_HISTORY.paths, "lead": "Lead", "created_by": "CreatedBy"},
    "crm_account": {
        "account_id": "Id",
        "account_name": "Name",
        "region": "Region__c",
        "parent_account_id": "ParentId",
        "parent": "Parent",
    },
    "crm_lead": {
        "lead_id": "Id",
        "sdr_owner_id": "SDROwner__c",
        "sales_owner_id": "SalesOwner__c",
        "owner_id": "OwnerId",
        "sdr_owner": "SDROwner__r",
        "sales_owner": "SalesOwner__r",
        "owner": "Owner",
    },
    "crm_user": {"user_id": "Id", "user_name": "Name", "user_region": "UserRegion__c"},
    "record_type": {"record_type_id": "Id", "record_type_name": "Name"},
}


def build_record_schema(objects: Sequence[ServiceObject]) -> StructType:
    """Build a merged, nested JSON schema for the records of all ``objects``.

    Service metadata is omitted so that the parser skips it without deserializing it.
    """
    schema = StructType()
    for field in (
        field for service_object in objects for field in service_object.fields
    ):
        *parents, leaf = field.path.split(".")
        struct = schema
        for parent in parents:
            if parent not in struct.names:
                struct.add(parent, StructType())
            struct = struct[parent].dataType
        if leaf not in struct.names:
            struct.add(leaf, TEXT if field.is_time else field.data_type)
    return schema
