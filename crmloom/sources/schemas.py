"""Schemas, primary keys and relationships of the stored CRM tables."""

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from crmloom.functions.columns import MONEY_TYPE

TEXT = StringType()
TIMESTAMP = TimestampNTZType()
DATE = DateType()


def make_struct(**fields: DataType) -> StructType:
    """Build a struct of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


_DEAL_FIELD_TYPES = {
    "opportunity_id": TEXT,
    "account_id": TEXT,
    "opportunity_name": TEXT,
    "stage_name": TEXT,
    "created_date": TIMESTAMP,
    "close_date": DATE,
    "amount": MONEY_TYPE,
    "owner_id": TEXT,
    "record_type_id": TEXT,
    "currency_iso_code": TEXT,
    "opportunity_type": TEXT,
    "ramp_up_years": DoubleType(),
    "business_line": TEXT,
}
_METADATA_SCHEMA = make_struct(type=TEXT, url=TEXT)

# The first column of each table is its primary key.
SCHEMAS = {
    "opportunity": make_struct(**_DEAL_FIELD_TYPES),
    "forecast": make_struct(
        forecast_id=TEXT,
        account_id=TEXT,
        created_date=TIMESTAMP,
        forecast_date=DATE,
        amount=MONEY_TYPE,
        created_by_id=TEXT,
        currency_iso_code=TEXT,
        business_line=TEXT,
        product_family=TEXT,
    ),
    "lead_history": make_struct(
        history_id=TEXT,
        lead_id=TEXT,
        field_name=TEXT,
        old_value=TEXT,
        new_value=TEXT,
        data_type=TEXT,
        created_by_id=TEXT,
        created_date=TIMESTAMP,
        landed_at=TIMESTAMP,
    ),
    "crm_account": make_struct(
        account_id=TEXT, account_name=TEXT, region=TEXT, parent_account_id=TEXT
    ),
    "crm_lead": make_struct(
        lead_id=TEXT, sdr_owner_id=TEXT, sales_owner_id=TEXT, owner_id=TEXT
    ),
    "crm_user": make_struct(user_id=TEXT, user_name=TEXT, user_region=TEXT),
    "record_type": make_struct(record_type_id=TEXT, record_type_name=TEXT),
    "sales_members": make_struct(
        row_no=LongType(), remark=TEXT, member_id=TEXT, member_name=TEXT, team=TEXT
    ),
    "opportunity_feed": make_struct(
        delivery_id=LongType(),
        received_at=TIMESTAMP,
        modified_at=TIMESTAMP,
        is_deleted=BooleanType(),
        **(_DEAL_FIELD_TYPES | {"created_date": TEXT, "close_date": TEXT}),
        attributes=_METADATA_SCHEMA,
        account_ref=make_struct(
            attributes=_METADATA_SCHEMA,
            name=TEXT,
            parent=make_struct(attributes=_METADATA_SCHEMA, name=TEXT),
        ),
        owner_ref=make_struct(attributes=_METADATA_SCHEMA, name=TEXT, user_region=TEXT),
        tag_list=ArrayType(TEXT),
    ),
    "response_pages": make_struct(
        page_id=LongType(),
        run_id=LongType(),
        object_name=TEXT,
        page_name=TEXT,
        fetched_at=TIMESTAMP,
        body=TEXT,
    ),
}
# Staff and configuration tables, which do not grow with business volume.
FIXED_SIZE_TABLES = frozenset({"crm_user", "record_type", "sales_members"})


def id_column(table: str) -> str:
    """Return the name of the table's primary key column."""
    return SCHEMAS[table].names[0]


@dataclass(frozen=True)
class Relationship:
    """A to-one relationship called ``name``: ``child.column`` is a foreign key to ``parent``."""

    child: str
    name: str
    column: str
    parent: str


RELATIONSHIPS = (
    Relationship("opportunity", "account", "account_id", "crm_account"),
    Relationship("opportunity", "owner", "owner_id", "crm_user"),
    Relationship("opportunity", "record_type", "record_type_id", "record_type"),
    Relationship("forecast", "account", "account_id", "crm_account"),
    Relationship("forecast", "created_by", "created_by_id", "crm_user"),
    Relationship("lead_history", "lead", "lead_id", "crm_lead"),
    Relationship("lead_history", "created_by", "created_by_id", "crm_user"),
    Relationship("crm_lead", "owner", "owner_id", "crm_user"),
    Relationship("crm_lead", "sdr_owner", "sdr_owner_id", "crm_user"),
    Relationship("crm_lead", "sales_owner", "sales_owner_id", "crm_user"),
    Relationship("crm_account", "parent", "parent_account_id", "crm_account"),
)


def get_parent_relationships(table: str) -> dict[str, Relationship]:
    """Return the table's parent relationships, keyed by name."""
    return {rel.name: rel for rel in RELATIONSHIPS if rel.child == table}
