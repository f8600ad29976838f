"""Account hierarchy resolution and duplicate account detection."""

import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    count_if,
    lit,
    lower,
    nullif,
    regexp_replace,
    trim,
    when,
)

from crmloom.operators.chains import find_roots
from crmloom.operators.joins import salted_lookup, with_group_totals
from crmloom.operators.lookup import HotIds, lookup_parent_fields
from crmloom.operators.reshape import union_with_batch_name
from crmloom.plans.attribution import label_deals
from crmloom.sources.scratch import materialize


def find_top_parents(accounts: DataFrame) -> DataFrame:
    """Return each account's root account and depth, setting ``is_circular`` if it has no root.

    An account whose parent is null or deleted is its own root.
    """
    root_names = accounts.select("account_id", "account_name").toDF(
        "root", "top_account_name"
    )
    return salted_lookup(
        _find_account_roots(accounts), root_names, ["root"], ["node"]
    ).select(
        col("node").alias("account_id"),
        col("root").alias("top_account_id"),
        "top_account_name",
        "depth",
        col("root").isNull().alias("is_circular"),
    )


def label_deals_by_family(
    deals: DataFrame, forecasts: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Label deals using the forecasts of all accounts with the same root account (``family_id``).

    An account that is unknown or has no root uses its own id as its ``family_id``.
    """
    subsidiaries = _find_account_roots(accounts).filter(col("depth") > 0)

    def with_family_id(df: DataFrame, id_col: str) -> DataFrame:
        hot_ids = HotIds.of(df, "account_id", id_col)
        joined_df = lookup_parent_fields(
            df, "account_id", subsidiaries, "node", hot_ids, family_id="root"
        )
        return joined_df.withColumn("family_id", coalesce("family_id", "account_id"))

    return label_deals(
        with_family_id(deals, "opportunity_id"),
        with_family_id(forecasts, "forecast_id"),
        ["family_id"],
    )


def find_duplicate_accounts(
    accounts: DataFrame, deals: DataFrame, forecasts: DataFrame
) -> DataFrame:
    """Group accounts by region and name, ignoring case, extra whitespace and Unicode composition.

    An account without a name forms its own group. Each row has the account's own deal and forecast
    counts, plus the number of forecasts on the other accounts in its group.
    """
    references_df = union_with_batch_name(
        {
            "deal": deals.select("account_id"),
            "forecast": forecasts.select("account_id"),
        },
        "kind",
    )
    counts_df = references_df.groupBy("account_id").agg(
        *(
            count_if(col("kind") == kind).alias(f"{kind}_count")
            for kind in ("deal", "forecast")
        )
    )
    # Spark has no built-in Unicode normalization. Names equal under NFC are also equal under NFD.
    normalize_unicode = arrow_udf(
        lambda names: pc.utf8_normalize(names, "NFD"), "string"
    )
    cleaned_name = nullif(
        trim(regexp_replace(lower("account_name"), r"[ \t\r\n]+", " ")), lit("")
    )
    normalized_df = (
        accounts.join(counts_df, "account_id", "left")
        .fillna(0, ["deal_count", "forecast_count"])
        .withColumns(
            {
                "name": normalize_unicode(cleaned_name),
                "loner": when(cleaned_name.isNull(), col("account_id")),
            }
        )
    )
    aggregations = {
        "group_id": F.min("account_id"),
        "group_size": count("*"),
        "group_forecasts": F.sum("forecast_count"),
    }
    grouped_df = with_group_totals(
        materialize(normalized_df, "accounts"),
        ["name", "loner", "region"],
        aggregations,
        ["account_id"],
    )
    return grouped_df.select(
        "account_id",
        "account_name",
        "region",
        "group_id",
        "group_size",
        "deal_count",
        "forecast_count",
        (col("group_forecasts") - col("forecast_count")).alias("other_forecast_count"),
    )


def _find_account_roots(accounts: DataFrame) -> DataFrame:
    node = col("account_id")
    parent = col("parent_account_id")
    return find_roots(accounts.select(node.alias("node"), parent.alias("parent")))
