"""Lookups against the roster, a manually maintained sheet that maps staff members to teams."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from crmloom.operators.lookup import lookup_parent_fields

# The teams shown in the ownership report, spelled as in the roster.
SDR = "SDR Owner"
SALES = "Sales Owner"
ADMIN = "Admin"
# Fallback team for null ids, ids missing from the roster, and members with no team.
UNMAPPED = "Unmapped"


def get_current_members(roster: DataFrame) -> DataFrame:
    """Deduplicate by member id, keeping the row with the highest ``row_no`` even if it has nulls."""
    entry = struct("row_no", "member_name", "team")
    return (
        roster.filter(col("member_id").isNotNull())
        .groupBy("member_id")
        .agg(F.max(entry).alias("entry"), count("*").alias("times_listed"))
        .select("member_id", "entry.*", "times_listed")
    )


def with_member_fields(
    df: DataFrame, id_col: str, roster: DataFrame, /, **fields: str
) -> DataFrame:
    """Add roster ``fields`` by looking up the member id in ``id_col``; null if there is no match."""
    return lookup_parent_fields(
        df, id_col, get_current_members(roster), "member_id", **fields
    )


def with_teams(changes_df: DataFrame, roster: DataFrame) -> DataFrame:
    """Add ``old_team`` and ``new_team`` to owner changes; null where the roster has no team."""
    with_old_team_df = with_member_fields(
        changes_df, "old_value", roster, old_team="team"
    )
    return with_member_fields(with_old_team_df, "new_value", roster, new_team="team")
