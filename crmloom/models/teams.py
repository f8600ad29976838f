"""Predict the team of owners who are missing from the roster.

Leads flow from admins to SDRs to sales, so an owner's team can be inferred from their incoming and
outgoing lead handovers.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_repeat,
    avg,
    coalesce,
    col,
    count,
    get,
    lit,
    when,
)

from crmloom.functions.columns import coalesce_zero
from crmloom.models.classifier import report_quality_metrics
from crmloom.operators.lookup import lookup_parent_fields
from crmloom.operators.reshape import stack, union_with_batch_name
from crmloom.operators.sequences import Sequences
from crmloom.plans.lead_flow import build_handover_graph
from crmloom.plans.roster import ADMIN, SALES, SDR, with_member_fields
from crmloom.sources.scratch import materialize
from crmloom.sources.tables import TableFolder

TEAM_MODEL = "Owner Team"
TEAMS = [SDR, SALES, ADMIN]
HOLDOUT_INTERVAL = 5

_DIRECTIONS = ("from", "to")
_PARTNER_KINDS = (*TEAMS, "other", "nobody")


def predict_teams(
    log_df: DataFrame, roster_df: DataFrame, output: TableFolder
) -> DataFrame:
    """Return the ``predicted_team``, ``roster_team`` and ``split`` of every owner in the log.

    Every fifth rostered owner, ordered by ID, is held out: their team is used neither as a label nor
    in their partners' features. The holdout accuracy is written to ``Owner Team Quality``.
    """
    edges_df = materialize(build_handover_graph(log_df), "handovers")
    handovers_df = union_with_batch_name(
        {
            "from": edges_df.withColumnsRenamed(
                {"target": "owner_id", "source": "partner_id"}
            ),
            "to": edges_df.withColumnsRenamed(
                {"source": "owner_id", "target": "partner_id"}
            ),
        },
        "direction",
    ).filter(col("owner_id").isNotNull())
    labeled_df = _assign_train_test_split(
        handovers_df.select("owner_id").distinct(), roster_df
    )
    owners_df = _build_owner_profiles(
        handovers_df, labeled_df.filter(col("split") == "train")
    )
    owners_df = owners_df.join(labeled_df, "owner_id", "left").fillna(
        {"split": "unknown"}
    )
    owners_df = materialize(owners_df, "owners")

    teams = lit(TEAMS)
    train_df = owners_df.filter(col("split") == "train").select(
        "profile", (array_position(teams, col("roster_team")) - 1).alias("label")
    )
    # One all-zero example per team acts as a prior, so all three classes can always be predicted.
    zero_profile = array_repeat(lit(0.0), len(_DIRECTIONS) * len(_PARTNER_KINDS))
    prior_df = log_df.sparkSession.range(0, len(TEAMS), numPartitions=1).select(
        zero_profile.alias("profile"), col("id").alias("label")
    )
    model = LogisticRegression(regParam=0.01, maxIter=20, tol=1e-4).fit(
        _with_feature_vector(stack([train_df, prior_df]))
    )
    predictions_df = model.transform(_with_feature_vector(owners_df)).select(
        "owner_id",
        "roster_team",
        "split",
        get(teams, col("prediction").cast("int")).alias("predicted_team"),
    )
    is_correct = (col("predicted_team") == col("roster_team")).cast("int")
    test_df = predictions_df.filter(col("split") == "test")
    metrics_df = test_df.agg(
        count("*").alias("test_count"), avg(is_correct).alias("accuracy")
    )
    report_quality_metrics(metrics_df, output, TEAM_MODEL)
    return predictions_df


def _assign_train_test_split(owners_df: DataFrame, roster_df: DataFrame) -> DataFrame:
    labeled_df = with_member_fields(
        owners_df, "owner_id", roster_df, roster_team="team"
    ).filter(col("roster_team").isin(TEAMS))
    split = when(col("number") % HOLDOUT_INTERVAL == 0, "test").otherwise("train")
    numbered_df = (
        Sequences.of(labeled_df, [], ["owner_id"]).with_position("number").rows
    )
    return numbered_df.select("owner_id", "roster_team", split.alias("split"))


def _build_owner_profiles(handovers_df: DataFrame, labeled_df: DataFrame) -> DataFrame:
    """Build each owner's ``profile``: the share of their leads per direction and partner kind."""
    partner_id = col("partner_id")
    kind_col = when(partner_id.isNull(), "nobody").otherwise(
        coalesce("partner_team", lit("other"))
    )
    # Exclude self-handovers, which would leak the owner's label into the features.
    lead_count = when(~partner_id.eqNullSafe(col("owner_id")), col("weight"))

    def compute_share(direction: str, partner_kind: str) -> Column:
        matching_count = when(
            (col("direction") == direction) & (kind_col == partner_kind), lead_count
        )
        return coalesce_zero(F.sum(matching_count) / F.sum(lead_count))

    shares = (
        compute_share(direction, partner_kind)
        for direction in _DIRECTIONS
        for partner_kind in _PARTNER_KINDS
    )
    return (
        lookup_parent_fields(
            handovers_df,
            "partner_id",
            labeled_df,
            "owner_id",
            partner_team="roster_team",
        )
        .groupBy("owner_id")
        .agg(array(*shares).alias("profile"))
    )


def _with_feature_vector(owners_df: DataFrame) -> DataFrame:
    return owners_df.withColumn("features", array_to_vector(col("profile")))
