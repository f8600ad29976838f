"""Cluster accounts by the mix of product families in their forecasts."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    lit,
    map_from_arrays,
    map_from_entries,
    map_values,
    sqrt,
    struct,
    transform,
    zip_with,
)

from crmloom.functions.columns import coalesce_zero
from crmloom.operators.reshape import get_pivot_values
from crmloom.plans.extracts import has_account
from crmloom.sources.scratch import materialize
from crmloom.sources.tables import TableFolder

SEGMENT_PROFILES = "Segment Profiles"


def segment_accounts(
    forecasts_df: DataFrame, output: TableFolder, num_segments: int = 5
) -> DataFrame:
    """Assign each account a k-means ``segment`` and its ``distance`` from the segment centroid.

    An account's profile is the share of its forecasts in each product family. The size and mean
    profile of each segment are written to ``Segment Profiles``.
    """
    counts_df = materialize(
        forecasts_df.filter(has_account() & col("product_family").isNotNull())
        .groupBy("account_id", "product_family")
        .count(),
        "families",
    )
    family_names = get_pivot_values(counts_df, "product_family")
    families = lit(family_names).cast("array<string>")
    accounts_df = counts_df.groupBy("account_id").agg(
        F.sum("count").alias("forecast_count"),
        map_from_entries(collect_list(struct("product_family", "count"))).alias(
            "counts"
        ),
    )
    profile = transform(
        families,
        lambda family: coalesce_zero(col("counts")[family]) / col("forecast_count"),
    )
    profiles_df = materialize(
        accounts_df.withColumn("profile", profile).drop("counts"), "profiles"
    )
    features_df = profiles_df.withColumn("features", array_to_vector(col("profile")))
    if family_names:
        model = KMeans(k=num_segments, predictionCol="segment", seed=0).fit(features_df)
        clustered_df = model.transform(features_df)
    else:
        clustered_df = features_df.withColumn("segment", lit(0))

    # Recompute the centroids, since the fitted ones lag one iteration behind the final assignment.
    mean_profile = map_from_arrays(
        families, vector_to_array(Summarizer.mean(col("features")))
    )
    table = output.table(SEGMENT_PROFILES)
    table.replace(
        clustered_df.groupBy("segment").agg(
            count("*").alias("account_count"), mean_profile.alias("mean_profile")
        )
    )
    centroid = map_values("mean_profile")
    squared_diffs = zip_with(
        "profile", centroid, lambda share, mean_share: (share - mean_share) ** 2
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return clustered_df.join(table.read(), "segment").select(
        "account_id", "forecast_count", "segment", distance.alias("distance")
    )
