"""Tests for ML models and sketches: holdout metrics, error bounds and data leakage."""

import bisect
import itertools
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from crmloom.models.segments import SEGMENT_PROFILES
from crmloom.models.teams import TEAMS
from crmloom.queries import forecasts, lead_flow, models
from crmloom.queries import shared_sql as sql
from crmloom.queries.defaults import REPORTING_YEAR
from tests.odd_tables import make_edge_case_tables
from tests.support import to_multiset, run_duckdb_sql, write_tables


@pytest.fixture(params=["sample", "odd"])
def tables(request, data_root, odd_dir):
    """Return a data directory and whether it is large enough for model quality checks."""
    return (
        (str(data_root / "sf0.1"), True)
        if request.param == "sample"
        else (odd_dir, False)
    )


def roc_auc(labels, scores):
    labels = labels.astype(bool)
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_win_model_labels_and_metrics(spark, tables, output):
    data_dir, is_large = tables
    result_df = models.deal_win_model(spark, data_dir, output.path)
    labels_sql = f"""
        SELECT opportunity_id,
               CASE stage_name WHEN 'Closed Won' THEN true WHEN 'Closed Lost' THEN false END
        FROM opportunity WHERE {sql.IS_MAIN_RECORD_TYPE} AND close_date {sql.IN_FISCAL_YEAR}"""
    assert to_multiset(result_df.drop("win_probability")) == to_multiset(
        run_duckdb_sql(labels_sql, data_dir)
    )
    scored = result_df.toPandas()
    assert scored.win_probability.between(0, 1).all()
    if is_large:
        labeled = scored.dropna()
        auc = roc_auc(labeled.is_won, labeled.win_probability)
        assert auc >= 0.66
        assert labeled.win_probability.mean() == pytest.approx(
            labeled.is_won.mean(), abs=0.05
        )
        assert output.read("Deal Win Quality").first().roc_auc == pytest.approx(
            auc, abs=1e-3
        )


def test_scored_deal_stages_do_not_leak_into_win_model(spark, odd_dir, tmp_path):
    modified_tables = make_edge_case_tables(seed=1)
    for deal in modified_tables["opportunity"]:
        if deal["close_date"] and deal["close_date"] >= REPORTING_YEAR.start:
            deal["stage_name"] = "Closed Lost"
    baseline_df = models.deal_win_model(spark, odd_dir).drop("is_won")
    modified_df = models.deal_win_model(
        spark, write_tables(tmp_path, **modified_tables)
    ).drop("is_won")
    assert dict(baseline_df.collect()) == pytest.approx(dict(modified_df.collect()))


def test_followup_model_labels_and_metrics(spark, tables):
    data_dir, is_large = tables
    result_df = models.forecast_followup_model(spark, data_dir)
    labels_sql = f"""
        WITH {sql.WON_DEALS_CTE}
        SELECT opportunity_id, EXISTS (
            FROM forecast f WHERE f.account_id = won.account_id
            AND f.created_date >= close_date AND f.created_date < close_date + 90)
        FROM won"""
    assert to_multiset(result_df.drop("followup_probability")) == to_multiset(
        run_duckdb_sql(labels_sql, data_dir)
    )
    scored = result_df.toPandas()
    assert scored.followup_probability.between(0, 1).all()
    assert (
        not is_large
        or roc_auc(scored.was_followed, scored.followup_probability) >= 0.68
    )


def test_future_forecasts_do_not_leak_into_followup_model(spark, odd_dir, tmp_path):
    modified_tables = make_edge_case_tables(seed=1)
    modified_tables["forecast"] = [
        row
        for row in modified_tables["forecast"]
        if row["created_date"] and row["created_date"].date() < REPORTING_YEAR.as_of
    ]
    baseline_df = models.forecast_followup_model(spark, odd_dir)
    modified_df = models.forecast_followup_model(
        spark, write_tables(tmp_path, **modified_tables)
    )
    assert to_multiset(baseline_df.drop("followup_probability")) != to_multiset(
        modified_df.drop("followup_probability")
    )
    scores = [
        dict(df.drop("was_followed").collect()) for df in (baseline_df, modified_df)
    ]
    assert scores[0] == pytest.approx(scores[1])


def test_team_model_splits_and_accuracy(spark, tables, output):
    data_dir, is_large = tables
    result_df = models.owner_team_model(spark, data_dir, output.path)
    splits_sql = f"""
        WITH {sql.OWNER_CHANGES_CTE}, {sql.MEMBERS_CTE}
        SELECT owner_id, team, CASE WHEN team IS NULL THEN 'unknown'
            WHEN count(team) OVER (ORDER BY owner_id) % 5 = 0 THEN 'test' ELSE 'train' END
        FROM (SELECT old_value AS owner_id FROM changes UNION SELECT new_value FROM changes)
        LEFT JOIN members ON member_id = owner_id AND team IN {tuple(TEAMS)}
        WHERE owner_id IS NOT NULL"""
    assert to_multiset(result_df.drop("predicted_team")) == to_multiset(
        run_duckdb_sql(splits_sql, data_dir)
    )
    owners = result_df.toPandas()
    assert owners.predicted_team.isin(TEAMS).all()
    held_out = owners[owners.split == "test"]
    accuracy = (held_out.predicted_team == held_out.roster_team).mean()
    assert output.read("Owner Team Quality").first().accuracy == pytest.approx(accuracy)
    assert not is_large or accuracy >= 0.85


def test_held_out_labels_do_not_leak_into_team_model(spark, data_root, tmp_path):
    sample_dir = data_root / "sf0.01"
    baseline = (
        models.owner_team_model(spark, sample_dir).toPandas().set_index("owner_id")
    )
    held_out = baseline[baseline.split == "test"].roster_team
    roster = run_duckdb_sql("SELECT * FROM sales_members", sample_dir).to_pylist()
    for row in (row for row in roster if row["member_id"] in held_out):
        row["team"] = TEAMS[TEAMS.index(held_out[row["member_id"]]) - 1]
    history = run_duckdb_sql("SELECT * FROM lead_history", sample_dir).to_pylist()
    modified_dir = write_tables(tmp_path, sales_members=roster, lead_history=history)
    modified = (
        models.owner_team_model(spark, modified_dir).toPandas().set_index("owner_id")
    )
    assert len(held_out) and (modified.roster_team[held_out.index] != held_out).all()
    assert modified.predicted_team.to_dict() == baseline.predicted_team.to_dict()


def test_win_model_handles_extreme_ramp_up_values(spark, tmp_path):
    modified_tables = make_edge_case_tables(seed=1)
    for row, years in zip(
        modified_tables["opportunity"][::3], itertools.cycle([1e300, -1e300])
    ):
        row["ramp_up_years"] = years
    scored = models.deal_win_model(
        spark, write_tables(tmp_path, **modified_tables)
    ).toPandas()
    assert len(scored) and scored.win_probability.between(0, 1).all()


def test_segment_centroids_and_cluster_quality(spark, tables, output):
    data_dir, is_large = tables
    result = models.account_forecast_segments(spark, data_dir, output.path).toPandas()
    accounts = result.set_index("account_id").sort_index()
    forecast_rows = run_duckdb_sql(
        "SELECT account_id, product_family FROM forecast", data_dir
    ).to_pandas()
    counts = pd.crosstab(forecast_rows.account_id, forecast_rows.product_family)
    profiles = counts.div(counts.sum(axis=1), axis=0)
    centroids = profiles.groupby(accounts.segment).mean()
    distances = np.linalg.norm(
        profiles.values - centroids.loc[accounts.segment].values, axis=1
    )

    assert accounts.forecast_count.to_dict() == counts.sum(axis=1).to_dict()
    assert accounts.distance.values == pytest.approx(distances, abs=1e-9)
    for row in output.read(SEGMENT_PROFILES).collect():
        assert row.account_count == (accounts.segment == row.segment).sum()
        assert row.mean_profile == pytest.approx(centroids.loc[row.segment].to_dict())
    if is_large:
        min_distances = np.linalg.norm(
            profiles.values[:, None] - centroids.values, axis=2
        ).min(axis=1)
        assert set(accounts.segment) == set(range(5))
        assert (distances <= min_distances + 1e-9).mean() >= 0.95
        assert (distances**2).sum() <= 0.7 * (
            (profiles - profiles.mean()) ** 2
        ).values.sum()


def test_handover_pagerank_converges_to_fixed_point(spark, tables):
    data_dir, _ = tables
    scores = pd.Series(dict(lead_flow.owner_handover_rank(spark, data_dir).collect()))
    edges = run_duckdb_sql(
        f"""WITH {sql.OWNER_CHANGES_CTE} SELECT old_value, new_value, count(DISTINCT lead_id) AS leads
            FROM changes WHERE old_value <> new_value GROUP BY ALL""",
        data_dir,
    ).to_pandas()
    assert set(scores.index) == {*edges.old_value, *edges.new_value}
    edge_weights = edges.leads / edges.groupby("old_value").leads.transform("sum")
    inflow = (edge_weights * edges.old_value.map(scores)).groupby(edges.new_value).sum()
    dangling_share = scores.drop(edges.old_value.unique()).sum() / len(scores)
    next_scores = 0.15 / len(scores) + 0.85 * (
        inflow.reindex(scores.index, fill_value=0) + dangling_share
    )
    assert scores.values == pytest.approx(next_scores.values, abs=1e-11)
    assert scores.sum() == pytest.approx(1)


def test_approx_lead_counts_are_within_tolerance(spark, tables):
    data_dir, _ = tables
    exact_sql = f"""
        WITH {sql.TIMESTAMPED_CHANGES_CTE}
        SELECT new_value, year(created_date - INTERVAL 3 MONTH) AS year, count(DISTINCT lead_id)
        FROM timed WHERE new_value IS NOT NULL GROUP BY new_value, ROLLUP (year)"""
    exact_counts = {
        row[:2]: row[2] for row in to_multiset(run_duckdb_sql(exact_sql, data_dir))
    }
    approx_counts = {
        row[:2]: row[2]
        for row in to_multiset(lead_flow.approx_leads_per_owner(spark, data_dir))
    }
    assert approx_counts == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_approx_quantiles_are_observed_values_within_rank_error(spark, tables):
    data_dir, _ = tables
    amounts_by_group = defaultdict(list)
    forecasts_sql = "FROM forecast WHERE account_id IS NOT NULL AND amount IS NOT NULL ORDER BY amount"
    for row in run_duckdb_sql(forecasts_sql, data_dir).to_pylist():
        amounts_by_group[row["currency_iso_code"], row["product_family"]].append(
            row["amount"]
        )
    result = forecasts.approx_forecast_quantiles(spark, data_dir).collect()
    assert len(result) == len(amounts_by_group)
    for currency, family, count, min_amount, *estimates, max_amount in result:
        amounts = amounts_by_group[currency, family]
        assert (count, min_amount, max_amount) == (
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = amounts.index(estimate) + 1
            max_rank = bisect.bisect_right(amounts, estimate)
            tolerance = 0.001 * count + 1
            assert min_rank - tolerance <= quantile * count <= max_rank + tolerance
