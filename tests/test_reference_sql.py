"""Every query that has reference SQL returns exactly the rows the SQL returns."""

import pytest

from compare import diff, duck
from courtside import feed_jobs, jobs
from courtside.reference_sql import ORACLES

JOB = {
    "extract_teams": jobs.extract_teams,
    "extract_players": jobs.extract_players,
    "extract_matches": jobs.extract_matches,
    "extract_scores": jobs.extract_scores,
    "extract_fouls": jobs.extract_fouls,
    "filter_audit_window": jobs.filter_audit_window_job,
    "filter_event_window": jobs.filter_event_window_job,
    "normalize_utc": jobs.normalize_utc,
    "fact_disposition": jobs.fact_disposition,
    "build_fact_anotacion": jobs.build_fact_anotacion,
    "build_fact_falta": jobs.build_fact_falta,
    "build_dim_tiempo": jobs.build_dim_tiempo,
    "check_time_rows": jobs.check_time_rows,
    "check_match_totals": jobs.check_match_totals,
    "check_players_per_team": jobs.check_players_per_team,
    "top_scorers": jobs.top_scorers,
    "team_fouls_30d": jobs.team_fouls_30d,
    "reconcile_counts": jobs.reconcile_counts_job,
    "reconcile_mismatch_total": jobs.reconcile_mismatch_total,
    "check_unique_keys": jobs.check_unique_keys,
    "check_foreign_keys": jobs.check_foreign_keys,
    "cdc_filter_ops": jobs.cdc_filter_ops,
    "cdc_dedupe_replays": jobs.cdc_dedupe_replays,
    "cdc_lsn_bounds": jobs.cdc_lsn_bounds,
    "cdc_net_changes": jobs.cdc_net_changes,
    "cdc_map_columns": jobs.cdc_map_columns,
    "cdc_read_range": jobs.cdc_read_range,
    "replication_lag": jobs.replication_lag,
    "stale_report_keys": jobs.stale_report_keys,
    "stamp_audit_columns": jobs.stamp_audit_columns,
    "stage_latest": jobs.stage_latest,
    "cdc_current_periods": jobs.cdc_current_periods,
    "cdc_enrich_players": jobs.cdc_enrich_players,
    "cdc_enrich_matches": jobs.cdc_enrich_matches,
    "lag_alerts": jobs.lag_alerts,
    "load_source_snapshot": jobs.load_source_snapshot,
    "check_column_rules": jobs.check_column_rules,
    "batch_full_load": jobs.batch_full_load,
    "soft_delete_dimension": jobs.soft_delete_dimension,
    "batch_range_load": jobs.batch_range_load,
    "batch_incremental_load": jobs.batch_incremental_load,
    "upsert_facts": jobs.upsert_facts,
    "cdc_checkpoints": jobs.cdc_checkpoints,
    "coerce_numeric": jobs.coerce_numeric,
    "current_source_rows": feed_jobs.current_source_rows,
    "live_scoreboard": feed_jobs.live_scoreboard,
    "stage_change_feed": feed_jobs.stage_change_feed,
    "player_team_history": feed_jobs.player_team_history,
    "season_standings": jobs.season_standings,
    "match_box_score": jobs.match_box_score,
    "unscored_periods": jobs.unscored_periods,
    "schedule_conflicts": jobs.schedule_conflicts,
}


def test_every_reference_statement_has_a_job():
    assert set(ORACLES) == set(JOB)


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_reference_sql(spark, sf001, name):
    cols, extra, missing = diff(JOB[name](spark, sf001), duck(sf001), ORACLES[name])
    assert not extra and not missing, (cols, list(extra)[:3], list(missing)[:3])


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    cols, extra, missing = diff(JOB[name](spark, odd), duck(odd), ORACLES[name])
    assert not extra and not missing, (cols, list(extra)[:3], list(missing)[:3])
