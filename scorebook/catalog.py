"""Registry of the jobs and queries that can be run by name."""

from scorebook.plans import (
    acquire,
    adhoc,
    audits,
    corrections,
    dashboard,
    estimates,
    forecasts,
    load,
    people,
    ratings,
    rebuild,
    records,
    refresh,
    repair,
    reports,
    stages,
    transform,
)
from scorebook.streaming import archives, balls, documents

JOBS = {
    job.__name__: job
    for job in (
        acquire.extract_links,
        acquire.select_download_links,
        acquire.pending_downloads,
        acquire.expand_archives,
        acquire.unpack_archive_folder,
        acquire.acquire_archives,
        transform.ingest_match_folder,
        transform.validate_match_files,
        transform.flatten_matches,
        transform.flatten_deliveries,
        transform.flatten_wickets,
        transform.match_file_history,
        transform.transform_match_files,
        repair.route_formats,
        repair.impute_city,
        repair.impute_event_name,
        repair.impute_result,
        repair.fill_match_numbers,
        repair.dropped_matches,
        repair.repair_matches,
        rebuild.rebuild_from_archives,
        refresh.refresh_from_archives,
        stages.run_all_stages,
        load.load_csv_tables,
        load.load_csv_folder,
        load.scan_match_csv,
        load.export_csv_tables,
        load.bucket_warehouse,
        load.publish_to_database,
        load.load_csv_to_database,
        corrections.preview_corrections,
        corrections.upsert_match_headers,
        corrections.replace_match_deliveries,
        corrections.refresh_season_totals,
        adhoc.sql_over_tables,
        reports.top_odi_batsmen,
        reports.top_t20_bowlers,
        reports.test_team_win_percentage,
        reports.outcome_distribution,
        reports.odi_avg_margin,
        reports.odi_top_batsmen_trend,
        reports.test_wins_by_season,
        reports.t20_toss_vs_outcome,
        reports.odi_margin_distribution,
        reports.odi_margin_density,
        reports.top_venues,
        reports.top_t20_winners,
        reports.odi_pom_frequency,
        reports.test_overs_distribution,
        reports.test_overs_density,
        reports.t20_scatter,
        reports.odi_deliveries_trend,
        reports.test_best_economy,
        reports.odi_toss_winner,
        reports.t20_outcome_trends,
        reports.top_cities,
        reports.odi_correlation_heatmap,
        reports.run_all_reports,
        dashboard.union_formats,
        dashboard.format_deliveries,
        dashboard.dashboard_cube,
        dashboard.match_scorecards,
        records.batting_careers,
        records.bowling_careers,
        records.fielding_dismissals,
        records.batter_bowler_matchups,
        records.batter_form,
        records.season_leaders,
        records.innings_progress,
        records.partnerships,
        records.team_run_milestones,
        records.venue_scoring,
        records.team_season_records,
        records.head_to_head,
        records.toss_advantage,
        records.team_win_streaks,
        audits.missing_field_profile,
        audits.reconcile_matches_deliveries,
        audits.verify_match_results,
        audits.quarantine_deliveries,
        estimates.approx_distinct_players,
        estimates.approx_innings_quantiles,
        estimates.approx_frequent_batters,
        estimates.sample_matches,
        people.player_name_variants,
        people.resolve_player_identities,
        people.identify_squad_players,
        people.results_with_and_without,
        people.partnership_groups,
        people.similar_batters,
        people.batter_style_clusters,
        ratings.team_strength,
        ratings.team_elo,
        ratings.player_dismissal_rank,
        forecasts.chase_win_probability,
        forecasts.projected_innings_total,
        forecasts.predict_match_winner,
        documents.stream_ingest_match_files,
        documents.stream_latest_matches,
        documents.stream_daily_arrivals,
        archives.stream_unpack_archives,
        balls.stream_odi_batter_totals,
        balls.stream_innings_scores,
    )
}
