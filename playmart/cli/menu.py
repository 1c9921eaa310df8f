"""Registries of the reports, delivery checks and streams that the CLI can run by name.

Arguments are injected by parameter name: ``events`` receives the staged events, ``songs`` the
staged catalogue, and so on. Other parameters can be set with ``--set``.
"""

from __future__ import annotations

from collections.abc import Callable

from playmart.analytics import (
    affinity,
    catalogue,
    charts,
    listeners,
    sessions,
    sketches,
    traffic,
)
from playmart.analytics.most_played import most_played_songs
from playmart.maintenance import dimensions
from playmart.matching import identities
from playmart.matching import songs as song_matching
from playmart.models import forecast, propensity, recommendations, scenes, segments
from playmart.quality import consistency, delivery, history, keys, rules, staged, tables
from playmart.streaming import errors, ingest, summaries, trending, visits


def _index_by_name(*functions: Callable) -> dict[str, Callable]:
    return {function.__name__: function for function in functions}


REPORTS = _index_by_name(
    most_played_songs,
    affinity.frequent_artist_sets,
    affinity.similar_artists,
    catalogue.artist_origin_grid,
    catalogue.plays_by_release_decade,
    catalogue.song_play_counts,
    catalogue.top_artists,
    charts.top_songs_by_location,
    charts.weekly_song_chart,
    consistency.star_consistency_check,
    dimensions.unique_artists,
    dimensions.user_level_history,
    forecast.forecast_hourly_plays,
    identities.artist_identity_groups,
    identities.attribute_logged_out_events,
    keys.dimension_link_check,
    keys.join_fanout_audit,
    keys.key_check,
    listeners.active_users,
    listeners.cohort_retention,
    listeners.upgrade_funnel,
    listeners.user_listening_summary,
    propensity.predict_lapse,
    propensity.predict_upgrade,
    recommendations.recommend_artists,
    recommendations.song_vectors,
    rules.value_rule_check,
    scenes.artist_communities,
    segments.listener_segments,
    sessions.page_transitions,
    sessions.session_summary,
    sessions.song_flow_rank,
    sessions.song_skip_rates,
    sketches.approx_artist_listeners,
    sketches.approx_heavy_songs,
    sketches.approx_session_quantiles,
    song_matching.match_near_titles,
    song_matching.match_normalized_songs,
    song_matching.missing_catalog_songs,
    song_matching.song_lookup,
    staged.column_profile,
    staged.daily_reconciliation,
    staged.hourly_volume_check,
    staged.session_gap_check,
    tables.count_check,
    tables.null_check,
    traffic.listening_cube,
    traffic.peak_concurrent_plays,
    traffic.platform_error_rates,
    traffic.plays_by_weekday_hour,
)

DELIVERY_CHECKS = _index_by_name(
    delivery.load_errors,
    delivery.raw_key_drift,
    history.delivery_null_drift,
    history.delivery_overlap,
)

STREAMS = _index_by_name(
    errors.stream_plays_before_errors,
    ingest.stream_dedupe_events,
    ingest.stream_load_events,
    ingest.stream_songplays,
    summaries.stream_current_users,
    summaries.stream_daily_null_check,
    summaries.stream_hourly_activity,
    trending.stream_trending_songs,
    visits.stream_user_visits,
)
