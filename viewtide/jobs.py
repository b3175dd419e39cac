"""Registry of the library's jobs, keyed by name."""

from viewtide.models import categories, forecast, inflation, segments, topics
from viewtide.plans import (
    catalog,
    collection,
    consumers,
    dashboard,
    documents,
    growth,
    history,
    indexes,
    members,
    messages,
    networks,
    polling,
    search,
    sketches,
    snapshots,
    state,
    summaries,
    windows,
)
from viewtide.streaming import (
    analytics,
    collector,
    landing,
    pairing,
    replay,
    store,
    tracking,
)

_JOBS = (
    collector.collect_snapshots,
    collection.failed_polls,
    collection.normalize_video_details,
    collection.duration_seconds,
    messages.parse_snapshots,
    messages.publish_snapshots,
    messages.reconcile_topics,
    messages.topic_inventory,
    members.message_schema_drift,
    consumers.consumer_lag,
    snapshots.flatten_snapshots,
    snapshots.enrich_with_channel,
    snapshots.ingest_lag,
    state.upsert_videos,
    state.upsert_channels,
    state.stale_overwrites,
    history.append_video_history,
    history.compact_video_history,
    history.videos_as_of,
    history.counter_deltas,
    history.hourly_counter_grid,
    windows.video_window_metrics,
    windows.channel_hourly,
    windows.channel_hourly_by_video,
    documents.load_video_stats,
    documents.load_channel_stats,
    documents.load_snapshot_documents,
    documents.normalize_timestamps,
    documents.prepare_video_documents,
    documents.prepare_channel_documents,
    indexes.sync_search_indexes,
    indexes.missing_documents,
    indexes.index_drift,
    indexes.repair_video_index,
    indexes.backfill_video_index,
    indexes.upsert_video_windows,
    indexes.upsert_channel_windows,
    search.analyze_titles,
    search.search_titles,
    search.search_keyword,
    search.search_ranked,
    search.discover_videos,
    search.search_term_performance,
    search.search_term_trends,
    dashboard.refresh_channel_dashboard,
    dashboard.channel_stats_range,
    dashboard.video_stats_range,
    dashboard.overview_by_hours,
    dashboard.top_channels,
    dashboard.engagement_series,
    dashboard.channel_options,
    dashboard.channel_drilldown,
    summaries.channel_engagement,
    summaries.video_trends,
    summaries.top_videos,
    summaries.engagement_histogram,
    growth.trending_videos,
    growth.view_spikes,
    growth.channel_daily_growth,
    growth.title_history,
    growth.retitle_effects,
    growth.views_by_age,
    growth.growth_curve_fit,
    catalog.tag_engagement,
    catalog.category_rollup,
    catalog.channel_top_videos,
    sketches.approx_tracked_counts,
    sketches.approx_engagement_quantiles,
    sketches.frequent_tags,
    networks.channel_communities,
    networks.tag_influence,
    polling.plan_next_polls,
    landing.land_snapshot_stream,
    store.store_snapshot_stream,
    store.read_topics_excluding,
    analytics.stream_video_analytics,
    analytics.stream_channel_analytics,
    analytics.stream_hourly_analytics,
    analytics.responses_to_top_channels,
    tracking.stream_drop_redeliveries,
    tracking.stream_newest_video_state,
    tracking.stream_sliding_growth,
    tracking.stream_tracking_sessions,
    tracking.stream_view_milestones,
    pairing.stream_channel_lookup,
    replay.stream_late_snapshots,
    replay.store_stream_restart,
    replay.collect_new_responses,
    forecast.forecast_first_day_views,
    categories.classify_video_category,
    segments.segment_channels,
    topics.title_topics,
    inflation.suspicious_engagement,
)

JOBS = {job.__name__: job for job in _JOBS}
