"""Command-line runner: ``python -m tessera <job> <data_dir> [--out DIR] [--show N]``.

The runner obtains its session by application name (``get_session``), so the
master and cluster settings come from ``spark-submit`` or the environment. A
job's result is written as Parquet to ``--out`` or printed.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tessera.ml import features, models, outlook
from tessera.plans import erasure, exchange, history, link_density, notes, pagecounts, ratings, snapshots, standing, videos, views
from tessera.session import get_session
from tessera.streaming import hourly_database, ingest, rating_upsert, view_jobs, word_count

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "note_top_words": notes.note_top_words_entry,
    "note_word_count": notes.note_word_count,
    "note_line_stats": notes.note_line_stats,
    "note_sentences": notes.note_sentences,
    "note_keywords": notes.note_keywords,
    "repeated_note_lines": notes.repeated_note_lines,
    "note_sample": notes.note_lines_keyed_sample,
    "pagecount_ingest": pagecounts.pagecount_ingest,
    "page_daily_views": pagecounts.page_daily_views,
    "top_pages_per_day": pagecounts.top_pages_per_day,
    "project_daily_rollup": pagecounts.project_daily_rollup,
    "page_trending": pagecounts.page_trending,
    "page_running_views": pagecounts.page_running_views,
    "project_hour_grid": pagecounts.project_hour_grid,
    "page_hour_anomalies": pagecounts.page_hour_anomalies,
    "pagecount_totals": pagecounts.pagecount_totals,
    "view_ingest": ingest.view_message_ingest,
    "hourly_views_database": hourly_database.hourly_views_database,
    "view_dedup": view_jobs.view_dedup_stream,
    "client_state": view_jobs.client_running_state,
    "client_sessions": views.client_sessions,
    "page_clickstream": views.page_clickstream,
    "client_history": history.client_history_store,
    "client_activity_top": views.client_activity_top,
    "view_action_funnel": views.view_action_funnel,
    "view_agent_families": views.view_agent_families,
    "view_error_counter": views.view_error_counter,
    "reconcile_dumps_and_stream": views.pagecount_vs_stream_reconcile,
    "current_ratings": rating_upsert.rating_stream_upsert,
    "note_word_stream": word_count.note_stream_word_count,
    "movie_rating_summary": ratings.movie_rating_summary,
    "movie_standing_history": standing.movie_standing_history,
    "member_erasure": erasure.member_erasure,
    "member_return_prediction": outlook.member_return_prediction,
    "page_view_forecast": outlook.page_view_forecast,
    "video_neighbour_density": link_density.video_neighbour_density,
    "movie_top_rated": ratings.movie_top_rated,
    "rater_cohorts": ratings.rater_monthly_cohorts,
    "genre_decade_report": ratings.genre_decade_sql,
    "video_related_edges": videos.video_related_edges,
    "category_view_stats": videos.category_view_stats,
    "video_snapshots": snapshots.video_snapshot_upsert,
    "ratings_csv_round_trip": exchange.ratings_csv_io,
    "raters_jdbc_export": exchange.raters_jdbc_export,
    "rating_features": features.rating_features,
    "movie_recommendations": models.movie_recommendations,
    "recommender_model_selection": models.recommender_model_selection,
    "video_clusters": models.video_clusters,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tessera", description=__doc__)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_dir", help="folder holding <table>.parquet data sets")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)
    spark = get_session(f"tessera-{args.job}")
    result = JOBS[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
