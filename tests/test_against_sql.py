"""Each job against its SQL statement, run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import pytest

from helpers import assert_same_rows, data_dir, duck
from reelrank.plans import ranking, reports, trends, visits

CASES = [
    (ranking.top_movies, ranking.BEST_MOVIES_PER_GENRE_SQL),
    (ranking.top_movies_rounded, ranking.BEST_MOVIES_ROUNDED_RANK_SQL),
    (ranking.rank_movies_in_genre, ranking.EVERY_MOVIE_RANK_SQL),
    (ranking.top_movies_per_decade, ranking.BEST_MOVIES_PER_DECADE_SQL),
    (ranking.top_movies_by_market, ranking.BEST_MOVIES_PER_MARKET_SQL),
    (ranking.tied_rankings, ranking.TIED_RANKINGS_SQL),
    (ranking.most_rated_movies_per_genre, ranking.MOST_RATED_PER_GENRE_SQL),
    (ranking.genre_catalog, ranking.CATALOG_BY_TITLE_SQL),
    (ranking.top_movies_latest_ratings, ranking.BEST_MOVIES_LATEST_RATINGS_SQL),
    (ranking.movie_rating_means, ranking.MOVIE_MEANS_FROM_RATINGS_SQL),
    (ranking.movie_genre_rows, ranking.MOVIE_GENRE_ROWS_SQL),
    (ranking.parse_movie_titles, ranking.SPLIT_TITLES_SQL),
    (ranking.explode_movie_genres, ranking.RAW_GENRE_PIECES_SQL),
    (reports.genre_summary, reports.GENRE_SUMMARY_SQL),
    (reports.genre_year_summary, reports.GENRE_YEAR_SUMMARY_SQL),
    (reports.movie_rating_histogram, reports.RATING_VALUE_COUNTS_SQL),
    (reports.user_activity, reports.USER_ACTIVITY_SQL),
    (reports.user_genre_profile, reports.USER_GENRE_PROFILE_SQL),
    (reports.genre_pairs, reports.GENRE_PAIRS_SQL),
    (reports.ratings_by_month, reports.MONTHLY_RATINGS_SQL),
    (reports.user_retention, reports.USER_RETENTION_SQL),
    (visits.session_activity, visits.SESSION_ACTIVITY_SQL),
    (visits.movie_visit_funnel, visits.VISIT_FUNNEL_SQL),
    (visits.import_site_ratings, visits.RATINGS_GIVEN_ON_SITE_SQL),
    (trends.rating_bursts, trends.RATING_BURSTS_SQL),
    (trends.genre_chart_history, trends.MONTHLY_CHARTS_SQL),
    (trends.market_report, trends.MARKETS_SQL),
    (trends.title_suggestions, trends.TITLE_BEGINNINGS_SQL),
    (reports.movie_rating_stats, reports.RATING_SPREAD_SQL),
    (reports.movie_rating_trend, reports.RATING_TREND_SQL),
    (reports.unknown_movie_ratings, reports.UNKNOWN_MOVIE_RATINGS_SQL),
    (reports.unrated_movies, reports.UNRATED_MOVIES_SQL),
    (reports.duplicate_rating_rows, reports.REPEATED_RATING_ROWS_SQL),
    (reports.latest_user_ratings, reports.LATEST_RATING_PER_USER_MOVIE_SQL),
    (reports.genre_token_counts, reports.GENRE_TOKEN_USE_SQL),
    (reports.ratings_quality_report, reports.RATINGS_DEFECTS_SQL),
    (reports.movies_quality_report, reports.CATALOGUE_DEFECTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_its_sql(spark, scale, job, sql):
    folder = data_dir(scale)
    got = job(spark, folder).collect()
    expected = duck(folder).execute(sql).fetchall()
    assert_same_rows(got, expected)
