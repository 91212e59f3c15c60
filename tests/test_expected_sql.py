"""Every query with an exact result against its expected-result SQL, on sf0.01 and the odd tables."""

from __future__ import annotations

import os

import pytest

from tests.oracle import compare
from lakeforge.plans import (accidents, accidents_sql, apps, apps_sql, artists, artists_sql, books, books_sql, box_office, box_office_sql,
                             extraction, extraction_sql, film_reports, films, films_sql, names, names_sql, rentals,
                             rentals_sql, snapshots, snapshots_sql, store, store_sql)

CASES = [
    (film_reports.similar_titles, films_sql.SIMILAR_TITLES_SQL),
    (film_reports.executive_report, films_sql.EXECUTIVE_REPORT_SQL),
    (films.model_exclusions, films_sql.MODEL_EXCLUSIONS_SQL),
    (artists.artist_known_titles, artists_sql.ARTIST_KNOWN_TITLES_SQL),
    (artists.artist_identities, artists_sql.ARTIST_IDENTITIES_SQL),
    (artists.cast_track_record, artists_sql.CAST_TRACK_RECORD_SQL),
    (extraction.extraction_retry_plan, extraction_sql.EXTRACTION_RETRY_PLAN_SQL),
    (rentals.fleet_utilisation, rentals_sql.FLEET_UTILISATION_SQL),
    (snapshots.sales_restatements, snapshots_sql.SALES_RESTATEMENTS_SQL),
    (rentals.rental_star, rentals_sql.RENTAL_STAR_SQL),
    (film_reports.language_performance, films_sql.LANGUAGE_PERFORMANCE_SQL),
    (film_reports.artist_career_span, films_sql.ARTIST_CAREER_SPAN_SQL),
    (film_reports.niche_films, films_sql.NICHE_FILMS_SQL),
    (film_reports.genre_decade_matrix, films_sql.GENRE_DECADE_MATRIX_SQL),
    (film_reports.franchise_timeline, films_sql.FRANCHISE_TIMELINE_SQL),
    (extraction.listing_coverage, extraction_sql.LISTING_COVERAGE_SQL),
    (extraction.listing_page_items, extraction_sql.LISTING_PAGE_ITEMS_SQL),
    (extraction.detail_lookup, extraction_sql.DETAIL_LOOKUP_SQL),
    (extraction.extraction_period_grid, extraction_sql.EXTRACTION_PERIOD_GRID_SQL),
    (extraction.details_batched_export, extraction_sql.DETAILS_BATCHED_EXPORT_SQL),
    (extraction.records_per_file_rollup, extraction_sql.RECORDS_PER_FILE_ROLLUP_SQL),
    (extraction.raw_details_landing, extraction_sql.RAW_DETAILS_LANDING_SQL),
    (snapshots.sales_snapshot_summary, snapshots_sql.SALES_SNAPSHOT_SUMMARY_SQL),
    (apps.app_catalog_clean, apps_sql.APP_CATALOG_CLEAN_SQL),
    (apps.incomplete_app_rows, apps_sql.INCOMPLETE_APP_ROWS_SQL),
    (apps.app_top_installs, apps_sql.APP_TOP_INSTALLS_SQL),
    (apps.app_category_mix, apps_sql.APP_CATEGORY_MIX_SQL),
    (apps.app_dearest, apps_sql.APP_DEAREST_SQL),
    (apps.app_most_versions, apps_sql.APP_MOST_VERSIONS_SQL),
    (apps.app_top_reviews, apps_sql.APP_TOP_REVIEWS_SQL),
    (apps.app_mature_count, apps_sql.APP_MATURE_COUNT_SQL),
    (apps.above_average_apps, apps_sql.ABOVE_AVERAGE_APPS_SQL),
    (books.books_after_2014, books_sql.BOOKS_AFTER_2014_SQL),
    (books.dearest_books, books_sql.DEAREST_BOOKS_SQL),
    (books.books_per_publisher_location, books_sql.BOOKS_PER_PUBLISHER_LOCATION_SQL),
    (books.books_per_author, books_sql.BOOKS_PER_AUTHOR_SQL),
    (books.most_published_author, books_sql.MOST_PUBLISHED_AUTHOR_SQL),
    (books.authors_outside_states, books_sql.AUTHORS_OUTSIDE_STATES_SQL),
    (books.largest_publishers, books_sql.LARGEST_PUBLISHERS_SQL),
    (box_office.actor_lines_quarantine, box_office_sql.ACTOR_LINES_QUARANTINE_SQL),
    (box_office.most_prolific_actors, box_office_sql.MOST_PROLIFIC_ACTORS_SQL),
    (box_office.mean_top_gross, box_office_sql.MEAN_TOP_GROSS_SQL),
    (box_office.best_average_actor, box_office_sql.BEST_AVERAGE_ACTOR_SQL),
    (box_office.top_film_frequency, box_office_sql.TOP_FILM_FREQUENCY_SQL),
    (box_office.actor_gross_report, box_office_sql.ACTOR_GROSS_REPORT_SQL),
    (names.name_registry_report, names_sql.NAME_REGISTRY_REPORT_SQL),
    (names.top_name_per_sex, names_sql.TOP_NAME_PER_SEX_SQL),
    (names.first_years_totals, names_sql.FIRST_YEARS_TOTALS_SQL),
    (names.top_names_per_decade, names_sql.TOP_NAMES_PER_DECADE_SQL),
    (names.rarest_names_of_year, names_sql.RAREST_NAMES_OF_YEAR_SQL),
    (accidents.accident_indicators, accidents_sql.ACCIDENT_INDICATORS_SQL),
    (accidents.accident_sex_split, accidents_sql.ACCIDENT_SEX_SPLIT_SQL),
    (accidents.accident_age_stats, accidents_sql.ACCIDENT_AGE_STATS_SQL),
    (store.sales_per_seller, store_sql.SALES_PER_SELLER_SQL),
    (store.sellers_without_sales, store_sql.SELLERS_WITHOUT_SALES_SQL),
    (store.best_selling_product_in_range, store_sql.BEST_SELLING_PRODUCT_IN_RANGE_SQL),
    (store.seller_commission, store_sql.SELLER_COMMISSION_SQL),
    (store.top_spending_customer, store_sql.TOP_SPENDING_CUSTOMER_SQL),
    (store.lowest_seller_dependents, store_sql.LOWEST_SELLER_DEPENDENTS_SQL),
    (store.least_sold_products_by_channel, store_sql.LEAST_SOLD_PRODUCTS_BY_CHANNEL_SQL),
    (store.mean_spend_per_state, store_sql.MEAN_SPEND_PER_STATE_SQL),
    (store.soft_deleted_sales, store_sql.SOFT_DELETED_SALES_SQL),
    (store.mean_quantity_state_product, store_sql.MEAN_QUANTITY_STATE_PRODUCT_SQL),
    (store.sales_entity_split, store_sql.SALES_ENTITY_SPLIT_SQL),
    (store.top_even_quantities, store_sql.TOP_EVEN_QUANTITIES_SQL),
    (store.repeat_customers_two_years, store_sql.REPEAT_CUSTOMERS_TWO_YEARS_SQL),
    (films.trusted_credits, films_sql.TRUSTED_CREDITS_SQL),
    (films.trusted_details, films_sql.TRUSTED_DETAILS_SQL),
    (films.flattened_details_export, films_sql.FLATTENED_DETAILS_SQL),
    (films.explode_key_loss, films_sql.EXPLODE_KEY_LOSS_SQL),
    (films.galaxy_model, films_sql.GALAXY_FACT_SQL),
    (films.artist_dimension, films_sql.ARTIST_DIMENSION_SQL),
    (films.franchise_dimension, films_sql.FRANCHISE_DIMENSION_SQL),
    (films.details_dimension, films_sql.DETAILS_DIMENSION_SQL),
    (films.genre_bridge, films_sql.GENRE_BRIDGE_SQL),
    (films.country_bridge, films_sql.COUNTRY_BRIDGE_SQL),
    (films.company_bridge, films_sql.COMPANY_BRIDGE_SQL),
    (films.artist_bridge, films_sql.ARTIST_BRIDGE_SQL),
    (films.model_count_gate, films_sql.MODEL_COUNT_GATE_SQL),
    (film_reports.top_voted_titles, films_sql.TOP_VOTED_TITLES_SQL),
    (film_reports.top_rated_titles, films_sql.TOP_RATED_TITLES_SQL),
    (film_reports.recurring_artists, films_sql.RECURRING_ARTISTS_SQL),
    (film_reports.profitable_top_titles, films_sql.PROFITABLE_TOP_TITLES_SQL),
    (film_reports.fact_profile, films_sql.FACT_PROFILE_SQL),
    (film_reports.rating_outliers, films_sql.RATING_OUTLIERS_SQL),
    (film_reports.star_fanout_audit, films_sql.STAR_FANOUT_AUDIT_SQL),
    (films.overview_word_count, films_sql.OVERVIEW_WORD_COUNT_SQL),
    (films.title_fingerprints, films_sql.TITLE_FINGERPRINTS_SQL),
    (films.artist_top_three_ratings, films_sql.ARTIST_TOP_THREE_RATINGS_SQL),
    (film_reports.roi_by_genre, films_sql.ROI_BY_GENRE_SQL),
    (film_reports.revenue_by_genre_pair, films_sql.REVENUE_BY_GENRE_PAIR_SQL),
    (film_reports.roi_by_budget_band, films_sql.ROI_BY_BUDGET_BAND_SQL),
    (film_reports.popularity_rating_correlation, films_sql.POPULARITY_RATING_CORRELATION_SQL),
    (film_reports.reception_by_genre, films_sql.RECEPTION_BY_GENRE_SQL),
    (film_reports.franchise_vs_standalone, films_sql.FRANCHISE_VS_STANDALONE_SQL),
    (film_reports.franchise_release_gaps, films_sql.FRANCHISE_RELEASE_GAPS_SQL),
    (film_reports.period_trends, films_sql.PERIOD_TRENDS_SQL),
    (film_reports.country_performance, films_sql.COUNTRY_PERFORMANCE_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{request.param} tables not present")
    return path


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_expected_sql(spark, root, query, sql):
    ok, message = compare(query(spark, root), sql, root)
    assert ok, message
