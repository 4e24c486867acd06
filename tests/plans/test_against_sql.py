"""Compare each report expressible in SQL with its reference query on the sample tables."""

import pytest

from tallyard.plans.buildings import queries as buildings
from tallyard.plans.buildings import sql as buildings_sql
from tallyard.plans.candidates import queries as candidates
from tallyard.plans.candidates import sql as candidates_sql
from tallyard.plans.inputs import queries as inputs
from tallyard.plans.inputs import sql as inputs_sql
from tallyard.plans.listings import queries as listings
from tallyard.plans.listings import sql as listings_sql
from tallyard.plans.market import queries as market
from tallyard.plans.market import sql as market_sql
from tallyard.plans.sensors import queries as sensors
from tallyard.plans.sensors import sql as sensors_sql
from tests.support import assert_matches_sql

STATEMENTS = {
    inputs.column_profile: inputs_sql.COLUMN_PROFILE,
    candidates.candidate_preview: candidates_sql.FIRST_APPLICANTS,
    candidates.candidate_cleaning_report: candidates_sql.MISSING_VALUES_BY_STAGE,
    candidates.candidate_null_audit: candidates_sql.NULL_AUDIT,
    candidates.fill_company_size_no_experience: candidates_sql.SIZE_ZERO_WITHOUT_EXPERIENCE,
    candidates.candidate_value_shares: candidates_sql.VALUE_SHARES,
    candidates.candidate_category_levels: candidates_sql.CATEGORY_LEVELS,
    market.market_summary: market_sql.MARKET_REPORT,
    market.merge_home_feeds: market_sql.MERGED_HOMES,
    market.home_feed_validation: market_sql.FEED_OUTCOMES,
    market.mean_price_by_region: market_sql.MEAN_PRICE_BY_REGION,
    market.home_price_histogram: market_sql.PRICE_HISTOGRAM,
    market.home_area_box_stats: market_sql.AREA_BOX_STATS,
    market.home_area_outliers: market_sql.AREA_OUTLIERS,
    market.state_area_price_correlation: market_sql.STATE_CORRELATIONS,
    market.state_price_area_points: market_sql.STATE_POINTS,
    market.home_price_map_cells: market_sql.PRICE_MAP_CELLS,
    market.home_rows_prefix: market_sql.FIRST_HOMES,
    listings.prepare_listings: listings_sql.PREPARED_LISTINGS,
    listings.encode_scoring_apartments: listings_sql.ENCODED_APARTMENTS,
    listings.listing_trim_report: listings_sql.TRIM_REPORT,
    listings.listing_sparse_columns: listings_sql.SPARSE_COLUMNS,
    listings.listing_price_histogram: listings_sql.PRICE_HISTOGRAM,
    listings.listing_price_map_cells: listings_sql.PRICE_MAP_CELLS,
    listings.infer_listing_file_schemas: listings_sql.FILE_SCHEMAS,
    sensors.readings_per_site: sensors_sql.READINGS_PER_SITE,
    sensors.readings_per_measurement: sensors_sql.READINGS_PER_MEASUREMENT,
    sensors.site_readings_extract: sensors_sql.SITE_EXTRACT,
    sensors.resample_all_measurements: sensors_sql.HOURLY_MEASUREMENTS,
    sensors.prepare_series: sensors_sql.HOURLY_SERIES,
    sensors.series_rolling_week: sensors_sql.WEEKLY_ROLLING_MEAN,
    sensors.series_lag_matrix: sensors_sql.LAG_MATRIX,
    sensors.series_split_baseline: sensors_sql.SPLIT_BASELINE,
    sensors.series_acf: sensors_sql.AUTOCORRELATION,
    sensors.holdout_hour_readings: sensors_sql.HOLDOUT_READINGS,
    buildings.district_counts: buildings_sql.DISTRICT_SIZES,
    buildings.building_join_validation: buildings_sql.JOIN_VALIDATION,
    buildings.building_survey_sql: buildings_sql.GRADED_STRUCTURES,
    buildings.prepare_buildings: buildings_sql.FOCUS_BUILDINGS,
    buildings.prepare_all_districts: buildings_sql.LABELLED_BUILDINGS,
    buildings.damage_class_balance: buildings_sql.CLASS_BALANCE,
    buildings.plinth_area_box_stats: buildings_sql.PLINTH_BOX_STATS,
    buildings.roof_damage_rates: buildings_sql.ROOF_RATES,
    buildings.building_ordinal_codes: buildings_sql.ORDINAL_CODES,
    buildings.encode_scoring_buildings: buildings_sql.ENCODED_BUILDINGS,
}


@pytest.mark.parametrize("query", STATEMENTS, ids=lambda query: query.__name__)
def test_report_matches_reference_sql(spark, data_dir, duck, query):
    assert_matches_sql(query(spark, data_dir), duck, STATEMENTS[query])
