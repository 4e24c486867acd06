import math
from types import SimpleNamespace

import numpy as np
import pytest

from tallyard.functions.numeric import is_finite
from tallyard.models.linear import LinearModel
from tallyard.plans.listings import jobs, pricing, queries, sql
from tallyard.plans.listings.incremental import ListingStore
from tallyard.plans.listings.preparation import (
    AREA,
    FILE,
    PREPARED_SCHEMA,
    PRICE,
    Market,
    is_in_market,
)
from tallyard.sources.schemas import APARTMENT_LISTINGS, APARTMENT_SCORING
from tallyard.sources.tables import read_input, read_table
from tests import brute_force
from tests.support import (
    Stopped,
    assert_near_quantile,
    assert_rows_equal,
    make_records_df,
    collect_sorted_rows,
    stop_before_publishing,
    write_parquet_input,
)

DEFAULT_LISTING = {
    FILE: "mexico-city-1.csv",
    "property_type": "apartment",
    "place_with_parent_names": "|Tlalpan|Distrito Federal|",
    "lat_lon": "19.3,-99.1",
    PRICE: 50_000.0,
    AREA: 60.0,
}
OTHER_FILE = {FILE: "mexico-city-2.csv"}


def listings(spark, *overrides):
    return make_records_df(spark, APARTMENT_LISTINGS, DEFAULT_LISTING, *overrides)


@pytest.fixture(scope="module")
def dense(duck):
    """Fit a reference price model on a dense design matrix of the sample listings."""
    columns = ", ".join(pricing.FEATURES.names)
    rows = duck.sql(
        f"SELECT {columns}, {PRICE} FROM ({sql.PREPARED_LISTINGS})"
    ).fetchall()
    encoder = brute_force.DesignMatrixEncoder([row[:4] for row in rows], 3)
    prices = np.array([row[4] for row in rows])
    weights = brute_force.ridge(encoder.matrix(rows), prices)
    terms = zip(encoder.terms(pricing.FEATURES.names), weights.tolist(), strict=True)
    intercept, *coefficients = [(*term, weight) for term, weight in terms]
    return SimpleNamespace(
        rows=rows,
        prices=prices,
        predict=lambda rows: encoder.matrix(rows) @ weights,
        intercept=intercept,
        weakest_first=sorted(coefficients, key=lambda term: abs(term[2])),
    )


def test_predictions(spark, data_dir, duck, dense):
    apartments = duck.sql("FROM apartment_scoring").fetchall()
    prices = dense.predict([row[1:] for row in apartments])
    expected = [(row[0], price) for row, price in zip(apartments, prices, strict=True)]
    assert_rows_equal(queries.price_model(spark, data_dir), expected)


def test_ranked_coefficients(spark, data_dir, dense):
    ranked = [(*term, rank) for rank, term in enumerate(dense.weakest_first, 1)]
    assert_rows_equal(
        queries.price_coefficients(spark, data_dir),
        [(*dense.intercept, None), *ranked],
        1e-6,
    )


def test_top_features(spark, data_dir, dense):
    rankings = {"weakest": dense.weakest_first, "strongest": dense.weakest_first[::-1]}
    expected = [
        (side, feature, level, rank, weight)
        for side, terms in rankings.items()
        for rank, (feature, level, weight) in enumerate(terms[:10], 1)
    ]
    assert_rows_equal(queries.price_top_features(spark, data_dir), expected, 1e-6)


def test_errors_by_borough(spark, data_dir, dense):
    prices = dense.prices
    metrics = np.column_stack(
        [prices, abs(prices - prices.mean()), abs(prices - dense.predict(dense.rows))]
    )
    by_borough = brute_force.group_by_first_column(
        (row[3], *values) for row, values in zip(dense.rows, metrics, strict=True)
    )
    expected = [
        ("borough", name, len(rows), *np.mean(rows, axis=0))
        for name, rows in by_borough.items()
    ]
    expected.append(("all", None, len(prices), *metrics.mean(axis=0)))
    assert_rows_equal(queries.price_model_vs_baseline(spark, data_dir), expected)


def test_approximate_trim(spark, data_dir):
    matched_df = read_input(spark, data_dir, "apartment_listings").filter(
        is_in_market()
    )
    by_file = brute_force.group_by_first_column(
        collect_sorted_rows(matched_df.filter(is_finite(AREA)), FILE, AREA)
    )
    report = collect_sorted_rows(queries.approx_listing_trim(spark, data_dir))
    exact_df = queries.listing_trim_report(spark, data_dir).filter(
        "area_low IS NOT NULL"
    )
    assert [row[:1] for row in report] == collect_sorted_rows(exact_df, FILE)
    for name, rows_matched, low, high, rows_kept in report:
        areas = np.ravel(by_file[name])
        assert (rows_matched, rows_kept) == (
            len(areas),
            ((low <= areas) & (areas <= high)).sum(),
        )
        assert_near_quantile(low, areas, 0.1)
        assert_near_quantile(high, areas, 0.9)


def test_approximate_cardinalities(spark, data_dir, duck):
    estimates = collect_sorted_rows(queries.approx_listing_cardinality(spark, data_dir))
    assert len(estimates) == len(APARTMENT_LISTINGS) - 1
    for name, non_null_count, estimate in estimates:
        column = duck.sql(f"SELECT {name} FROM apartment_listings").fetchall()
        values = [value for (value,) in column if value is not None and value == value]
        assert non_null_count == len(values)
        assert estimate == pytest.approx(len(set(values)), rel=0.05, abs=2)


def test_scatter_sample_is_uniform_subset_of_prepared_listings(spark, data_dir, duck):
    sample_df = queries.listing_scatter_sample(spark, data_dir)
    sampled_rows = set(collect_sorted_rows(sample_df))
    all_rows = duck.sql(
        f"SELECT {', '.join(sample_df.columns)} FROM ({sql.PREPARED_LISTINGS})"
    ).fetchall()
    assert sampled_rows <= set(all_rows)
    assert len(sampled_rows) == min(len(all_rows), queries.SAMPLE_SIZE)
    for decile in np.array_split([row in sampled_rows for row in sorted(all_rows)], 10):
        assert (
            abs(decile.sum() - len(sampled_rows) / 10)
            <= 1.5 * math.sqrt(len(sampled_rows)) + 1
        )


def test_columns_sparse_in_every_file_are_not_written(spark, tmp_path):
    raw_df = listings(spark, {"rooms": 2.0, "expenses": math.inf}, OTHER_FILE)
    prepared_df = jobs.run_preparation(
        spark, write_parquet_input(raw_df, tmp_path / "raw"), str(tmp_path)
    )
    assert prepared_df.columns == PREPARED_SCHEMA.names
    dropped_columns = set(PREPARED_SCHEMA.names) - set(
        read_table(spark, f"{tmp_path}/listings").columns
    )
    assert dropped_columns == {"surface_total_in_m2", "floor_no", "expenses"}


def test_pricing_job_writes_reloadable_model_and_reports(spark, tmp_path):
    raw_path = write_parquet_input(
        listings(spark, {PRICE: 40_000.0}, {PRICE: 60_000.0}), tmp_path / "raw"
    )
    apartments_df = make_records_df(spark, APARTMENT_SCORING, {}, {"borough": "unseen"})
    predictions_df = jobs.run_pricing(
        spark,
        raw_path,
        write_parquet_input(apartments_df, tmp_path / "new"),
        str(tmp_path),
    )
    reloaded_model = LinearModel.load(spark, f"{tmp_path}/model")
    assert_rows_equal(predictions_df, [(1, 50_000.0)])
    assert_rows_equal(
        pricing.predict_prices(reloaded_model, apartments_df), [(1, 50_000.0)]
    )
    assert collect_sorted_rows(read_table(spark, f"{tmp_path}/baseline")) == [
        (50_000, 10_000)
    ]
    row_counts = {
        "coefficients": 5,
        "price_histogram": 10,
        "price_by_area": 2,
        "price_by_location": 1,
    }
    assert {
        name: read_table(spark, f"{tmp_path}/{name}").count() for name in row_counts
    } == row_counts
    with pytest.raises(ValueError, match="lacks the columns: lat"):
        jobs.run_pricing(
            spark,
            raw_path,
            write_parquet_input(apartments_df.drop("lat"), tmp_path / "bad"),
            str(tmp_path),
        )


def test_pricing_from_csv_files(spark, tmp_path):
    place = "|Tlalpan|Distrito Federal|"
    csv_prefix = (
        f"property_type,place_with_parent_names,{PRICE},{AREA}\napartment,{place},"
    )
    # The malformed line is synthetic test data.
    files = {
        "mexico-city-1.csv": f"{csv_prefix}40000,60\napartment,{place},ask,60\n",
        "mexico-city-2.csv": f"{AREA},{PRICE},place_with_parent_names,property_type\n"
        f"60,60000,{place},apartment\n",
        "mexico-city-latest.csv": f"{csv_prefix}1,60\n",
        "mexico-city-3.csv.bak": f"{csv_prefix}1,60\n",
    }
    (tmp_path / "in").mkdir()
    for name, text in files.items():
        (tmp_path / "in" / name).write_text(text)
    (tmp_path / "new.csv").write_text(f"{AREA},lat,lon,borough\n60,NA,,Tlalpan\n")
    predictions_df = jobs.run_pricing_from_files(
        spark, f"{tmp_path}/in", f"{tmp_path}/new.csv", str(tmp_path)
    )
    assert_rows_equal(predictions_df, [(1, 50_000.0, 2)])
    quarantine = collect_sorted_rows(
        read_table(spark, f"{tmp_path}/quarantine"), "file_name", "reason"
    )
    assert quarantine == [("mexico-city-1.csv", f"{PRICE} is not a number")]


def test_redelivered_file_replaces_its_rows_after_interrupted_write(spark, tmp_path):
    store = ListingStore(spark, str(tmp_path))
    initial_df = listings(spark, {}, {}, OTHER_FILE, {FILE: "mexico-city-3.csv"})
    store.add(initial_df, "monday")
    redelivered_df = listings(
        spark, {PRICE: 1.0}, {FILE: "mexico-city-3.csv", "property_type": "house"}
    )
    with stop_before_publishing("loaded_files"), pytest.raises(Stopped):
        store.add(redelivered_df, "tuesday")
    assert store.read().count() == 4

    jobs.run_delivery(
        spark,
        write_parquet_input(redelivered_df, tmp_path / "again"),
        str(tmp_path),
        "tuesday",
    )
    store.add(initial_df, "monday")
    assert collect_sorted_rows(store.read(), FILE, PRICE) == [
        ("mexico-city-1.csv", 1),
        ("mexico-city-2.csv", 50_000),
    ]
    assert [row[1] for row in collect_sorted_rows(store.loaded_files.read())] == [
        "tuesday",
        "monday",
        "tuesday",
    ]


def test_per_market_models_match_dense_solutions(spark, data_dir, duck):
    columns = ", ".join([*pricing.FEATURES.names, PRICE])
    prepared = duck.sql(
        f"SELECT (place, property_type), {columns} FROM ({sql.PREPARED_MARKETS})"
    )
    expected = []
    for market, rows in brute_force.group_by_first_column(prepared.fetchall()).items():
        prices = np.array([row.pop() for row in rows])
        design_matrix = brute_force.DesignMatrixEncoder(rows, 3).matrix(rows)
        weights = brute_force.ridge(design_matrix, prices)
        errors = [
            abs(prices - predicted).mean()
            for predicted in (prices.mean(), design_matrix @ weights)
        ]
        expected.append((*market, len(rows), prices.mean(), *errors, weights[1]))
    assert_rows_equal(queries.place_price_models(spark, data_dir), expected, 1e-6)


def test_place_property_type_and_price_limit_are_configurable(spark, tmp_path):
    house = {
        "place_with_parent_names": "|Centro|Puebla|",
        "property_type": "house",
        PRICE: 2e5,
    }
    excluded = {}, house | {PRICE: 3e5}, house | {"property_type": "store"}
    source = write_parquet_input(listings(spark, house, *excluded), tmp_path / "in")
    output = str(tmp_path)
    prepared_df = jobs.run_preparation(
        spark, source, output, market=Market("Puebla", "house", 3e5)
    )
    assert collect_sorted_rows(prepared_df, "row_no") == [(1,)]
    scorecard_df = jobs.run_market_models(
        spark, source, output, "*.csv", 3e5, "Puebla", "house"
    )
    assert_rows_equal(scorecard_df, [("Puebla", "house", 1, 2e5, 0.0, 0.0, 0.0)])


def test_scoring_with_saved_model_requires_all_feature_columns(spark, tmp_path):
    jobs.run_training(
        spark, write_parquet_input(listings(spark, {}), tmp_path / "in"), str(tmp_path)
    )
    scoring_path = tmp_path / "new.jsonl"
    model_path = f"{tmp_path}/model"
    scoring_path.write_text('{"lat": 19.3, "lon": null, "borough": "Tlalpan"}\n')
    with pytest.raises(ValueError, match=f"lacks the columns: {AREA}"):
        jobs.run_scoring(spark, model_path, str(scoring_path), str(tmp_path))
    scoring_path.write_text(scoring_path.read_text() + f'{{"{AREA}": 70}}')
    assert_rows_equal(
        jobs.run_scoring(spark, model_path, str(scoring_path), str(tmp_path)),
        [(1, 5e4), (2, 5e4)],
    )
