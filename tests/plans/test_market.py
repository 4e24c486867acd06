import math

import numpy as np
import pytest

from tallyard.plans.market import jobs, queries, sql
from tallyard.sources.schemas import HOME_FEED_BRL, HOME_FEED_USD
from tallyard.sources.tables import read_table
from tests import brute_force
from tests.samples import DEFAULT_HOME
from tests.support import (
    assert_near_quantile,
    assert_rows_equal,
    get_physical_plan,
    make_records_df,
    collect_sorted_rows,
    write_parquet_input,
)


def test_market_job_writes_homes_quarantine_report_and_charts(spark, tmp_path):
    # The unparsable values are synthetic test data.
    usd_df = make_records_df(
        spark,
        HOME_FEED_USD,
        DEFAULT_HOME,
        {},
        {"place_with_parent_names": "|Brasil"},
        {"lat_lon": "unknown", "price_usd": "ask"},
        {"price_usd": "ask"},
        {"lat_lon": "unknown", "area_m2": math.inf},
    )
    brl_df = make_records_df(
        spark, HOME_FEED_BRL, DEFAULT_HOME, {"area_m2": 80.0}, {"lat": math.nan}
    )
    report_df = jobs.run_market_report(
        spark,
        write_parquet_input(usd_df, tmp_path / "usd"),
        write_parquet_input(brl_df, tmp_path / "brl"),
        str(tmp_path),
        rate=2.0,
    )
    assert_rows_equal(
        report_df.filter("section != 'describe'"),
        [
            ("region", "South", "mean_price", 2000.0),
            ("south", "Rio Grande do Sul", "homes", 2.0),
            ("south", "Rio Grande do Sul", "correlation", 1.0),
        ],
    )
    quarantine = collect_sorted_rows(
        read_table(spark, f"{tmp_path}/quarantine"), "row_no", "price_usd", "reason"
    )
    assert quarantine == [(3, "ask", "bad_coordinates"), (4, "ask", "bad_price")]
    row_counts = {
        "homes": 3,
        "map_points": 3,
        "state_points": 2,
        "price_histogram": 10,
        "area_box": 1,
    }
    assert {
        name: read_table(spark, f"{tmp_path}/{name}").count() for name in row_counts
    } == row_counts


def test_approximate_summary(spark, data_dir, duck):
    summary = queries.approx_home_summary(spark, data_dir).collect()
    assert len(summary) == 2
    for name, count, mean, std, minimum, *quartiles, maximum in summary:
        values = np.array(
            duck.sql(f"SELECT {name} FROM ({sql.MERGED_HOMES})").fetchall()
        ).ravel()
        exact = (
            len(values),
            values.mean(),
            values.std(ddof=1),
            values.min(),
            values.max(),
        )
        assert (count, mean, std, minimum, maximum) == pytest.approx(exact)
        for estimate, probability in zip(quartiles, (0.25, 0.5, 0.75), strict=True):
            assert_near_quantile(estimate, values, probability)


def test_region_filter_is_pushed_down_to_both_scans(spark, data_dir, capsys):
    plan = get_physical_plan(queries.state_price_area_points(spark, data_dir), capsys)
    assert plan.count("EqualTo(region,South)") == 2
    assert "Exchange" not in plan


def test_home_price_model_matches_dense_solution(spark, data_dir, duck):
    names = jobs.HOME_FEATURES.names
    rows = duck.sql(
        f"SELECT {', '.join(names)}, price_usd FROM ({sql.MERGED_HOMES})"
    ).fetchall()
    encoder = brute_force.DesignMatrixEncoder([row[:-1] for row in rows], 3)
    prices = [row[-1] for row in rows]
    weights = brute_force.ridge(encoder.matrix(rows), prices)
    mae = abs(encoder.matrix(rows) @ weights - prices).mean()
    expected = [
        (*term, w, mae) for term, w in zip(encoder.terms(names), weights, strict=True)
    ]
    assert_rows_equal(queries.home_price_model(spark, data_dir), expected, 1e-6)
