"""CLI with one subcommand per batch or streaming job, and options derived from its signature."""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields, is_dataclass
from importlib import import_module
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyard.operators.profile import profile_columns
from tallyard.plans.buildings import jobs as buildings
from tallyard.plans.candidates import jobs as candidates
from tallyard.plans.listings import jobs as listings
from tallyard.plans.market import jobs as market
from tallyard.plans.sensors import jobs as sensors
from tallyard.session import get_session
from tallyard.sources.store import write_table
from tallyard.sources.tables import read_table
from tallyard.streaming import exports, monitors, scoring
from tallyard.streaming import sensors as sensor_streams
from tallyard.streaming.inbox import await_streams


def show(spark: SparkSession, table: str) -> DataFrame:
    """Print the first rows of an input dataset or stored table."""
    return read_table(spark, table)


def profile(spark: SparkSession, table: str) -> DataFrame:
    """Print the shape, column types and missing values of an input dataset or stored table."""
    return profile_columns(read_table(spark, table))


def report(spark: SparkSession, name: str, data_dir: str, output: str) -> DataFrame:
    """Run and save a report, such as sensors.series_acf, on a directory of NAME.parquet inputs."""
    workflow, _, query_name = name.partition(".")
    query_fn = getattr(import_module(f"tallyard.plans.{workflow}.queries"), query_name)
    return write_table(query_fn(spark, data_dir), f"{output}/{query_name}")


COMMANDS: dict[str, Callable] = {
    "show": show,
    "profile": profile,
    "report": report,
    "clean-candidates": candidates.run_cleaning,
    "shortlist": candidates.run_shortlist,
    "merge-feeds": market.run_merge,
    "market-report": market.run_market_report,
    "train-home-prices": market.run_price_model,
    "check-listing-files": listings.run_schema_check,
    "ingest-listings": listings.run_ingest,
    "prepare-listings": listings.run_preparation,
    "deliver-listings": listings.run_delivery,
    "trim-listings": listings.run_approximate_trim,
    "train-prices": listings.run_training,
    "price": listings.run_pricing,
    "price-from-files": listings.run_pricing_from_files,
    "score-prices": listings.run_scoring,
    "price-markets": listings.run_market_models,
    "ingest-exports": sensors.run_ingest,
    "mirror-exports": sensors.run_mirror,
    "series": sensors.run_series,
    "series-from-exports": sensors.run_series_from_exports,
    "update-series": sensors.run_series_update,
    "fit-sites": sensors.run_model_fit,
    "forecast-sites": sensors.run_stored_forecast,
    "score-sites": sensors.run_scorecard,
    "backtest-site": sensors.run_site_forecast,
    "tune-sites": sensors.run_tuning,
    "forecast-network": sensors.run_network_forecast,
    "building-sql": buildings.run_sql,
    "prepare-buildings": buildings.run_preparation,
    "prepare-districts": buildings.run_all_districts,
    "train-damage": buildings.run_training,
    "damage": buildings.run_damage_model,
    "tune-damage": buildings.run_tuning,
    "score-damage": buildings.run_scoring,
    "transfer-damage": buildings.run_transfer,
    "stream-hourly-means": sensor_streams.start_hourly_means,
    "stream-weekly-averages": sensor_streams.start_weekly_averages,
    "stream-forecasts": sensor_streams.start_forecasts,
    "stream-exports": exports.start_export_counts,
    "stream-market": monitors.start_market_prices,
    "stream-null-shares": monitors.start_null_shares,
    "stream-prices": scoring.start_price_scoring,
    "stream-damage": scoring.start_damage_scoring,
}


def build_parser(
    commands: Mapping[str, Callable] = COMMANDS, program: str = "tallyard"
) -> argparse.ArgumentParser:
    """Build the parser for all commands. Each field of a dataclass parameter becomes an option."""
    parser = argparse.ArgumentParser(prog=program)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in commands.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        if inspect.signature(job).return_annotation is DataFrame:
            subparser.add_argument(
                "--rows", type=int, default=20, help="result rows to print"
            )
        for parameter in _get_job_parameters(job):
            if is_dataclass(settings := parameter.default):
                for field in fields(settings):
                    _add_option(
                        subparser, field.name, field.type, getattr(settings, field.name)
                    )
            else:
                _add_option(
                    subparser, parameter.name, parameter.annotation, parameter.default
                )
    return parser


def main(
    argv: Sequence[str] | None = None,
    commands: Mapping[str, Callable] = COMMANDS,
    program: str = "tallyard",
) -> None:
    """Run a command, then print a batch job's first rows or await stream termination."""
    options = vars(build_parser(commands, program).parse_args(argv))
    command = options.pop("command")
    num_rows = options.pop("rows", None)
    job = commands[command]
    for parameter in _get_job_parameters(job):
        if is_dataclass(settings := parameter.default):
            field_values = {
                field.name: options.pop(field.name) for field in fields(settings)
            }
            options[parameter.name] = type(settings)(**field_values)
    result = job(get_session(f"{program} {command}"), **options)
    if num_rows is not None:
        result.show(num_rows)
    else:
        await_streams([result] if isinstance(result, StreamingQuery) else result)


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    """Return the job's parameters, excluding the leading SparkSession."""
    return list(inspect.signature(job).parameters.values())[1:]


def _add_option(
    parser: argparse.ArgumentParser, name: str, type_: type, default: object
) -> None:
    def parse_list(text: str) -> tuple[str, ...]:
        return tuple(filter(None, text.split(",")))

    is_required = default is inspect.Parameter.empty
    is_list = get_origin(type_) is tuple
    parser.add_argument(
        "--" + name.replace("_", "-"),
        type=parse_list if is_list else (*get_args(type_), type_)[0],
        default=",".join(default) if is_list else default,
        required=is_required,
        help=None if is_required else "default: %(default)s",
    )
