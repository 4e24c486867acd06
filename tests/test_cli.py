import pytest

from tallyard import cli
from tallyard.sources.schemas import CANDIDATES
from tallyard.sources.tables import input_path, read_table
from tests.samples import START, documents
from tests.support import make_records_df, collect_sorted_rows, write_parquet_input


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command, "--help"])
    assert f"tallyard {command}" in capsys.readouterr().out


def test_options_are_passed_to_job(spark, data_dir, tmp_path):
    def run_shortlist(seed):
        path_args = [
            "--applicants",
            input_path(data_dir, "candidates"),
            "--output",
            str(tmp_path),
        ]
        cli.main(["shortlist", *path_args, "--seed", seed])
        return collect_sorted_rows(read_table(spark, f"{tmp_path}/shortlist"), "row_no")

    assert run_shortlist("1") != run_shortlist("2")


def test_config_fields_are_exposed_as_options(spark, tmp_path):
    input_dir = write_parquet_input(
        documents(spark, (0, 150.0), (1, 200.0)), tmp_path / "in"
    )
    path_args = ["--readings", input_dir, "--output", str(tmp_path)]
    cli.main(["series", *path_args, "--zone", "UTC", "--fault-limit", "200"])
    assert collect_sorted_rows(read_table(spark, f"{tmp_path}/series")) == [
        (11, START, 150.0, False)
    ]


def test_parses_optional_and_comma_separated_options():
    parser = cli.build_parser()
    path_args = ["--usd-feed", "a", "--brl-feed", "b", "--output", "c"]
    parsed_args = parser.parse_args(
        ["train-home-prices", *path_args, "--texts", "region,state"]
    )
    assert (parsed_args.numbers, parsed_args.texts) == (
        ("area_m2", "lat", "lon"),
        ("region", "state"),
    )
    tuning_args = ["tune-sites", "--readings", "a", "--output", "b"]
    assert parser.parse_args(tuning_args).order is None
    assert parser.parse_args([*tuning_args, "--order", "48"]).order == 48


def test_report_command_writes_named_report(spark, data_dir, tmp_path):
    path_args = ["--data-dir", data_dir, "--output", str(tmp_path)]
    cli.main(["report", "--name", "market.home_price_histogram", *path_args])
    assert read_table(spark, f"{tmp_path}/home_price_histogram").count() == 10


def test_stream_command_processes_available_files_and_exits(spark, tmp_path, capsys):
    input_dir = write_parquet_input(
        make_records_df(spark, CANDIDATES, {}, {}), tmp_path / "in"
    )
    cli.main(
        ["stream-null-shares", "--inbox", input_dir, "--output", f"{tmp_path}/out"]
    )
    cli.main(["show", "--table", f"{tmp_path}/out/null_shares"])
    assert "student_id" in capsys.readouterr().out
