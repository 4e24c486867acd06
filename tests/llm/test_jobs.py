"""End-to-end tests for every corpus CLI command, from input files to output tables."""

import pytest

from tallyard.cli import main
from tallyard.llm.__main__ import COMMANDS
from tallyard.sources.tables import read_table
from tests.support import frame, collect_sorted_rows, write_parquet_input

# One small table covers the input columns of every command.
SCHEMA = """doc_id bigint, text string, lang string, source string, weights array<double>,
    ids array<int>, vec_id bigint, embedding array<double>"""
ROWS = [
    (1, "All rights reserved.", "en", "a", [1.0], [264], 1, [1.0]),
    (2, "All rights reserved.", "en", "b", [0.0], [], 2, [2.0]),
]
CASES = {
    "cut-repeats --documents {} --window 2": ("documents", "n_removed", [0, 3]),
    "dedup-exactly --documents {}": ("documents", "doc_id", [1]),
    "list-similar --documents {}": ("groups", "n_links", [1, 1]),
    "dedup-by-minhash --documents {} --bands 4": ("groups", "component_id", [1, 1]),
    "shard --documents {} --count 1": ("shards", "slot", [0, 1]),
    "score-texts --training {0} --documents {0}": ("scores", "doc_id", [1, 2]),
    "identify-languages --training {0} --documents {0}": (
        "languages",
        "lang_pred",
        ["en"] * 2,
    ),
    "mix --documents {0} --schedule {0}": ("readings", "doc_id", [1, 1]),
    "encode --documents {}": ("tokens", "n_tokens", [4, 4]),
    "decode --tokens {}": ("documents", "text", ["", "a"]),
    "list-licences --documents {}": ("licences", "category", ["proprietary"] * 2),
    "find-neighbours --queries {0} --vectors {0}": ("neighbours", "vec_id", [1, 2]),
}


@pytest.mark.parametrize("command", CASES)
def test_command_writes_expected_output(spark, tmp_path, command):
    input_path = write_parquet_input(frame(spark, SCHEMA, ROWS), tmp_path / "in")
    main([*command.format(input_path).split(), "--output", str(tmp_path)], COMMANDS)
    table, column, expected = CASES[command]
    assert collect_sorted_rows(
        read_table(spark, f"{tmp_path}/{table}"), column
    ) == list(zip(expected))


@pytest.mark.parametrize(
    ("learn", "saved", "table"),
    [
        ("score-texts", "model", "scores"),
        ("identify-languages", "filters", "languages"),
    ],
)
def test_saved_model_reproduces_results(spark, tmp_path, learn, saved, table):
    input_path = write_parquet_input(frame(spark, SCHEMA, ROWS), tmp_path / "in")
    train_output = f"{tmp_path}/first"
    apply_output = f"{tmp_path}/later"
    main(
        [
            learn,
            "--training",
            input_path,
            "--documents",
            input_path,
            "--output",
            train_output,
        ],
        COMMANDS,
    )
    apply_command = f"apply-{saved} --{saved} {train_output}/{saved} --documents {input_path} --output {apply_output}"
    main(apply_command.split(), COMMANDS)
    results = [
        collect_sorted_rows(read_table(spark, f"{output}/{table}"))
        for output in (train_output, apply_output)
    ]
    assert results[0] == results[1] != []
