import csv
import gzip
import io
import json
from datetime import datetime
from itertools import pairwise, product

import pytest
from pyspark.sql.functions import col

from tallyard.runtime import materialize
from tallyard.sources.csv_files import (
    infer_file_schemas,
    parse_csv_lines,
    store_csv_lines,
)
from tallyard.sources.json_files import parse_json_lines
from tallyard.sources.lines import get_accepted_rows, read_lines, get_rejected_lines
from tallyard.sources.schemas import DOUBLE, SENSOR_EXPORT, TEXT, TEXT_LINES, struct
from tallyard.sources.tables import read_table
from tests.support import assert_rows_equal, frame, collect_sorted_rows

ADS_SCHEMA = struct(note=TEXT, lat_lon=TEXT, price=DOUBLE)


def make_lines_df(spark, **files):
    rows = [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines)
    ]
    return frame(spark, TEXT_LINES, rows)


@pytest.mark.usefixtures("both_plans")
def test_each_csv_file_is_parsed_with_its_own_header(spark):
    # The malformed lines are synthetic test data.
    long_note = 'say "hi", ' * 5000
    lines_df = make_lines_df(
        spark,
        a=[
            "",
            "price,note,lat-lon",
            ' 1e3 ,"a ""b"", c","1,2"',
            "",
            "NA, ,",
            "NA, ,",
            "ask,x,",
            "1,x",
        ],
        b=[
            '"note",extra',
            '"",1',
            "x,y,z",
            '"note",extra',
            '"' + long_note.replace('"', '""') + '",',
        ],
        c=["price", "price", "price", " "],
        d=["price"],
    )
    parsed_df = parse_csv_lines(lines_df, ADS_SCHEMA)
    assert_rows_equal(
        get_accepted_rows(parsed_df),
        [
            ("a", 'a "b", c', "1,2", 1000.0),
            ("a", " ", None, None),
            ("a", " ", None, None),
            ("b", None, None, None),
            ("b", "note", None, None),
            ("b", long_note, None, None),
        ],
    )
    assert_rows_equal(
        get_rejected_lines(parsed_df),
        [
            ("a", "ask,x,", "price is not a number"),
            ("a", "1,x", "wrong number of fields"),
            ("b", "x,y,z", "wrong number of fields"),
            *[("c", text, "price is not a number") for text in ("price", "price", " ")],
        ],
    )


def test_csv_round_trip_preserves_special_characters(spark):
    texts = [
        "".join(chars)
        for size in range(1, 5)
        for chars in product('a," \\', repeat=size)
    ]
    buffer = io.StringIO()
    csv.writer(buffer).writerows([("note", "lat-lon"), *pairwise(texts)])
    parsed_df = parse_csv_lines(
        make_lines_df(spark, f=buffer.getvalue().splitlines()), ADS_SCHEMA
    )
    assert_rows_equal(
        get_accepted_rows(parsed_df).select("note", "lat_lon"), pairwise(texts)
    )


def test_inferred_types(spark):
    lines_df = make_lines_df(
        spark,
        a=["whole,gaps,huge,text,empty", f" -1 ,1,{2**63},1,", "2,NA,1,x,", "too,few"],
        b=["only"],
        c=["n", "1", "n"],
    )
    assert collect_sorted_rows(infer_file_schemas(lines_df)) == [
        ("a", 1, "whole", "bigint", 2, 0),
        ("a", 2, "gaps", "double", 2, 1),
        ("a", 3, "huge", "double", 2, 0),
        ("a", 4, "text", "string", 2, 0),
        ("a", 5, "empty", "double", 2, 2),
        ("b", 1, "only", "string", 0, 0),
        ("c", 1, "n", "string", 2, 0),
    ]


def test_file_name_and_line_order_are_preserved_across_input_splits(
    spark, set_conf, tmp_path
):
    set_conf({"spark.sql.files.maxPartitionBytes": "2000"})
    numbers = [str(number) for number in range(3000)]
    (tmp_path / "a b+c%é.csv").write_text(
        "\r\n".join(["price", *numbers]), encoding="utf-8-sig"
    )
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"note\nx\n"))
    (tmp_path / "skipped.txt").write_text("price\n1\n")
    lines_df = read_lines(spark, str(tmp_path), col("file_name").contains(".csv"))

    ordered_df = materialize(lines_df.filter("file_name = 'a b+c%é.csv'")).orderBy(
        "line_no"
    )
    assert [row["line_text"] for row in ordered_df.collect()] == ["price", *numbers]
    counts_df = (
        get_accepted_rows(parse_csv_lines(lines_df, ADS_SCHEMA))
        .groupBy("source_file")
        .count()
    )
    assert collect_sorted_rows(counts_df) == [
        ("a b+c%é.csv", 3000),
        ("packed.csv.gz", 1),
    ]


def test_same_named_files_keep_their_own_headers_and_are_scanned_twice(spark, tmp_path):
    # The malformed lines are synthetic test data.
    files = {"a": "note,price\n3,200\nnote,price\n", "b": "price,note\n200,3\n1\n"}
    for subdir, text in files.items():
        (tmp_path / "in" / subdir).mkdir(parents=True)
        (tmp_path / "in" / subdir / "ads.csv").write_text(text)
    lines_scanned = spark.sparkContext.accumulator(0)

    def count_lines(batches):
        for batch in batches:
            lines_scanned.add(len(batch))
            yield batch

    lines_df = read_lines(spark, f"{tmp_path}/in/*")
    store_csv_lines(
        lines_df.mapInArrow(count_lines, lines_df.schema),
        ADS_SCHEMA,
        f"{tmp_path}/out",
        "ads",
    )
    assert lines_scanned.value == 2 * 6
    assert (
        collect_sorted_rows(read_table(spark, f"{tmp_path}/out/ads"))
        == [("ads.csv", "3", None, 200.0)] * 2
    )
    assert collect_sorted_rows(read_table(spark, f"{tmp_path}/out/quarantine")) == [
        ("ads.csv", "1", "wrong number of fields"),
        ("ads.csv", "note,price", "price is not a number"),
    ]


def make_json_document(**overrides):
    return json.dumps({"_id": "d", "timestamp": "2024-03-10T02:30:00Z", **overrides})


def test_json_accepts_missing_null_and_extra_fields(spark):
    full_doc = make_json_document(
        sensor_id=-(2**63), metadata={"measurement": "P2 ", "site": 1}, P2=10**30
    )
    extra_fields = {"p2": "other", "_checksum": {"md5": "0f"}, "corrupt": True}
    sparse_doc = make_json_document(
        _id="12e4",
        timestamp="2024-02-29T04:05:06.789000001Z",
        metadata=None,
        P2=None,
        **extra_fields,
    )
    parsed_df = parse_json_lines(
        make_lines_df(spark, f=[full_doc, "", f" {sparse_doc} "]),
        SENSOR_EXPORT,
        ["_id"],
    )
    assert_rows_equal(
        get_accepted_rows(parsed_df).select(
            "timestamp", "sensor_id", "metadata.*", "P2"
        ),
        [
            (datetime(2024, 3, 10, 2, 30), -(2**63), 1, "P2 ", 1e30),
            (datetime(2024, 2, 29, 4, 5, 6, 789000), None, None, None, None),
        ],
    )


def test_invalid_json_lines_are_quarantined_with_reason(spark):
    # The malformed lines are synthetic test data.
    valid_doc = make_json_document()
    invalid_times = [
        "2023-02-29T00:00:00Z",
        "2024-01-01T24:00:00Z",
        "2024-01-01T00:00:60Z",
        "2024-01-01",
    ]
    lines_by_reason = {
        "not a JSON object": [
            *(valid_doc + suffix for suffix in (" x", valid_doc, ",1", ",1]", "]")),
            *(
                valid_doc[:-1],
                valid_doc.replace('"', "'"),
                f"[{valid_doc}]",
                make_json_document(P2=float("nan")),
                " ",
                "7",
            ),
        ],
        "_id has the wrong type": [make_json_document(_id=5)],
        "_id is missing": [
            make_json_document(_id=None),
            valid_doc.replace("_id", "_ID"),
        ],
        "timestamp is not a UTC time": [
            make_json_document(timestamp=time) for time in invalid_times
        ],
        "sensor_id has the wrong type": [
            make_json_document(sensor_id=v) for v in (1.0, "1", 2**63, True)
        ],
        "metadata has the wrong type": [
            make_json_document(metadata=v) for v in ([], "x")
        ],
        "metadata.measurement has the wrong type": [
            make_json_document(metadata={"measurement": 2})
        ],
        "P2 has the wrong type": [
            make_json_document(P2=v) for v in ("1.5", "NaN", False, [1])
        ],
    }
    expected = [
        ("f", line, reason)
        for reason, lines in lines_by_reason.items()
        for line in lines
    ]
    lines_df = make_lines_df(spark, f=[line for _, line, _ in expected])
    assert_rows_equal(
        get_rejected_lines(parse_json_lines(lines_df, SENSOR_EXPORT, ["_id"])), expected
    )
