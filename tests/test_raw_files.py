"""Reading, validating and exporting CSV. The malformed lines are synthetic test data."""

import csv
import re
from collections import defaultdict
from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest

from swipewatch.operators.cleaning import conform_to_schema
from swipewatch.operators.validation import validate_rows
from swipewatch.plans import raw_files
from swipewatch.plans.reports import dataset_summary
from swipewatch.schema import REPORT_SCHEMA, SOURCE_NAMES, TRANSACTION_COLUMNS
from swipewatch.sources.csv_files import read_csv, read_lines, write_csv
from swipewatch.sources.store import Store
from swipewatch.sources.tables import create_local_table
from tests.compare import collect_by_event_id, session_setting
from tests.samples import ONE_MICROSECOND, at, make_payment, table, write_tables

HEADER = ",".join(SOURCE_NAMES[name] for name in TRANSACTION_COLUMNS)
FIELD_PATTERN = r'("([^"]|"")*"|[^",]*)'
TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)?"
)


def make_csv_line(
    event_id,
    time="2022-11-01T10:00:00Z",
    mcc="0742",
    zip_code="",
    mode="5",
    amount="10.50",
    cash="100",
):
    return f"{event_id},{time},007,m1,{mcc},826,{zip_code},{mode},{amount},{cash}"


def make_line_records(files):
    return [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
        if text is not None
    ]


def parse_value(name, text):
    if name.endswith("_time"):
        try:
            timestamp = (
                datetime.fromisoformat(text)
                if re.fullmatch(TIMESTAMP_PATTERN, text, re.ASCII)
                else None
            )
        except ValueError:
            return None
        return timestamp and timestamp.replace(tzinfo=timestamp.tzinfo or timezone.utc)
    if name == "pos_entry_mode":
        return int(text) if re.fullmatch(r"\d{1,9}", text, re.ASCII) else None
    if name in ("transaction_amount", "available_cash"):
        return float(text) if re.fullmatch(r"-?\d+(\.\d+)?", text, re.ASCII) else None
    return text or None


def reference_parse_csv(path, columns):
    """Parse each data line with Python's CSV reader and return its status, values and empty columns."""

    def split_fields(text):
        if '"' not in text:
            return text.split(",")
        return (
            next(csv.reader([text]), [])
            if re.fullmatch(rf"{FIELD_PATTERN}(,{FIELD_PATTERN})*", text)
            else []
        )

    lines = {
        (r["file_name"], r["line_no"]): r["line_text"]
        for r in pq.read_table(path).to_pylist()
    }
    parsed = {}
    for (file_name, line_no), text in lines.items():
        if line_no == 1 or not text:
            continue
        header, fields = split_fields(lines.get((file_name, 1), "")), split_fields(text)
        if any(header.count(SOURCE_NAMES[name]) != 1 for name in columns):
            parsed[file_name, line_no] = ("bad_header", (None,) * len(columns), set())
        elif len(fields) != len(header):
            parsed[file_name, line_no] = ("malformed", (None,) * len(columns), set())
        else:
            raw_values = [fields[header.index(SOURCE_NAMES[name])] for name in columns]
            values = tuple(map(parse_value, columns, raw_values))
            status = (
                "bad_value"
                if any(raw and value is None for raw, value in zip(raw_values, values))
                else "ok"
            )
            parsed[file_name, line_no] = (
                status,
                values,
                {name for name, raw in zip(columns, raw_values) if not raw},
            )
    return parsed


def collect_by_line(df):
    records = [tuple(record.values()) for record in df.toArrow().to_pylist()]
    assert len({record[:2] for record in records}) == len(records)
    return {record[:2]: record[2:] for record in records}


@pytest.fixture(scope="module", params=["archive", "damaged"])
def lines_dir(request, medium_dir, tmp_path_factory):
    if request.param == "archive":
        return medium_dir
    times = [
        "2022-02-30T00:00:00Z",
        "2022-11-01T24:00:00",
        "2022-11-01T10:00:60Z",
        "2022-11-01 10:00:00",
    ]
    times += [
        "2022-11-01",
        "2022-11-01T10:00:00.1234567Z",
        "2022-11-01T10:00:00.5-03:30",
        "2024-02-29T00:00:00+23:59",
    ]
    times += [
        "2022-11-01T10:00:00.000001",
        "2022-11-01T10:00:00+0100",
        "0000-01-01T00:00:00Z",
        "٢022-11-01T10:00:00Z",
    ]
    amounts = [
        "1e3",
        "+5",
        ".5",
        "5.",
        " 5",
        "NaN",
        "-0",
        "-3",
        "007.10",
        "５",
        '"12.5"',
        "",
    ]
    zips = [
        '"a,b"',
        '"say ""hi"""',
        'Q"2',
        '"open',
        '"shut"x',
        " E1 ",
        "NULL",
        '""',
        '"' + 'long, ""' * 9000 + '"',
    ]
    payments = [
        HEADER,
        "",
        HEADER,
        "cut,short",
        make_csv_line("long") + ",",
        make_csv_line(""),
        make_csv_line("", amount="2"),
        " ",
    ]
    payments += [make_csv_line(f"t{n}", time=time) for n, time in enumerate(times)]
    payments += [
        make_csv_line(f"a{n}", amount=amount) for n, amount in enumerate(amounts)
    ]
    payments += [
        make_csv_line(f"z{n}", zip_code=zip_code) for n, zip_code in enumerate(zips)
    ]
    payments += [
        make_csv_line("m1", mode="1234567890"),
        make_csv_line("m2", mode="-1"),
        make_csv_line("m3", mode="007", mcc="", cash="x"),
    ]
    payments += (
        [make_csv_line("same")] * 30
        + [make_csv_line("clash")] * 30
        + [make_csv_line("same", amount="?"), make_csv_line("clash", zip_code="E1")]
    )
    files = {
        "good": payments,
        "headless": [None, make_csv_line("e1")],
        "blank header": ["", make_csv_line("e1")],
        "twice": [HEADER + ",mcc", make_csv_line("e1") + ",1"],
        "lower case": [HEADER.lower(), make_csv_line("e1")],
        "broken header": [HEADER + ',"', make_csv_line("e1") + ","],
    }
    reports = {
        "reports": [
            "note,reportedTime,eventId",
            *(f',{time},"e,1"' for time in times),
            ",,",
            "x",
        ]
    }
    data_dir = tmp_path_factory.mktemp("damaged")
    return write_tables(
        data_dir,
        transaction_csv_lines=make_line_records(files),
        report_csv_lines=make_line_records(reports),
    )


@pytest.mark.parametrize(
    ("job", "name", "columns"),
    [
        (raw_files.read_transaction_csv, "transaction_csv_lines", TRANSACTION_COLUMNS),
        (raw_files.read_report_csv, "report_csv_lines", REPORT_SCHEMA.names),
    ],
)
def test_parsed_lines_match_reference_parser(spark, lines_dir, job, name, columns):
    expected = reference_parse_csv(f"{lines_dir}/{name}.parquet", columns)
    assert collect_by_line(job(spark, lines_dir)) == {
        key: (status, *values) for key, (status, values, _) in expected.items()
    }


def test_validation_reports_all_rule_violations(spark, lines_dir, store, tiny_slices):
    parsed = reference_parse_csv(
        f"{lines_dir}/transaction_csv_lines.parquet", TRANSACTION_COLUMNS
    )
    records_by_id = defaultdict(set)
    for status, values, _ in parsed.values():
        if status == "ok" and values[0] is not None:
            records_by_id[values[0]].add(values)
    expected = {}
    for key, (status, values, empty_cols) in parsed.items():
        rules = {
            status: status != "ok",
            "amount_not_positive": values[8] is not None and values[8] <= 0,
            "conflicting_id": status == "ok" and len(records_by_id[values[0]]) > 1,
            "missing_value": bool(empty_cols - {"merchant_zip"}),
        }
        violated_rules = sorted(rule for rule in rules if rules[rule])
        expected[key] = (values[0], ",".join(violated_rules), not violated_rules)

    assert (
        collect_by_line(raw_files.validate_transactions(spark, lines_dir, store.path))
        == expected
    )
    output_store = Store(spark, store.path)
    invalid = {
        key: violations for key, (_, violations, _) in expected.items() if violations
    }
    assert set(collect_by_line(output_store.read("quarantine"))) == set(invalid)
    assert set(collect_by_line(output_store.read("valid_transactions"))) == set(
        expected
    ) - set(invalid)
    n_violations = sum(len(violations.split(",")) for violations in invalid.values())
    assert (
        sum(row.n_lines for row in output_store.read("violation_counts").collect())
        == n_violations
    )


def test_prepare_csv_export_accounts_for_every_line(spark, tmp_path):
    files = {
        "transactions_1.csv": [
            HEADER,
            make_csv_line("e1", zip_code="E1"),
            make_csv_line("clash"),
            "",
            "cut,short",
            make_csv_line("", amount="1"),
        ],
        "transactions_2.csv": [
            f"note,{HEADER}",
            "again,"
            + make_csv_line(
                "e1", time="2022-11-01T11:00:00+01:00", zip_code='"E1"', amount="10.5"
            ),
            "," + make_csv_line("clash", cash=""),
            "," + make_csv_line("e2", time="2022-11-02T00:00:00", mcc="", amount="-4"),
        ],
        "labels.csv": [
            "reportedTime,eventId",
            "2022-12-01T00:00:00Z,e2",
            "soon,e1",
            ",e1",
        ],
    }
    (tmp_path / "raw").mkdir()
    for name, lines in files.items():
        (tmp_path / "raw" / name).write_bytes("\r\n".join(lines).encode())

    prepared = collect_by_event_id(
        raw_files.prepare_csv_export(spark, str(tmp_path)),
        "is_fraud",
        "merchant_zip_imputed",
        "mcc",
    )
    assert prepared == {"e1": (0, "E1", "0742"), "e2": (1, "E1", None)}
    output_store = Store(spark, str(tmp_path / "processed"))
    assert {
        (r.file_name.split("/")[-1], r.line_no, r.reason)
        for r in output_store.read("quarantine").collect()
    } == {
        ("transactions_1.csv", 3, "conflicting_id"),
        ("transactions_1.csv", 5, "malformed"),
        ("transactions_1.csv", 6, "missing_value"),
        ("transactions_2.csv", 3, "conflicting_id"),
        ("labels.csv", 3, "bad_value"),
        ("labels.csv", 4, "missing_value"),
    }
    assert (
        sum(row.n_lines for row in output_store.read("line_outcomes").collect()) == 10
    )
    assert dataset_summary(spark, str(tmp_path)).first()[:3] == (2, 1, 1)


def test_line_numbers_continue_across_file_splits(spark, tmp_path):
    for name, n_lines in (("long", 900), ("short", 3)):
        (tmp_path / name).write_text(
            "\n".join(str(line_no) for line_no in range(1, n_lines + 1))
        )
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "500"):
        lines = read_lines(spark, str(tmp_path)).collect()
    assert len(lines) == 903 and all(row.line_no == int(row.line_text) for row in lines)


def test_csv_round_trip_is_lossless(spark, tmp_path):
    zips = [
        None,
        "",
        " ",
        " E1 ",
        "NULL",
        '"',
        '""',
        'a,"b"',
        "back\\slash\\",
        "𝟘𝟙",
        "two\nlines",
        "cr\r\nlf",
        "cr\r",
    ]
    records = [
        make_payment(
            f"#{n}", at() + n * ONE_MICROSECOND, amount=n / 3e7, merchant_zip=text
        )
        for n, text in enumerate(zips)
    ]
    df = table(spark, records)
    write_csv(df, str(tmp_path / "export"))
    exported_df = read_csv(spark, str(tmp_path / "export"), df.schema)
    assert collect_by_event_id(exported_df, *df.columns) == collect_by_event_id(
        df, *df.columns
    )


def test_validate_rows_checks_values_and_label(spark):
    records = [
        make_payment("fine"),
        make_payment("free", amount=0.0, mcc=None),
        make_payment("odd"),
    ]
    labels_df = create_local_table(
        spark, [("fine", 1), ("free", 0), ("odd", 2)], "event_id string, is_fraud int"
    )
    violations = collect_by_event_id(
        validate_rows(table(spark, records).join(labels_df, "event_id")), "violations"
    )
    assert violations == {
        "fine": "",
        "free": "amount_not_positive,missing_value",
        "odd": "bad_label",
    }


def test_source_tables_are_conformed_to_schema(spark):
    source_df = create_local_table(
        spark,
        [(7, "2023-09-28T01:00:00+01:00"), (8, "n/a")],
        "eventId long, reportedTime string",
    )
    assert collect_by_event_id(
        conform_to_schema(source_df, REPORT_SCHEMA), "reported_time"
    ) == {"7": at(), "8": None}
    nan_cash_df = table(spark, [make_payment("e1", available_cash=float("nan"))])
    assert collect_by_event_id(conform_to_schema(nan_cash_df), "available_cash") == {
        "e1": None
    }
