"""Test CSV reading and validation. All test data, including the malformed lines, is synthetic."""

import csv
import random
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from tests import made_up_tables
from tests.made_up_tables import HEADER
from tests.support import get_physical_plan, rows
from tillgauge.operators.validation import find_malformed_lines
from tillgauge.plans import analysis, loading
from tillgauge.plans.loading import ingest_exports, inspect_exports
from tillgauge.reports import latest_report
from tillgauge.sources.csv_files import csv_scan, csv_schema
from tillgauge.sources.exports import (
    read_bundles,
    read_exports,
    read_exports_by_header,
    read_exports_with_blood_pressure,
)
from tillgauge.sources.line_archive import bundled_lines, merged_lines, write_files
from tillgauge.sources.tables import (
    PURCHASE_COLUMNS,
    PURCHASE_SCHEMA,
    SCHEMAS,
    read_table,
)
from tillgauge.storage import glob_paths
from tillgauge.streaming.exports import stream_csv_audit

RECORD = "1,30,Male,20000,40,Food,3,10.5"


def write_lines(path: Path, *lines: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join(lines), encoding="utf-8")
    return str(path)


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_special_characters_round_trip(spark, tmp_path, quoting):
    rng = random.Random(8)
    texts = [
        "".join(rng.choices("ab ,\"\\'#\t\u00e9\U0001f381", k=rng.randint(0, 6)))
        for _ in range(2000)
    ]
    records = list(zip(range(1000), texts[::2], texts[1::2]))
    with open(tmp_path / "text.csv", "w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file, quoting=quoting).writerows([("id", "a", "b"), *records])
    result_df = csv_scan(spark, str(tmp_path))
    assert result_df.columns == ["id", "a", "b"]
    assert rows(result_df) == [
        (row_id, a or None, b or None) for row_id, a, b in records
    ]


def test_schema_inference_picks_narrowest_compatible_type(spark, tmp_path):
    columns = {
        "int": ["-2147483648", "+7"],
        "bigint": ["2147483648", "1"],
        "double padded": [" 1", "2"],
        "double huge": ["9223372036854775808", "1"],
        "double": ["1e-3", "NaN"],
        "string word": ["1", "inf"],
        "string date": ["2025-03-01", "2025-03-02"],
        "string empty": ["", '""'],
    }
    path = write_lines(
        tmp_path / "types.csv", *map(",".join, [columns, *zip(*columns.values())])
    )
    assert [row[1:3] for row in rows(csv_schema(spark, path))] == [
        (name, name.split()[0]) for name in columns
    ]


def test_blank_and_duplicate_column_names_are_made_unique(spark, tmp_path):
    path = write_lines(tmp_path / "names.csv", "a.b,,A.B", "1,2,3")
    assert csv_scan(spark, path).first().asDict() == {"a.b": 1, "_2": 2, "A.B_3": 3}


def test_blank_header_falls_back_to_next_file(spark, tmp_path):
    write_lines(tmp_path / "1.csv", ",", "1,2")
    with pytest.raises(ValueError, match="No CSV header"):
        csv_scan(spark, str(tmp_path))
    write_lines(tmp_path / "10.csv", "c,d")
    write_lines(tmp_path / "9.csv", "a,b")
    assert csv_scan(spark, str(tmp_path)).first().asDict() == {"a": 1, "b": 2}


def test_file_split_across_partitions_preserves_records_and_header(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", 1000)
    write_lines(
        tmp_path / "pharmacy.csv", f"{HEADER},BloodPressure", *[f"{RECORD},120"] * 200
    )
    write_lines(
        tmp_path / "phone.csv",
        f"{HEADER},Code,Note",
        *[f"{RECORD},7,BloodPressure"] * 100,
    )
    counts_df = (
        read_exports_with_blood_pressure(spark, str(tmp_path))
        .groupBy("blood_pressure")
        .count()
    )
    assert rows(counts_df) == [(None, 100), (120, 200)]


def test_malformed_quotes_do_not_affect_other_records(spark, tmp_path):
    path = write_lines(
        tmp_path / "broken.csv", HEADER, '2,30,"Male,20000', '3,30,Ma"le,"2"0', RECORD
    )
    assert [row.customer_id for row in read_exports(spark, path).collect()] == [2, 3, 1]


def test_blood_pressure_is_read_only_when_in_file_header(spark, tmp_path):
    write_lines(
        tmp_path / "phone/notes.csv",
        f"{HEADER},AgentNote",
        f"{RECORD},BloodPressure",
        f"{RECORD},999",
    )
    assert read_exports_with_blood_pressure(spark, str(tmp_path)).columns == list(
        PURCHASE_COLUMNS
    )

    write_lines(
        tmp_path / "pharmacy/ninth.csv",
        f"{HEADER},BloodPressure",
        f"{RECORD},120",
        f"{RECORD},high",
    )
    write_lines(
        tmp_path / "pharmacy/tenth.csv",
        f'{HEADER},"a,b","BloodPressure"',
        f"{RECORD},7,130",
    )
    readings_df = read_exports_with_blood_pressure(spark, str(tmp_path)).select(
        "blood_pressure"
    )
    assert rows(readings_df) == [(None,), (None,), (None,), (120,), (130,)]


def test_columns_are_mapped_by_header_per_file(spark, tmp_path):
    record = f"{RECORD},4,7,1,9"
    lines = [
        f"{HEADER},Basket Size,Till,Outcome,Months",
        record,
        record.replace(",30,", ",n/a,"),
    ]
    write_lines(
        tmp_path / "reversed.csv",
        *[",".join(reversed(line.split(","))) for line in lines],
    )
    header = 'customerid,ANNUALINCOME,"Age",age,basket size,Till,Outcome,BloodPressure'
    write_lines(
        tmp_path / "swapped.csv",
        header,
        "2,50000,41,99,5,7B,0,120",
        "3,50000,41,99,,7,0,n/a",
    )
    result = read_exports_by_header(spark, str(tmp_path))
    selected_df = result.records.select(
        "customer_id",
        "age",
        "annual_income",
        "gender",
        "extra_basket_size",
        "blood_pressure",
    )
    assert rows(selected_df) == [
        (1, None, 20_000, "Male", 4, None),
        (1, 30, 20_000, "Male", 4, None),
        (2, 41, 50_000, None, 5, 120),
        (3, 41, 50_000, None, None, None),
    ]
    assert result.features == {
        "basket size": "extra_basket_size",
        "outcome": "extra_outcome",
    }
    assert rows(result.further_columns) == [
        ("basket size", 2, "int", None),
        ("bloodpressure", 1, "string", "not in every header"),
        ("months", 1, None, "not in every header"),
        ("outcome", 2, "int", None),
        ("till", 2, "string", "not numeric"),
    ]


def test_all_jobs_parse_one_record_per_line(spark, tmp_path):
    lines = [
        HEADER,
        '2,31,Male,20000,40,"Fo\rod",3,10.5',
        "\t",
        RECORD + "," * 25_000,
        "3,32,Male\r",
        "  ",
    ]
    tables = made_up_tables.write(
        tmp_path, export_lines=[(1, "web", *line) for line in enumerate(lines, 1)]
    )
    expected_records = [
        (None,) * 8,
        (1, 30, "Male", 20_000, 40, "Food", 3, 10.5),
        (2, 31, "Male", 20_000, 40, "Fo\rod", 3, 10.5),
        (3, 32, "Male\r", *[None] * 5),
    ]
    assert rows(loading.csv_scan(spark, tables)) == expected_records
    assert rows(loading.csv_ingest(spark, tables)) == [
        (1, *record) for record in expected_records
    ]
    types = ["string", "int", "string", "int", "int", "string", "int", "double"]
    expected_columns = list(
        zip(range(1, 9), HEADER.split(","), types, [True] * 8, [4, 3, 3, 2, 2, 2, 2, 2])
    )
    assert rows(loading.csv_schema(spark, tables)) == expected_columns
    assert rows(loading.load_and_inspect(spark, tables)) == [
        ("web", *column) for column in expected_columns
    ]
    assert rows(stream_csv_audit(spark, tables)) == [(1, 4, 2, 2)]
    assert rows(
        analysis.purchase_analysis_run(spark, tables).select("rows_read", "rows_clean")
    ) == [(4, 2)]


def test_supports_crlf_line_endings(spark, tmp_path):
    (tmp_path / "windows.csv").write_bytes(
        b'n,"text"\r\n1,plain\r\n\r\n2,"in\rside"\r\n3,\r\n4,\x00nul\r\n'
    )
    result_df = csv_scan(spark, str(tmp_path))
    assert result_df.dtypes == [("n", "int"), ("text", "string")]
    assert rows(result_df) == [(1, "plain"), (2, "in\rside"), (3, None), (4, "\x00nul")]


@pytest.mark.parametrize("restored", [merged_lines, bundled_lines])
def test_restore_plan_has_single_scan_and_no_shuffle(spark, sample_tables, restored):
    plan = get_physical_plan(restored(read_table(spark, sample_tables, "export_lines")))
    assert (plan.count(") Scan parquet"), plan.count(") Exchange")) == (1, 0)


def test_restored_exports_are_deleted_on_exit(spark, sample_tables):
    with loading.restored_exports(spark, sample_tables) as exports_dir:
        assert glob_paths(spark, exports_dir)
    assert not glob_paths(spark, exports_dir)


def test_bundles_preserve_file_id_without_partitioning_by_it(spark, table, tmp_path):
    lines = [
        (file_id, "", line_no, f"line {line_no}")
        for file_id in range(-5, 95)
        for line_no in range(1, 5)
    ]
    random.Random(9).shuffle(lines)
    output_dir = write_files(
        bundled_lines(table(SCHEMAS["export_lines"], lines).repartition(3)),
        str(tmp_path / "files"),
    )
    assert [
        path.read_text().splitlines()[0] for path in Path(output_dir).rglob("part-*")
    ] == [f"FileID,{HEADER}"] * 3
    assert rows(read_bundles(spark, output_dir).groupBy("file_id").count()) == [
        (file_id, 3) for file_id in range(-5, 95)
    ]


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_merge_keeps_each_line_under_its_source_header(
    spark, table, tmp_path, configure, broadcast_bytes
):
    configure("spark.tillgauge.broadcastBytes", broadcast_bytes)
    files = {file_id: ("web", "a,b", 3) for file_id in range(40)}
    files |= {
        40: ("web", "a,b", 30_000),
        -3: ("web", "c,d", 2),
        -20: ("web", "e,f", 0),
        -99: ("web", " ", 1),
    }
    files |= {50: ("store", "a,b", 2)}
    lines, expected = [], []
    for file_id, (channel, header, n_records) in files.items():
        records = [f"{file_id},{i // 2}" for i in range(n_records)]
        lines += [
            (file_id, channel, *line) for line in enumerate([header, *records], 1)
        ]
        expected += [
            (f"channel={channel}", header.strip() or ",", record) for record in records
        ]

    output_dir = write_files(
        merged_lines(table(SCHEMAS["export_lines"], lines).repartition(3)),
        str(tmp_path / "files"),
    )
    part_files = {
        path: path.read_text().splitlines() for path in Path(output_dir).rglob("part-*")
    }
    actual = [
        (path.parts[-3], header, record)
        for path, (header, *records) in part_files.items()
        for record in records
    ]
    assert sorted(actual) == sorted(expected)
    assert len({path.parent for path in part_files}) == 5
    assert not broadcast_bytes or max(map(len, part_files.values())) < 20_000
    assert csv_scan(spark, f"{output_dir}/channel=web").columns == ["e", "f"]


def test_malformed_lines_report_first_matching_fault(table):
    expected_faults = {
        RECORD: None,
        ",,,,,,,": None,
        f'" 1 ",+30,"",0000000000020000,40,"{'a,""' * 20_000}",3,-1.E+5': None,
        '1,30,Ma"le,20000': ("bad_quotes", None),
        '1,30,"Male" ,20000,40,Food,3,10.5': ("bad_quotes", None),
        '1,30,"Male,20000,40,Food,3,10.5': ("bad_quotes", None),
        "x,30": ("too_few_fields", None),
        "\t": ("too_few_fields", None),
        f"{RECORD},": ("too_many_fields", None),
        "," * 30_000: ("too_many_fields", None),
        "1, ,Male,x,40,Food,3,10.5": ("bad_number", 2),
        "1,30,Male,2147483648,40,Food,3,10.5": ("bad_number", 4),
        "1,30,Male,20000,40,Food,3,Infinity": ("bad_number", 8),
    }
    lines = [
        (1, "web", line_no, text)
        for line_no, text in enumerate(['unreadable"header', *expected_faults], 1)
    ]
    malformed_rows = find_malformed_lines(
        table(SCHEMAS["export_lines"], lines), StructType.fromDDL(PURCHASE_SCHEMA)
    ).collect()
    assert {row.line_text: (row.fault, row.field_no) for row in malformed_rows} == {
        line: f for line, f in expected_faults.items() if f
    }


def test_reingestion_overwrites_table(spark, tmp_path):
    exports_dir = tmp_path / "exports"
    output_dir = str(tmp_path / "output")
    write_lines(exports_dir / "web/1.csv", HEADER, RECORD)
    ingest_exports(spark, str(exports_dir), output_dir)
    write_lines(exports_dir / "store/1.csv", HEADER, RECORD)
    ingest_exports(spark, str(exports_dir), output_dir)
    file_ids = rows(
        latest_report(spark, output_dir).read("purchases").select("file_id")
    )
    assert len(file_ids) == len(set(file_ids)) == 2


def test_inspection_previews_and_summarises_each_channel(spark, tmp_path):
    write_lines(tmp_path / "exports/web/10.csv", "other name", *map(str, range(5, 8)))
    write_lines(tmp_path / "exports/web/9 [new].csv", "n", *map(str, range(1, 5)))
    output_dir = str(tmp_path / "output")
    assert rows(inspect_exports(spark, str(tmp_path / "exports"), output_dir)) == [
        ("web", 1, "n", "int", True, 7)
    ]
    report = latest_report(spark, output_dir)
    assert rows(report.read("preview")) == [("web", i, [str(i)]) for i in range(1, 6)]
    assert rows(report.read("columns").select("n", "mean_value", "max_num")) == [
        (7, 4, 7)
    ]


def test_spark_job_count_does_not_grow_with_channel_count(spark, tmp_path):
    def count_spark_jobs(n_channels):
        exports_dir = tmp_path / str(n_channels)
        job_group = f"{n_channels} channels"
        for i in range(n_channels):
            write_lines(exports_dir / f"shop+{i} %/1.csv", f"n,name {i}", f"{i},x")
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            result_df = inspect_exports(spark, str(exports_dir))
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        expected = [
            (f"shop+{i} %", 2, f"name {i}", "string", True, 1)
            for i in range(n_channels)
        ]
        assert rows(result_df.filter("column_no = 2")) == sorted(expected)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))

    assert 0 < count_spark_jobs(200) <= count_spark_jobs(40) < 25
