"""Tests for the files written by the load, export, merge and sort jobs."""

import random
from pathlib import Path

import pytest

from tallyhouse.cli import main
from tallyhouse.plans import exports, loads, stored_reports
from tallyhouse.sources.records import parse_counts
from tallyhouse.sources.tables import read_lines, read_stored_counts
from tests.helpers import (
    book,
    invoice,
    make_lines_df_from_text,
    list_part_files,
    collect_rows,
    sql_rows,
    write_text,
    written_lines,
)


@pytest.mark.parametrize(
    ("command", "source"),
    [("load-invoices", "invoice_lines"), ("load-books", "book_lines")],
)
def test_table_and_quarantine_reconcile_with_input_after_rerun(
    spark, tmp_path, awkward_dir, command, source
):
    output_dirs = [str(tmp_path / "table"), str(tmp_path / "quarantine")]
    previous_input_dir = write_text(
        tmp_path / "earlier", a=[invoice("S"), book("c"), "broken"]
    )
    assert main([command, previous_input_dir, *output_dirs]) == 0
    assert (
        main([command, f"{awkward_dir}/{source}.parquet", *output_dirs, "--archived"])
        == 0
    )

    lines_df = read_lines(spark, awkward_dir, source)
    table_df, quarantine_df = (
        spark.read.parquet(output_dir) for output_dir in output_dirs
    )
    loaded_keys, quarantined_keys, input_keys = (
        collect_rows(df["file_path", "line_no"])
        for df in (table_df, quarantine_df, lines_df)
    )
    assert sorted(loaded_keys + quarantined_keys) == sorted(input_keys)
    assert set(collect_rows(quarantine_df.drop("reason"))) < set(collect_rows(lines_df))
    assert {"blank", "short"} <= {
        reason for (reason,) in collect_rows(quarantine_df.select("reason"))
    }


@pytest.mark.parametrize(
    ("command", "lenient_rows"), [("load-categories", 1), ("load-counts", 2)]
)
def test_failed_strict_load_preserves_existing_table(
    spark, tmp_path, command, lenient_rows
):
    table_dir = str(tmp_path / "table")
    valid_dir = write_text(tmp_path / "sound", a=["a\t1", "b\t2", "c\t3"])
    malformed_dir = write_text(tmp_path / "broken", a=["a\t1", "short"])
    assert main([command, valid_dir, table_dir]) == 0
    assert main([command, malformed_dir, table_dir]) == 1
    assert spark.read.parquet(table_dir).count() == 3
    assert main([command, malformed_dir, table_dir, "--lenient"]) == 0
    assert spark.read.parquet(table_dir).count() == lenient_rows


def test_lines_are_tagged_by_source_file_path(spark, tmp_path):
    input_dir = write_text(
        tmp_path / "in", **{"part-r-0": ["c1\tArt", "short"], "list": ["c1\t5"]}
    )
    assert main(["tag-lines", input_dir, str(tmp_path / "out")]) == 0
    tagged_df = spark.read.parquet(str(tmp_path / "out")).drop("file_path")
    assert sorted(collect_rows(tagged_df)) == [
        ("counts", "c1", "Art"),
        ("names", "c1", "5"),
    ]


def test_generated_reports_can_be_tagged_with_custom_path_marker(spark, tmp_path):
    report_dir = str(tmp_path / "top")
    output_dir = str(tmp_path / "out")
    assert (
        main(
            [
                "top-categories",
                write_text(tmp_path / "books", a=[book("c1")]),
                report_dir,
            ]
        )
        == 0
    )
    assert main(["tag-lines", report_dir, output_dir, "--mark", "/part-"]) == 0
    assert collect_rows(spark.read.parquet(output_dir).drop("file_path")) == [
        ("counts", "c1", "1")
    ]


def test_invoice_export_round_trips(spark, tmp_path):
    lines = [invoice(f"S{n % 12}", str(n % 17)) + " " * (n % 2) for n in range(300)]
    first_dir = str(tmp_path / "first")
    second_dir = str(tmp_path / "second")
    assert (
        main(
            [
                "export-invoices",
                write_text(tmp_path / "in", a=[*lines, "broken"]),
                first_dir,
            ]
        )
        == 0
    )
    assert main(["export-invoices", first_dir, second_dir]) == 0
    expected = sorted(lines, key=lambda line: (line.split(" ")[1], line))
    assert written_lines(first_dir) == written_lines(second_dir) == expected


def test_export_spreads_duplicate_invoices_across_partitions(spark, tmp_path):
    exports.export_invoices_by_seller(
        make_lines_df_from_text(spark, [invoice("S")] * 2000), str(tmp_path)
    )
    line_counts = [
        len(part.read_text().splitlines()) for part in list_part_files(tmp_path)
    ]
    assert sum(line_counts) == 2000 and max(line_counts) < 800


def test_book_export_does_not_quote_or_trim_fields(spark, tmp_path):
    books_dir = write_text(
        tmp_path / "books", a=[book("c1", "1", ' "A\\ '), book("c2", "", "")]
    )
    names_dir = write_text(tmp_path / "names", a=["c1\tArt", "c1\tArts", "short"])
    output_dir = write_text(tmp_path / "out", **{"part-9": ["stale"]})
    assert main(["export-books", books_dir, names_dir, output_dir]) == 0
    assert sorted(written_lines(output_dir)) == ["\t\tc2\tnull", '1\t "A\\ \tc1\tArts']


def test_merged_reports_can_be_merged_again(spark, tmp_path):
    def run_merge(name, *input_args):
        output_dirs = [
            f"{tmp_path}/{name}{suffix}" for suffix in ("", "-bad", "-oversized")
        ]
        assert main(["merge-counts", *input_args, *output_dirs]) == 0
        return f"{tmp_path}/{name}"

    january_dir = write_text(
        tmp_path / "jan", a=["S\t2147483647", "S\t+1", "T\tn/a"], b=["\t-1"]
    )
    february_dir = write_text(tmp_path / "feb", a=["S\t007\tchecked", "\t1"])
    merged_dir = run_merge(
        "both", "--also", february_dir, run_merge("first", january_dir)
    )
    assert written_lines(merged_dir) == ["\t0", "S\t2147483655"]
    quarantine_df = spark.read.parquet(f"{tmp_path}/first-bad")
    assert collect_rows(quarantine_df.select("line_no", "line", "reason")) == [
        (3, "T\tn/a", "bad_count")
    ]


def test_total_overflowing_int64_is_written_to_side_output(spark, tmp_path):
    int64_max = 2**63 - 1
    lines = [
        f"over\t{int64_max}",
        "over\t1",
        f"back\t{int64_max}",
        "back\t5",
        "back\t-5",
    ]
    report_dir, _, overflow_dir = output_dirs = [str(tmp_path / name) for name in "abc"]
    totals_df = stored_reports.write_merged_counts(
        make_lines_df_from_text(spark, lines), *output_dirs
    )
    assert sorted(collect_rows(totals_df)) == [
        ("back", int64_max, 1),
        ("over", None, 1),
    ]
    assert written_lines(report_dir) == [f"back\t{int64_max}"]
    assert collect_rows(spark.read.parquet(overflow_dir)) == [("over", 2**63)]


def test_writes_one_sorted_file_per_report(spark, tmp_path, awkward_dir):
    write_text(tmp_path / "report=stale", **{"part-0": ["stale\t1"]})
    stored_reports.write_sorted_per_file(
        read_stored_counts(spark, awkward_dir), str(tmp_path)
    )
    expected = {}
    ordered_sql = f"{stored_reports.SORTED_PER_FILE_SQL} ORDER BY pos"
    for path, _, seller, cnt, _ in sql_rows(ordered_sql, awkward_dir):
        expected.setdefault(path, []).append(f"{seller}\t{cnt}")
    report_dirs = list(tmp_path.glob("report=*"))
    assert sorted(map(written_lines, report_dirs)) == sorted(expected.values())
    assert all(len(list_part_files(report_dir)) == 1 for report_dir in report_dirs)


def test_multi_chunk_report_is_written_to_single_file(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tallyhouse.sources.sinks.LINES_PER_CHUNK", 7)
    rng = random.Random(1)
    lines = [f"S{n}\t{rng.randrange(-5, 12)}" for n in range(1000)]
    counts_df = parse_counts(make_lines_df_from_text(spark, lines))
    stored_reports.write_sorted_per_file(counts_df, str(tmp_path))
    (report_dir,) = tmp_path.glob("report=file-*")
    assert len(list_part_files(report_dir)) == 1
    assert written_lines(report_dir) == sorted(
        lines, key=lambda line: int(line.split("\t")[1])
    )


def test_cli_sorts_reports_from_text_files(spark, tmp_path):
    input_dir = write_text(tmp_path / "in", a=["z\t10", "y\t9", "x\t9"])
    assert main(["sort-counts", input_dir, str(tmp_path / "out")]) == 0
    (report_dir,) = Path(tmp_path, "out").glob("report=*")
    assert written_lines(report_dir) == ["y\t9", "x\t9", "z\t10"]


def test_cli_writes_query_result_to_parquet(spark, tmp_path, awkward_dir):
    assert main(["query", "load_stored_counts", awkward_dir, str(tmp_path)]) == 0
    actual = collect_rows(spark.read.parquet(str(tmp_path)))
    assert set(actual) == set(sql_rows(loads.STORED_COUNT_TABLE_SQL, awkward_dir))
