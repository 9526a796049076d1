"""Tests for reading and writing directories of text files."""

import gzip
import os
from datetime import datetime
from unittest.mock import patch

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql.functions import col, desc

from tallyhouse.errors import OutputOverlapError
from tallyhouse.session import session_settings
from tallyhouse.sources import inbox, sinks
from tallyhouse.sources.archive import restore_text_folder
from tallyhouse.sources.inbox import archive_text_files, read_archive
from tallyhouse.sources.sinks import replace_table, sink_overwrite, write_tsv
from tallyhouse.sources.tables import read_line_table
from tallyhouse.sources.text import (
    scan_categories,
    scan_counts,
    scan_folders,
    scan_invoices,
    scan_lines,
    scan_numbered_lines,
    scan_report,
    scan_short_report,
)
from tallyhouse.storage.overlap import require_disjoint_paths, require_no_input_overlap
from tests.helpers import (
    make_df,
    list_part_files,
    collect_rows,
    count_shuffled_rows,
    stop_at,
    write_text,
    written_lines,
    read_output_text,
)

SMALL_SPLITS = {
    "spark.sql.files.maxPartitionBytes": "700",
    "spark.sql.files.openCostInBytes": "1",
}


def test_scan_handles_all_line_endings_and_gzip_and_skips_hidden_files(spark, tmp_path):
    files = {
        "a/lf": b' "one" \n\nrepeat\nrepeat\n',
        "a/crlf.gz": gzip.compress(b"two\r\n\r\n"),
        "a/deeper/cr": "three\u0085\u2028\rlast".encode(),
        "b/other": b"four\n",
        **dict.fromkeys(
            ["a/_SUCCESS", "a/_n=1", "a/.swap", "a/_temporary/part"], b"hidden\n"
        ),
    }
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(content)
    lines_df = scan_folders(spark, {name: str(tmp_path / name) for name in "ab"})
    expected_a = [
        "",
        "",
        ' "one" ',
        "last",
        "repeat",
        "repeat",
        "three\u0085\u2028",
        "two",
    ]
    assert sorted(collect_rows(lines_df["folder", "line"])) == [
        *(("a", x) for x in expected_a),
        ("b", "four"),
    ]


def test_invalid_utf8_decodes_to_replacement_character(spark, tmp_path):
    # Synthetic invoices with deliberately corrupted seller codes.
    (tmp_path / "in").write_bytes(b"1 S\xff a b c d\n2 S\xfe a b c d\n")
    assert (
        collect_rows(scan_invoices(spark, str(tmp_path)).select("seller_code"))
        == [("S\ufffd",)] * 2
    )


@pytest.mark.parametrize("broken", ["c1", "c1\t", ""])
def test_malformed_category_line_raises_unless_dropped(spark, tmp_path, broken):
    input_dir = write_text(tmp_path, names=["c2\tArt\tignored", broken])
    with pytest.raises(
        PySparkException, match="/names: a category line has under two fields"
    ):
        scan_categories(spark, input_dir).count()
    assert collect_rows(scan_categories(spark, input_dir, on_bad="drop")) == [
        ("c2", "Art")
    ]


@pytest.mark.parametrize("broken", ["S1\tabc", "S1", ""])
def test_malformed_count_line_raises_unless_dropped(spark, tmp_path, broken):
    input_dir = write_text(tmp_path, counts=["\t+3\tignored", broken])
    with pytest.raises(PySparkException, match="not a count"):
        scan_counts(spark, input_dir).count()
    assert collect_rows(scan_counts(spark, input_dir, on_bad="drop")) == [("", 3)]


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    input_dir = write_text(
        tmp_path, a=range(1, 1001), b=range(1001, 1004), c=range(1004, 1500)
    )
    with session_settings(spark, SMALL_SPLITS):
        assert scan_lines(spark, input_dir).select("split_start").distinct().count() > 3
        per_file_df = scan_numbered_lines(spark, input_dir)
        report_df = scan_report(spark, input_dir)
        assert sorted(collect_rows(report_df)) == [(n, str(n)) for n in range(1, 1500)]
        assert collect_rows(report_df.filter("line = '777'")) == [(777, "777")]
        assert count_shuffled_rows(report_df) < 100 and len(report_df.inputFiles()) == 3
    offsets = {"a": 0, "b": 1000, "c": 1003}
    numbered_lines = [
        (offsets[row.file_path[-1]] + row.line_no, row.line)
        for row in per_file_df.collect()
    ]
    assert sorted(numbered_lines) == [(n, str(n)) for n in range(1, 1500)]


def test_archive_rerun_appends_only_new_files(spark, tmp_path):
    input_dir = write_text(tmp_path / "in", a=["x", "x"])
    table_path = str(tmp_path / "table")
    os.utime(tmp_path / "in" / "a", (0, 1_710_037_800))
    archive_text_files(spark, input_dir, table_path)
    write_text(tmp_path / "in", b=["y"])
    archive_text_files(spark, input_dir, table_path)
    archived_df = read_line_table(spark, table_path).orderBy("file_path", "line_no")
    assert collect_rows(archived_df.select("line_no", "line")) == [
        (1, "x"),
        (2, "x"),
        (1, "y"),
    ]
    assert archived_df.first().landed_at == datetime(2024, 3, 10, 2, 30)


def test_archive_keeps_all_versions_of_reused_file_name_across_interruptions(
    spark, tmp_path
):
    input_dir = tmp_path / "in"
    table_path = str(tmp_path / "table")
    archive_text_files(spark, write_text(input_dir, a="AB"), table_path)
    with stop_at(inbox, "move"):
        archive_text_files(spark, write_text(input_dir, a="BA"), table_path)
    assert read_line_table(spark, table_path).count() == 2
    with stop_at(inbox, "move", after=True):
        archive_text_files(spark, str(input_dir), table_path)
    for lines in ("BA", "CDE", "AB"):
        archive_text_files(spark, write_text(input_dir, a=lines), table_path)
    archived_df = read_archive(spark, table_path).orderBy("version", "line_no")
    versioned_lines = " ".join(
        f"{row.version}{row.line}" for row in archived_df.collect()
    )
    assert versioned_lines == "1A 1B 2B 2A 3C 3D 3E 4A 4B"
    assert (
        read_line_table(spark, table_path)
        .select("file_path", "line_no")
        .distinct()
        .count()
        == 9
    )


def test_part_files_in_name_order_match_single_file_output(spark, tmp_path):
    counts_df = spark.range(500).select(
        col("id").cast("string").alias("key"), col("id") % 7
    )
    write_tsv(counts_df, str(tmp_path / "parts"), ["key"])
    with session_settings(spark, {"spark.sql.files.maxRecordsPerFile": "10"}):
        write_tsv(counts_df, str(tmp_path / "one"), ["key"], single_file=True)
    assert (
        len(list_part_files(tmp_path / "parts"))
        > len(list_part_files(tmp_path / "one"))
        == 1
    )
    expected = "".join(
        f"{key}\t{int(key) % 7}\n" for key in sorted(map(str, range(500)))
    )
    assert (
        read_output_text(tmp_path / "parts")
        == read_output_text(tmp_path / "one")
        == expected
    )
    assert sorted(collect_rows(scan_counts(spark, str(tmp_path / "parts")))) == sorted(
        collect_rows(counts_df)
    )


def test_sorted_output_respects_max_ordered_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sinks, "MAX_ORDERED_FILES", 2)
    sink_overwrite(spark.range(100), str(tmp_path), [desc("id")])
    assert len(list_part_files(tmp_path)) == 2
    assert written_lines(tmp_path) == [str(n) for n in reversed(range(100))]


def test_round_trip_preserves_leading_byte_order_mark(spark, tmp_path):
    lines = [f"\ufeff{n:02}" for n in range(20)]
    parts_dir = str(tmp_path / "parts")
    single_file_dir = str(tmp_path / "single")
    sink_overwrite(make_df(spark, line=lines), parts_dir, ["line"])
    sink_overwrite(
        make_df(spark, line=lines), single_file_dir, ["line"], single_file=True
    )
    assert written_lines(parts_dir) == written_lines(single_file_dir) == lines
    for report_df in (
        scan_report(spark, parts_dir),
        scan_short_report(spark, single_file_dir),
    ):
        assert sorted(collect_rows(report_df)) == list(enumerate(lines, 1))
    restored_df = scan_lines(spark, restore_text_folder(make_df(spark, line=lines)))
    assert sorted(row.line for row in restored_df.collect()) == lines


def test_only_sink_overwrite_replaces_existing_output(spark, tmp_path):
    output_dir = write_text(tmp_path, stale=["old"])
    write_text(tmp_path / "_temporary" / "0", part=["left by a stopped run"])
    with pytest.raises(AnalysisException, match="already exists"):
        write_tsv(make_df(spark, line=["new"]), output_dir)
    sink_overwrite(make_df(spark, line=["new"]), output_dir)
    assert written_lines(output_dir) == ["new"]
    assert not (tmp_path / "stale").exists() and not (tmp_path / "_temporary").exists()


@pytest.mark.parametrize("write", [sink_overwrite, replace_table])
@pytest.mark.parametrize(
    "output", ["a b%/in", "a b%", "a b%/in/../in/", "a b%/in/data", "link"]
)
def test_writer_rejects_output_overlapping_its_input(spark, tmp_path, write, output):
    input_dir = write_text(tmp_path / "a b%" / "in", data=["keep"])
    (tmp_path / "link").symlink_to(input_dir)
    with pytest.raises(OutputOverlapError):
        write(scan_lines(spark, input_dir), f"file://{tmp_path}/{output}")
    assert (tmp_path / "a b%" / "in" / "data").read_text() == "keep\n"


@pytest.mark.parametrize(
    ("inputs", "outputs"),
    [
        (["in"], ["in"]),
        (["in"], ["."]),
        (["in"], ["in/out"]),
        (["i*"], ["in"]),
        ([], ["a", "a/b"]),
    ],
)
def test_overlapping_directories_are_rejected_even_when_empty(
    spark, tmp_path, inputs, outputs
):
    (tmp_path / "in").mkdir()
    inputs, outputs = (
        [f"{tmp_path}/{path}" for path in paths] for paths in (inputs, outputs)
    )
    with pytest.raises(OutputOverlapError):
        require_disjoint_paths(spark, inputs, outputs)


def test_overlap_check_avoids_per_file_py4j_calls(spark, tmp_path):
    input_dir = write_text(tmp_path / "in", **{str(n): "x" for n in range(500)})
    lines_df = scan_lines(spark, input_dir)
    gateway = spark.sparkContext._gateway._gateway_client
    with patch.object(gateway, "send_command", wraps=gateway.send_command) as send_spy:
        require_no_input_overlap(lines_df, str(tmp_path / "out"))
        require_disjoint_paths(spark, [f"{input_dir}/*"], [str(tmp_path / "out")])
    # Py4J commands that start with "c" are method calls.
    assert (
        0 < sum(call.args[0].startswith("c") for call in send_spy.call_args_list) < 100
    )


def test_paths_sharing_a_name_prefix_do_not_overlap(spark, tmp_path):
    require_disjoint_paths(
        spark, [f"{tmp_path}/top-in"], [f"{tmp_path}/top", f"{tmp_path}/top2"]
    )
