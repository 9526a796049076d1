"""End-to-end CLI tests for the seller and category reports, with text input and output."""

import os
import subprocess
import sys
from pathlib import Path

import pytest

from tallyhouse.cli import main
from tallyhouse.errors import IncompleteOutputError
from tallyhouse.plans import category_reports, seller_reports
from tallyhouse.sources.text import scan_books, scan_categories, scan_invoices
from tests.helpers import (
    book,
    list_part_files,
    collect_rows,
    write_text,
    written_lines,
    read_output_text,
)

VALID_LINES = ["i01 S9 a b c d", "i02 S9 a b c d", "i03 S10 a b c d", "i03 S10 a b c d"]
VALID_LINES += [
    "i04 S2 a b c d",
    "i05 S2 a b c d  ",
    "i06 S2 a  c d",
    "i07  a b c d",
    " S7 a b c d",
]
MALFORMED_LINES = [
    "i08 S8 a b c",
    "i09 S8 a b c ",
    "i10 S8 a b c d e",
    "i12\tS8\ta\tb\tc\td",
    "",
    "   ",
]

RECORD_COUNTS = {"c1": 6, "c2": 4, "c3": 4, "c4": 3, "c5": 3, "c6": 3, "c7": 2, "c8": 2}
RECORD_COUNTS |= dict.fromkeys(["c9", "c10", "c11", "c12"], 1)
NAMES = ["c1\t小说", "c2\tArt", "c2\tArts", "c4\tLaw\tignored", "c5\tMaps", "c6\tMusic"]
NAMES += ["c7\tPoetry", "c8\tScience Fiction", "c9\tSport", "c12\tWine", "c99\tUnused"]
TOP_TEN = [
    ("c1", 6, "小说"),
    ("c3", 4, None),
    ("c2", 4, "Arts"),
    ("c6", 3, "Music"),
    ("c5", 3, "Maps"),
    ("c4", 3, "Law"),
    ("c8", 2, "Science Fiction"),
    ("c7", 2, "Poetry"),
    ("c9", 1, "Sport"),
    ("c12", 1, "Wine"),
]


def book_lines(category_counts):
    return [
        book(category)
        for category, count in category_counts.items()
        for _ in range(count)
    ]


@pytest.fixture
def invoices(tmp_path):
    return write_text(
        tmp_path / "invoices", a=VALID_LINES[::2] + MALFORMED_LINES, b=VALID_LINES[1::2]
    )


@pytest.fixture
def books(tmp_path):
    return write_text(
        tmp_path / "books", a=[*book_lines(RECORD_COUNTS), "x\t" * 9 + "c1", book("")]
    )


@pytest.fixture
def names(tmp_path):
    return write_text(tmp_path / "names", a=NAMES)


@pytest.mark.parametrize(
    ("command", "report"),
    [
        ("seller-counts", "\t1\nS10\t2\nS2\t3\nS7\t1\nS9\t2\n"),
        ("sellers-by-count-desc", "S2\t3\nS10\t2\nS9\t2\n\t1\nS7\t1\n"),
        ("seller-ranking", "S2\t3\nS10\t2\nS9\t2\n\t1\nS7\t1\n"),
        ("sellers-by-count-asc", "\t1\nS7\t1\nS10\t2\nS9\t2\nS2\t3\n"),
    ],
)
def test_seller_reports_match_expected_output_exactly(
    spark, tmp_path, invoices, command, report
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    scratch_before = set(checkpoint_dir.iterdir())
    output_dir = write_text(tmp_path / "out", **{"part-99999": ["stale\t1"]})
    assert main([command, invoices, output_dir]) == 0
    assert (
        read_output_text(output_dir) == report and len(list_part_files(output_dir)) > 1
    )
    assert main([command, invoices, output_dir, "--single-file"]) == 0
    assert (
        read_output_text(output_dir) == report and len(list_part_files(output_dir)) == 1
    )
    assert set(checkpoint_dir.iterdir()) == scratch_before


def test_seller_report_dataframes_are_sorted(spark, invoices):
    def collect_sellers(report_fn):
        return [
            seller
            for seller, _ in collect_rows(report_fn(scan_invoices(spark, invoices)))
        ]

    assert collect_sellers(seller_reports.seller_counts) == [
        "",
        "S10",
        "S2",
        "S7",
        "S9",
    ]
    assert collect_sellers(seller_reports.seller_ranking) == [
        "S2",
        "S10",
        "S9",
        "",
        "S7",
    ]
    assert collect_sellers(seller_reports.sellers_by_count_asc) == [
        "",
        "S7",
        "S10",
        "S9",
        "S2",
    ]
    sellers = collect_sellers(seller_reports.sellers_by_count_desc)
    assert (sellers[0], set(sellers[1:3]), set(sellers[3:])) == (
        "S2",
        {"S9", "S10"},
        {"", "S7"},
    )


def test_category_report_dataframes_match_expected_rows(spark, books, names):
    books_df = scan_books(spark, books)
    categories_df = scan_categories(spark, names)
    assert (
        collect_rows(category_reports.top_categories_named(books_df, categories_df))
        == TOP_TEN
    )
    assert collect_rows(
        category_reports.top_categories_by_id(books_df, categories_df)
    ) == sorted(TOP_TEN)


@pytest.mark.parametrize(
    ("command", "report"),
    [("top-categories-named", TOP_TEN), ("top-categories-by-id", sorted(TOP_TEN))],
)
def test_named_reports_overwrite_both_output_dirs(
    spark, tmp_path, books, names, command, report
):
    top_dir, output_dir = (
        write_text(tmp_path / name, **{"part-9": ["stale"]}) for name in ("top", "out")
    )
    assert main([command, books, names, top_dir, output_dir]) == 0
    assert written_lines(top_dir) == [f"{key}\t{cnt}" for key, cnt, _ in TOP_TEN]
    assert written_lines(output_dir) == [
        f"{key}\t{cnt}\t{name or 'null'}" for key, cnt, name in report
    ]
    assert len(list_part_files(top_dir)) == len(list_part_files(output_dir)) == 1


def test_top_categories_returns_all_when_fewer_than_ten(spark, tmp_path):
    counts = {
        f"01.01.{n:02}.00.00.00": cnt
        for n, cnt in enumerate([713, 5750, 7275, 2958, 1316])
    }
    books_df = scan_books(spark, write_text(tmp_path, a=book_lines(counts)))
    expected = sorted(counts.items(), key=lambda item: -item[1])
    assert collect_rows(category_reports.top_categories(books_df)) == expected


def test_top_categories_aggregates_all_inputs_before_ranking(spark, tmp_path):
    first_dir, second_dir = (
        write_text(
            tmp_path / name,
            a=book_lines({f"{name}{n}": 3 for n in range(10)} | {"z": 2}),
        )
        for name in "ab"
    )
    assert (
        main(
            [
                "top-categories",
                first_dir,
                str(tmp_path / "out"),
                "--also",
                second_dir,
                "-k",
                "3",
            ]
        )
        == 0
    )
    assert written_lines(tmp_path / "out") == ["z\t4", "b9\t3", "b8\t3"]


@pytest.mark.parametrize("records", [RECORD_COUNTS, {}])
def test_malformed_category_line_fails_job_before_writing(spark, tmp_path, records):
    books_dir = write_text(tmp_path / "books", a=book_lines(records))
    names_dir = write_text(tmp_path / "names", a=[*NAMES, "not among the leaders"])
    output_dir = write_text(tmp_path / "out", **{"part-0": ["earlier"]})
    assert (
        main(
            [
                "top-categories-named",
                books_dir,
                names_dir,
                str(tmp_path / "top"),
                output_dir,
            ]
        )
        == 1
    )
    assert written_lines(output_dir) == ["earlier"] and not (tmp_path / "top").exists()


def test_no_report_is_written_if_counting_fails(spark, tmp_path, books, names):
    # Simulate a corrupt gzip file.
    Path(books, "broken.gz").write_bytes(b"not gzip")
    output_dir = tmp_path / "out"
    assert (
        main(
            [
                "top-categories-named",
                books,
                names,
                str(tmp_path / "top"),
                str(output_dir),
            ]
        )
        == 1
    )
    assert not output_dir.exists()


@pytest.mark.parametrize("command", ["top-categories-named", "count-and-name"])
def test_failed_rerun_marks_outputs_incomplete(spark, tmp_path, books, names, command):
    output_dirs = [str(tmp_path / "counts"), str(tmp_path / "out")]
    assert main([command, books, names, *output_dirs]) == 0
    # Simulate a corrupt gzip file.
    corrupt_dir = write_text(tmp_path / "broken", **{"a.gz": ["not gzip"]})
    assert main([command, corrupt_dir, names, *output_dirs]) == 1
    for output_dir in output_dirs:
        with pytest.raises(IncompleteOutputError):
            category_reports.read_category_report(spark, output_dir)
    assert main(["name-counts", output_dirs[0], names, output_dirs[1]]) == 1
    assert main([command, books, names, *output_dirs]) == 0
    assert not list(tmp_path.rglob("_UNFINISHED"))


@pytest.mark.parametrize("mark", [[], ["--mark", "/stored/"]])
def test_joins_names_to_stored_counts_with_or_without_books_input(
    spark, tmp_path, books, names, mark
):
    counts_dir = str(tmp_path / "stored")
    output_dir = str(tmp_path / "out")
    assert main(["count-and-name", books, names, counts_dir, output_dir, *mark]) == 0
    expected = [*TOP_TEN, ("c11", 1, None), ("c10", 1, None)]
    assert written_lines(output_dir) == [
        f"{key}\t{cnt}\t{name or 'null'}" for key, cnt, name in expected
    ]
    write_text(Path(names), b=["c3\tNamed"])
    assert main(["name-counts", counts_dir, names, output_dir, *mark]) == 0
    assert written_lines(output_dir)[1] == "c3\t4\tNamed"
    write_text(Path(names), b=["short"])
    assert main(["name-counts", counts_dir, names, output_dir, *mark]) == 1


def test_jobs_refuse_to_overwrite_inputs(spark, tmp_path, invoices, books, names):
    output_dir = str(tmp_path / "out")
    assert main(["seller-counts", invoices, invoices]) == 1
    assert main(["top-categories", books, str(tmp_path)]) == 1
    assert main(["top-categories-named", books, names, names, output_dir]) == 1
    assert main(["top-categories-named", books, names, output_dir, books]) == 1
    assert main(["top-categories-named", books, names, output_dir, output_dir]) == 1
    assert main(["count-and-name", books, names, output_dir, names]) == 1
    assert not list(tmp_path.rglob("_UNFINISHED"))
    assert all(Path(input_dir, "a").exists() for input_dir in (invoices, books, names))


def test_cli_returns_nonzero_exit_code_on_failure(tmp_path):
    def run_cli(*args):
        submit_args = "--master local[1] --conf spark.ui.enabled=false pyspark-shell"
        return subprocess.run(
            [sys.executable, "-m", "tallyhouse", *args],
            cwd=Path(__file__).parents[1],
            env=os.environ | {"PYSPARK_SUBMIT_ARGS": submit_args},
            capture_output=True,
            timeout=300,
        ).returncode

    assert (
        run_cli("seller-counts", str(tmp_path / "missing"), str(tmp_path / "out")) == 1
    )
    assert run_cli("seller-counts") == 2
