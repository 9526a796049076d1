"""Command-line interface. Exits with 0 on success, 1 on job failure and 2 on invalid arguments.

The master and all other Spark settings come from ``spark-submit`` or ``spark-defaults.conf``.
"""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Collection, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.catalog import discover_queries
from tallyhouse.errors import TallyhouseError
from tallyhouse.operators.leaders import DEFAULT_K
from tallyhouse.operators.ordering import CountOrder
from tallyhouse.plans import (
    category_reports,
    exports,
    incremental_counts,
    loads,
    name_history,
    named_counts,
    seller_reports,
    stored_reports,
    upserts,
)
from tallyhouse.sources import records, text
from tallyhouse.sources.inbox import archive_text_files
from tallyhouse.sources.sinks import replace_table
from tallyhouse.sources.tables import read_line_table
from tallyhouse.storage.filesystem import list_names
from tallyhouse.storage.overlap import require_disjoint_paths
from tallyhouse.streaming import categories, intake, sellers
from tallyhouse.streaming.runner import stream_lines

CommandHandler = Callable[[SparkSession, Namespace], object]
AddCommand = Callable[..., ArgumentParser]

_LOG = logging.getLogger("tallyhouse")

_INPUT_PATH_ARGS = {
    "inputs": "a file, folder or quoted glob pattern to read",
    "categories": "the category list as text files",
    "edits": "the edits of the category list",
    "data_dir": "a folder of tables",
    "line_table": "a line table to watch for new files",
    "job_folder": "the folder of an updating or streaming job",
}
_OUTPUT_PATH_ARGS = {
    "intermediate": "the folder to replace with the unnamed list",
    "output": "the folder to replace with the result",
    "quarantine": "the folder to replace with the lines set aside",
    "oversized": "the folder to replace with the totals that do not fit 64 bits",
    "folder": "the folder that keeps this job's tables from run to run",
}

# Readers for the table that each incremental or streaming job maintains in its directory.
_TABLE_READERS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "seller-totals": lambda *args: incremental_counts.seller_totals_table(*args).read(),
    "daily-counts": incremental_counts.read_daily_counts,
    "book-catalog": upserts.read_book_catalog,
    "category-names": lambda *args: upserts.CategoryNameStore(*args).read(),
    "stream-seller-counts": lambda *args: sellers.seller_counts_table(*args).read(),
    "stream-daily-counts": lambda *args: sellers.daily_counts_table(*args).read(),
    "stream-distinct-counts": lambda *args: sellers.distinct_counts_table(*args).read(),
    "stream-top-categories": lambda *args: categories.top_categories_table(
        *args
    ).read(),
    "stream-weekly-categories": lambda *args: categories.weekly_top_table(*args).read(),
    "stream-category-books": categories.read_current_category_counts,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    try:
        spark = SparkSession.builder.appName(f"tallyhouse {args.command}").getOrCreate()
        require_disjoint_paths(
            spark,
            _collect_paths(args, _INPUT_PATH_ARGS),
            _collect_paths(args, _OUTPUT_PATH_ARGS),
        )
        args.run(spark, args)
    except TallyhouseError as error:
        _LOG.error("%s failed: %s", args.command, error)
        return 1
    except Exception:
        _LOG.exception("%s failed", args.command)
        return 1
    return 0


def build_parser() -> ArgumentParser:
    """Build the argument parser. Each subcommand sets ``run`` to its ``(spark, args)`` handler."""
    parser = ArgumentParser(
        prog="tallyhouse", description="Count, rank and audit text records."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add(
        name: str,
        summary: str,
        path_args: Sequence[str],
        handler: CommandHandler,
        choices: Collection[str] = (),
    ) -> ArgumentParser:
        command = subparsers.add_parser(name, help=summary, description=summary)
        command.set_defaults(run=handler)
        if choices:
            command.add_argument(
                "name", choices=choices, metavar="name", help="%(choices)s"
            )
        for arg_name in path_args:
            _add_path_argument(command, arg_name)
        return command

    report_groups = (
        _add_seller_report_commands,
        _add_category_report_commands,
        _add_category_name_commands,
    )
    for add_group in (
        *report_groups,
        _add_load_commands,
        _add_export_commands,
        _add_update_commands,
        _add_stream_commands,
        _add_table_commands,
    ):
        add_group(add)
    return parser


def _add_seller_report_commands(add: AddCommand) -> None:
    def run_report(
        report: seller_reports.Report, spark: SparkSession, args: Namespace
    ) -> None:
        seller_reports.write_seller_report(
            spark, args.inputs, args.output, report, args.single_file
        )

    for name, order_help, report in (
        ("seller-counts", "in seller order", seller_reports.seller_counts),
        (
            "sellers-by-count-desc",
            "busiest first",
            seller_reports.sellers_by_count_desc,
        ),
        (
            "seller-ranking",
            "busiest first, ties by seller",
            seller_reports.seller_ranking,
        ),
        ("sellers-by-count-asc", "quietest first", seller_reports.sellers_by_count_asc),
    ):
        summary = f"invoices per seller, {order_help}"
        command = add(name, summary, ["inputs", "output"], partial(run_report, report))
        command.add_argument(
            "--single-file", action="store_true", help="write just one file"
        )


def _add_category_report_commands(add: AddCommand) -> None:
    def run_top(spark: SparkSession, args: Namespace) -> None:
        category_reports.write_top_categories(spark, args.inputs, args.output, args.k)

    def run_named_top(order: CountOrder, spark: SparkSession, args: Namespace) -> None:
        category_reports.write_named_top_categories(
            spark,
            args.inputs,
            args.categories,
            args.intermediate,
            args.output,
            order,
            args.k,
        )

    _add_k_option(
        add(
            "top-categories",
            "the largest book categories",
            ["inputs", "output"],
            run_top,
        )
    )
    path_args = ["inputs", "categories", "intermediate", "output"]
    for name, order_help, order in (
        ("top-categories-named", "largest first", CountOrder.COUNT_DESC_KEY_DESC),
        ("top-categories-by-id", "in id order", CountOrder.KEY),
    ):
        _add_k_option(
            add(
                name,
                f"the named top categories, {order_help}",
                path_args,
                partial(run_named_top, order),
            )
        )


def _add_category_name_commands(add: AddCommand) -> None:
    def run_count_and_name(spark: SparkSession, args: Namespace) -> None:
        named_counts.count_and_name(
            spark,
            args.inputs,
            args.categories,
            args.intermediate,
            args.output,
            args.mark,
        )

    def run_name_counts(spark: SparkSession, args: Namespace) -> None:
        named_counts.write_named_counts(
            spark, args.inputs, args.categories, args.output, args.mark
        )

    def run_name_history(spark: SparkSession, args: Namespace) -> None:
        read_lines = read_line_table if args.archived else text.scan_numbered_lines
        categories_df = records.parse_categories(
            read_lines(spark, args.categories), on_bad="drop"
        )
        edits_df = records.parse_categories(
            read_lines(spark, args.edits), on_bad="drop"
        )
        books_df = records.parse_books(_lines(spark, args, numbered=False))
        name_history.write_name_history(books_df, categories_df, edits_df, args.output)

    path_args = ["inputs", "categories", "intermediate", "output"]
    _add_mark_option(
        add(
            "count-and-name",
            "store all category counts and name them",
            path_args,
            run_count_and_name,
        )
    )
    path_args = ["inputs", "categories", "output"]
    _add_mark_option(
        add("name-counts", "name stored category counts", path_args, run_name_counts)
    )
    path_args = ["inputs", "categories", "edits", "output"]
    _add_archived_option(
        add(
            "name-history",
            "count records under each name over time",
            path_args,
            run_name_history,
        )
    )


def _add_load_commands(add: AddCommand) -> None:
    def run_archive(spark: SparkSession, args: Namespace) -> None:
        archive_text_files(spark, args.inputs, args.folder)

    def run_load_invoices(spark: SparkSession, args: Namespace) -> None:
        loads.load_invoices(_lines(spark, args), args.output, args.quarantine)

    def run_load_books(spark: SparkSession, args: Namespace) -> None:
        loads.load_books(_lines(spark, args), args.output, args.quarantine)

    def run_load_categories(spark: SparkSession, args: Namespace) -> None:
        loads.load_categories(
            spark, args.inputs, args.output, "drop" if args.lenient else "fail"
        )

    def run_load_counts(spark: SparkSession, args: Namespace) -> None:
        loads.load_stored_counts(
            _lines(spark, args), args.output, strict=not args.lenient
        )

    def run_tag_lines(spark: SparkSession, args: Namespace) -> None:
        lines_df = _lines(spark, args, numbered=False)
        replace_table(loads.tag_lines_by_path(lines_df, mark=args.mark), args.output)

    tag_command = add(
        "tag-lines",
        "label lines by their file's path",
        ["inputs", "output"],
        run_tag_lines,
    )
    _add_mark_option(_add_archived_option(tag_command))
    add(
        "archive",
        "append text files to a line table",
        ["inputs", "folder"],
        run_archive,
    )
    path_args = ["inputs", "output", "quarantine"]
    _add_archived_option(
        add(
            "load-invoices",
            "make the typed invoice table",
            path_args,
            run_load_invoices,
        )
    )
    _add_archived_option(
        add("load-books", "make the book table", path_args, run_load_books)
    )
    for command in (
        add(
            "load-categories",
            "make the category lookup",
            ["inputs", "output"],
            run_load_categories,
        ),
        _add_archived_option(
            add(
                "load-counts",
                "type stored reports",
                ["inputs", "output"],
                run_load_counts,
            )
        ),
    ):
        command.add_argument(
            "--lenient", action="store_true", help="go on past broken lines"
        )


def _add_export_commands(add: AddCommand) -> None:
    def run_export_invoices(spark: SparkSession, args: Namespace) -> None:
        exports.export_invoices_by_seller(
            text.scan_lines(spark, args.inputs), args.output
        )

    def run_export_books(spark: SparkSession, args: Namespace) -> None:
        categories_df = text.scan_categories(spark, args.categories, on_bad="drop")
        exports.export_books_with_names(
            text.scan_lines(spark, args.inputs), categories_df, args.output
        )

    def run_merge_counts(spark: SparkSession, args: Namespace) -> None:
        output_paths = (args.output, args.quarantine, args.oversized)
        stored_reports.write_merged_counts(_lines(spark, args), *output_paths)

    def run_sort_counts(spark: SparkSession, args: Namespace) -> None:
        counts_df = records.parse_counts(_lines(spark, args), on_bad="drop")
        stored_reports.write_sorted_per_file(counts_df, args.output)

    add(
        "export-invoices",
        "all invoices in seller order",
        ["inputs", "output"],
        run_export_invoices,
    )
    add(
        "export-books",
        "all records with names",
        ["inputs", "categories", "output"],
        run_export_books,
    )
    path_args = ["inputs", "output", "quarantine", "oversized"]
    _add_archived_option(
        add("merge-counts", "add up reports", path_args, run_merge_counts)
    )
    _add_archived_option(
        add(
            "sort-counts",
            "sort each report by count",
            ["inputs", "output"],
            run_sort_counts,
        )
    )


def _add_update_commands(add: AddCommand) -> None:
    def run_update_seller_totals(spark: SparkSession, args: Namespace) -> None:
        invoices_df = records.parse_invoices(_lines(spark, args, numbered=False))
        if not incremental_counts.apply_seller_load(
            invoices_df, args.folder, args.load
        ):
            _LOG.warning("skipped the load %s, which was applied before", args.load)

    def run_update_daily_counts(spark: SparkSession, args: Namespace) -> None:
        invoices_df = records.parse_invoices(_lines(spark, args, numbered=False))
        incremental_counts.apply_daily_load(invoices_df, args.folder, args.load)

    def run_update_book_catalog(spark: SparkSession, args: Namespace) -> None:
        upserts.apply_book_load(records.parse_books(_lines(spark, args)), args.folder)

    def run_store_category_list(spark: SparkSession, args: Namespace) -> None:
        upserts.CategoryNameStore(spark, args.folder).store_list(_lines(spark, args))

    def run_edit_category_names(spark: SparkSession, args: Namespace) -> None:
        upserts.CategoryNameStore(spark, args.folder).apply_edits(_lines(spark, args))

    for name, summary, handler in (
        (
            "update-seller-totals",
            "merge a load into the seller totals",
            run_update_seller_totals,
        ),
        (
            "update-daily-counts",
            "correct the issue days that a load touches",
            run_update_daily_counts,
        ),
        (
            "update-book-catalog",
            "merge listings into the book catalog",
            run_update_book_catalog,
        ),
        (
            "store-category-list",
            "put the master list into the category lookup",
            run_store_category_list,
        ),
        (
            "edit-category-names",
            "apply edits to the category lookup",
            run_edit_category_names,
        ),
    ):
        command = _add_archived_option(
            add(name, summary, ["inputs", "folder"], handler)
        )
        if handler in (run_update_seller_totals, run_update_daily_counts):
            command.add_argument("--load", required=True, help="this load's own name")


def _add_stream_commands(add: AddCommand) -> None:
    def run_stream(
        job: Callable[..., None], spark: SparkSession, args: Namespace
    ) -> None:
        options = {"every": args.every}
        if "categories" in args:
            options["categories"] = text.scan_categories(
                spark, args.categories, on_bad="drop"
            )
        job(
            stream_lines(spark, args.line_table, args.files_per_batch),
            args.folder,
            **options,
        )

    def add_stream_command(
        name: str, target_help: str, job: Callable[..., None], *lookup_args: str
    ) -> None:
        path_args = ["line_table", *lookup_args, "folder"]
        command = add(
            f"stream-{name}",
            f"keep {target_help} current",
            path_args,
            partial(run_stream, job),
        )
        command.add_argument(
            "--every", help="keep running with this interval, e.g. '5 minutes'"
        )
        command.add_argument(
            "--files-per-batch", type=int, help="most files to take at a time"
        )

    add_stream_command(
        "intake", "the invoice table and its quarantine", intake.take_in_invoices
    )
    add_stream_command("seller-counts", "seller counts", sellers.keep_seller_counts)
    add_stream_command(
        "distinct-counts",
        "distinct invoice counts",
        sellers.keep_distinct_seller_counts,
    )
    add_stream_command(
        "top-categories",
        "the named top ten",
        categories.keep_top_categories,
        "categories",
    )
    add_stream_command(
        "category-books", "books per category", categories.keep_current_category_counts
    )
    add_stream_command(
        "daily-counts", "on-time daily counts", sellers.keep_daily_seller_counts
    )
    add_stream_command(
        "weekly-categories", "seven-day top tens", categories.keep_weekly_top_categories
    )


def _add_table_commands(add: AddCommand) -> None:
    queries = discover_queries()

    def run_query(spark: SparkSession, args: Namespace) -> None:
        replace_table(queries[args.name](spark, args.data_dir), args.output)

    def run_snapshot(spark: SparkSession, args: Namespace) -> None:
        if not list_names(spark, args.job_folder):
            raise TallyhouseError(f"no job has written to {args.job_folder}")
        replace_table(_TABLE_READERS[args.name](spark, args.job_folder), args.output)

    summary = "write a ready-made query's result as Parquet"
    add("query", summary, ["data_dir", "output"], run_query, choices=sorted(queries))
    summary = "write the current rows of a job's table as plain Parquet"
    add(
        "snapshot",
        summary,
        ["job_folder", "output"],
        run_snapshot,
        choices=list(_TABLE_READERS),
    )


def _add_path_argument(command: ArgumentParser, arg_name: str) -> None:
    help_text = (_INPUT_PATH_ARGS | _OUTPUT_PATH_ARGS)[arg_name]
    if arg_name != "inputs":
        command.add_argument(arg_name, help=help_text)
        return
    # With variadic positional inputs, omitting the output path would overwrite the last input.
    command.add_argument(
        arg_name, nargs=1, action="extend", metavar="input", help=help_text
    )
    command.add_argument(
        "--also", dest=arg_name, action="append", metavar="INPUT", help="one more"
    )


def _add_k_option(command: ArgumentParser) -> None:
    command.add_argument("-k", type=int, default=DEFAULT_K, help="length of the list")


def _add_mark_option(command: ArgumentParser) -> None:
    help_text = "what the path of a count file contains (default: %(default)s)"
    command.add_argument("--mark", default=loads.COUNT_FILE_MARKER, help=help_text)


def _add_archived_option(command: ArgumentParser) -> ArgumentParser:
    command.add_argument(
        "--archived", action="store_true", help="the inputs are line tables"
    )
    return command


def _lines(spark: SparkSession, args: Namespace, numbered: bool = True) -> DataFrame:
    if args.archived:
        return read_line_table(spark, *args.inputs)
    return (text.scan_numbered_lines if numbered else text.scan_lines)(
        spark, args.inputs
    )


def _collect_paths(args: Namespace, path_args: dict[str, str]) -> list[str]:
    return [
        path
        for arg_name in path_args
        for path in text.as_list(getattr(args, arg_name, []))
    ]
