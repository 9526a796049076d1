"""Reports of invoice counts per seller, in four sort orders.

Every six-field line counts as an invoice, including duplicates, and seller codes are compared
without normalization.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, left, length, substring_index

from tallyhouse.functions.delimited import TAB
from tallyhouse.operators.aggregates import count_by_key
from tallyhouse.operators.ordering import (
    CountOrder,
    sort_by_key,
    sort_count_asc,
    sort_count_desc,
    sort_count_desc_key_asc,
)
from tallyhouse.operators.positions import with_rank
from tallyhouse.sources.archive import as_text_folder
from tallyhouse.sources.records_sql import SELLER_COUNTS_CTE
from tallyhouse.sources.sinks import sink_overwrite
from tallyhouse.sources.tables import read_lines
from tallyhouse.sources.text import Paths, as_list, scan_invoices, scan_report
from tallyhouse.storage.overlap import require_disjoint_paths
from tallyhouse.storage.scratch import create_scratch_folder
from tallyhouse.storage.unfinished import mark_unfinished

Report = Callable[[DataFrame], DataFrame]


def seller_counts(invoices: DataFrame) -> DataFrame:
    """Count invoices per seller, sorted by seller code."""
    return sort_by_key(count_by_key(invoices, "seller_code"), "seller_code")


def sellers_by_count_desc(invoices: DataFrame) -> DataFrame:
    """Count invoices per seller, sorted by descending count with ties in unspecified order."""
    return sort_count_desc(count_by_key(invoices, "seller_code"))


def seller_ranking(invoices: DataFrame) -> DataFrame:
    """Count invoices per seller, sorted by descending count, then seller code."""
    return sort_count_desc_key_asc(count_by_key(invoices, "seller_code"), "seller_code")


def sellers_by_count_asc(invoices: DataFrame) -> DataFrame:
    """Count invoices per seller, sorted by ascending count, then seller code."""
    return sort_count_asc(count_by_key(invoices, "seller_code"), "seller_code")


# Map each report to a compatible total order so that its output files are deterministic.
_REPORT_SORT_ORDERS: dict[Report, CountOrder] = {
    seller_counts: CountOrder.KEY,
    sellers_by_count_desc: CountOrder.COUNT_DESC_KEY_ASC,
    seller_ranking: CountOrder.COUNT_DESC_KEY_ASC,
    sellers_by_count_asc: CountOrder.COUNT_ASC,
}


def write_seller_report(
    spark: SparkSession,
    inputs: Paths,
    output: str,
    report: Report = seller_counts,
    single_file: bool = False,
) -> None:
    """Count the invoices in text files and overwrite ``output`` with ``seller TAB count`` lines.

    ``report`` must be one of the four functions above. Counting and sorting run in a single
    Spark plan, so no intermediate output is written.
    """
    require_disjoint_paths(spark, as_list(inputs), [output])
    mark_unfinished(spark, output)
    counts = report(scan_invoices(spark, inputs))
    sink_overwrite(
        counts, output, _REPORT_SORT_ORDERS[report].of("seller_code"), single_file
    )


def read_seller_report(spark: SparkSession, folder: str) -> DataFrame:
    """Read a report as ``seller_code``, ``cnt``, line number ``pos`` and ``report_line``.

    Lines are split on the last tab because a seller code can itself contain tabs.
    """
    count_text = substring_index("line", TAB, -1)
    return scan_report(spark, folder).select(
        left("line", length("line") - length(count_text) - 1).alias("seller_code"),
        count_text.cast("bigint").alias("cnt"),
        "pos",
        col("line").alias("report_line"),
    )


def query_seller_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the invoice count report sorted by seller code and return its lines."""
    return _report_from_archive(spark, data_dir, seller_counts)


def query_sellers_by_count_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the report by descending count; ``first_pos`` is each count's first line."""
    lines = _report_from_archive(spark, data_dir, sellers_by_count_desc).drop(
        "report_line"
    )
    return with_rank(lines, ["cnt"], "first_pos")


def query_seller_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the ranking of all sellers by invoice count, breaking ties by seller code."""
    return _report_from_archive(spark, data_dir, seller_ranking).drop("report_line")


def query_sellers_by_count_asc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the report by ascending count, globally sorted across its files."""
    return _report_from_archive(spark, data_dir, sellers_by_count_asc).drop(
        "report_line"
    )


def _report_from_archive(
    spark: SparkSession, data_dir: str, report: Report
) -> DataFrame:
    output = create_scratch_folder(spark, "seller-report")
    with as_text_folder(read_lines(spark, data_dir, "invoice_lines")) as invoices:
        write_seller_report(spark, invoices, output, report)
    return read_seller_report(spark, output)


SELLER_COUNTS_SQL = f"""
WITH {SELLER_COUNTS_CTE}
SELECT seller_code, cnt, row_number() OVER (ORDER BY seller_code) AS pos,
       seller_code || chr(9) || cnt AS report_line
FROM sellers"""

SELLERS_BY_COUNT_DESC_SQL = f"""
WITH {SELLER_COUNTS_CTE}
SELECT seller_code, cnt, row_number() OVER (ORDER BY cnt DESC, seller_code) AS pos,
       rank() OVER (ORDER BY cnt DESC) AS first_pos
FROM sellers"""

SELLER_RANKING_SQL = f"""
WITH {SELLER_COUNTS_CTE}
SELECT seller_code, cnt, row_number() OVER (ORDER BY cnt DESC, seller_code) AS pos FROM sellers"""

SELLERS_BY_COUNT_ASC_SQL = f"""
WITH {SELLER_COUNTS_CTE}
SELECT seller_code, cnt, row_number() OVER (ORDER BY cnt, seller_code) AS pos FROM sellers"""
