"""Common queries on buyers, publishers and authors, each built around a single operator."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.aggregates import (
    count_by_key,
    merge_counts,
    deduplicate_by_key,
)
from tallyhouse.operators.leaders import top_k
from tallyhouse.operators.lookup import lookup_left_join
from tallyhouse.operators.ordering import (
    sort_by_key,
    sort_count_asc,
    sort_count_desc,
    sort_count_desc_key_asc,
    sort_count_desc_key_desc,
    sort_within_partitions,
)
from tallyhouse.operators.positions import with_position_presorted, with_rank
from tallyhouse.sources.records_sql import (
    BOOKS_CTE,
    INVOICES_CTE,
    SELLER_COUNTS_CTE,
    STORED_COUNTS_CTE,
    SELLER_UNITS_CTE,
)
from tallyhouse.sources.sinks import write_tsv
from tallyhouse.sources.tables import (
    read_books,
    read_invoices,
    read_seller_units,
    read_stored_counts,
)
from tallyhouse.sources.text import scan_report
from tallyhouse.storage.scratch import create_scratch_folder

_BUYER_COUNTS_CTE = f"{INVOICES_CTE}, buyers AS (SELECT buyer_code, count(*) AS cnt FROM invoices GROUP BY 1)"
_AUTHOR_COUNTS_CTE = (
    f"{BOOKS_CTE}, authors AS (SELECT author, count(*) AS cnt FROM books GROUP BY 1)"
)
_PUBLISHER_COUNTS_CTE = f"{BOOKS_CTE}, publishers AS (SELECT publisher, count(*) AS cnt FROM books GROUP BY 1)"


def query_count_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invoices per buyer."""
    return count_by_key(read_invoices(spark, data_dir), "buyer_code")


BUYER_COUNTS_SQL = f"WITH {_BUYER_COUNTS_CTE} SELECT * FROM buyers"


def query_merge_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the counts in each stored report."""
    return merge_counts(read_stored_counts(spark, data_dir), "file_path")


REPORT_TOTALS_SQL = f"""
WITH {STORED_COUNTS_CTE} SELECT file_path, sum(cnt)::BIGINT AS cnt FROM stored_counts GROUP BY 1"""


def query_one_value_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the seller register to one name per seller code."""
    return deduplicate_by_key(
        read_seller_units(spark, data_dir), "seller_code", "seller_name"
    )


SELLER_NAMES_SQL = """
SELECT seller_code, max(seller_name) AS seller_name FROM seller_units GROUP BY seller_code"""


def query_lookup_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invoices per seller and left join the registered seller name."""
    counts = count_by_key(read_invoices(spark, data_dir), "seller_code")
    units = read_seller_units(spark, data_dir)
    return lookup_left_join(counts, units, "seller_code", "seller_name")


NAMED_SELLER_COUNTS_SQL = f"""
WITH {SELLER_COUNTS_CTE}, {SELLER_UNITS_CTE}
SELECT seller_code, cnt, seller_name FROM sellers LEFT JOIN units USING (seller_code)"""


def query_sort_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return book counts per publisher, sorted by publisher name."""
    return with_position_presorted(
        sort_by_key(_count_books_by(spark, data_dir, "publisher"), "publisher")
    )


PUBLISHER_INDEX_SQL = f"""
WITH {_PUBLISHER_COUNTS_CTE} SELECT *, row_number() OVER (ORDER BY publisher) AS pos FROM publishers"""


def query_sort_count_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank authors by descending book count; ties share the same ``place``."""
    sorted_counts = with_position_presorted(
        sort_count_desc(_count_books_by(spark, data_dir, "author"))
    )
    return with_rank(sorted_counts, ["cnt"]).drop("pos")


AUTHOR_PLACES_SQL = f"""
WITH {_AUTHOR_COUNTS_CTE} SELECT *, rank() OVER (ORDER BY cnt DESC) AS place FROM authors"""


def query_sort_count_desc_key_asc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank buyers by descending invoice count, breaking ties by ascending buyer code."""
    return with_position_presorted(
        sort_count_desc_key_asc(query_count_by_key(spark, data_dir), "buyer_code")
    )


BUYER_RANKING_SQL = f"""
WITH {_BUYER_COUNTS_CTE} SELECT *, row_number() OVER (ORDER BY cnt DESC, buyer_code) AS pos FROM buyers"""


def query_sort_count_desc_key_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all categories by book count, then id, both descending, as in the top ten report."""
    counts = _count_books_by(spark, data_dir, "category_id")
    return with_position_presorted(sort_count_desc_key_desc(counts, "category_id"))


CATEGORY_RANKING_SQL = f"""
WITH {BOOKS_CTE}
SELECT category_id, count(*) AS cnt, row_number() OVER (ORDER BY cnt DESC, category_id DESC) AS pos
FROM books GROUP BY category_id"""


def query_sort_count_asc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort publishers by ascending book count, which tends to surface misspelled names."""
    return with_position_presorted(
        sort_count_asc(_count_books_by(spark, data_dir, "publisher"), "publisher")
    )


SMALLEST_PUBLISHERS_FIRST_SQL = f"""
WITH {_PUBLISHER_COUNTS_CTE} SELECT *, row_number() OVER (ORDER BY cnt, publisher) AS pos FROM publishers"""


def query_sort_within_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the stored counts within each input partition, without a shuffle."""
    counts = read_stored_counts(spark, data_dir).select(
        "file_path", "seller_code", "cnt"
    )
    return sort_within_partitions(counts, "cnt", "seller_code")


STORED_COUNT_ROWS_SQL = f"""
WITH {STORED_COUNTS_CTE} SELECT file_path, seller_code, cnt FROM stored_counts"""


def query_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten buyers by invoice count."""
    return top_k(query_count_by_key(spark, data_dir), "buyer_code")


TOP_BUYERS_SQL = f"WITH {_BUYER_COUNTS_CTE} SELECT * FROM buyers ORDER BY cnt DESC, buyer_code DESC LIMIT 10"


def query_sink_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all sellers with their counts and names as TSV, and read the lines back."""
    report_path = f"{create_scratch_folder(spark, 'seller-directory')}/report"
    write_tsv(query_lookup_left_join(spark, data_dir), report_path, ["seller_code"])
    return scan_report(spark, report_path)


SELLER_DIRECTORY_SQL = f"""
SELECT row_number() OVER (ORDER BY seller_code) AS pos,
       concat_ws(chr(9), seller_code, cnt, coalesce(seller_name, 'null')) AS line
FROM ({NAMED_SELLER_COUNTS_SQL})"""


def _count_books_by(spark: SparkSession, data_dir: str, key_col: str) -> DataFrame:
    return count_by_key(read_books(spark, data_dir), key_col)
