"""Data quality audits for the seller reports: rejected, duplicate, misspelled and late records."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    lit,
    lower,
    max_by,
    regexp_replace,
    struct,
    translate,
    upper,
    when,
)

from tallyhouse.functions.periods import day_of, month_label, month_of
from tallyhouse.operators.aggregates import count_by_key
from tallyhouse.operators.lookup import lookup_skewed
from tallyhouse.sources.records import INVOICE_LAYOUT, filter_dated_invoices
from tallyhouse.sources.records_sql import (
    INVOICES_CTE,
    INVOICE_FIELDS,
    SELLER_COUNTS_CTE,
)
from tallyhouse.sources.tables import ARRIVAL_ORDER, read_invoices, read_lines
from tallyhouse.storage.scratch import materialize

# The printable ASCII characters, and their full-width forms in the same order.
ASCII = "".join(map(chr, range(0x21, 0x7F)))
FULL_WIDTH = "".join(map(chr, range(0xFF01, 0xFF5F)))

# Matches leading and trailing non-alphanumerics, and whitespace or invisible characters anywhere.
NOISE_CHARS_PATTERN = r"\A[^\p{L}\p{M}\p{N}]+|[^\p{L}\p{M}\p{N}]+\z|[\p{Z}\p{Cc}\p{Cf}]"


def invoice_file_audit(lines: DataFrame) -> DataFrame:
    """Count blank, short, long and accepted lines per file, and accepted lines with no seller."""
    classified = INVOICE_LAYOUT.split(lines).withColumn(
        "status", INVOICE_LAYOUT.status()
    )
    status = col("status")
    return classified.groupBy("file_path").agg(
        count("*").alias("n_lines"),
        *(
            count_if(status == name).alias(f"n_{name}")
            for name in ("blank", "short", "long", "accepted")
        ),
        count_if((status == "accepted") & (col("seller_code") == "")).alias(
            "n_empty_seller"
        ),
    )


def seller_repeat_counts(invoices: DataFrame) -> DataFrame:
    """Count total and distinct invoices, and distinct and conflicting invoice numbers, per seller.

    An invoice number conflicts when its rows differ in their non-key fields. Aggregation runs in
    stages, each rolling up the previous counts, so neither a high-volume seller nor a heavily
    duplicated line skews a single task.
    """
    version_counts = count_by_key(
        invoices, "seller_code", "invoice_no", _non_key_fields()
    )
    invoice_counts = version_counts.groupBy("seller_code", "invoice_no").agg(
        F.sum("cnt").alias("cnt"), count("*").alias("n_versions")
    )
    has_invoice_no = col("invoice_no") != ""
    return invoice_counts.groupBy("seller_code").agg(
        F.sum("cnt").alias("cnt"),
        F.sum("n_versions").alias("n_distinct"),
        count_if(has_invoice_no).alias("n_numbers"),
        count_if(has_invoice_no & (col("n_versions") > 1)).alias("n_conflicts"),
    )


def compute_net_seller_totals(invoices: DataFrame) -> DataFrame:
    """Compute each seller's invoice count and total amount, before and after deduplication.

    Lines that share an invoice number but differ in other fields are versions of one invoice. Net
    totals use only the latest version by first arrival, so resending an old version does not
    revert a correction. Lines without an invoice number cannot be deduplicated and are all
    included. Malformed amounts are ignored in the sums.
    """
    fallback_key = when(col("invoice_no") == "", struct("file_path", "line_no")).alias(
        "own"
    )
    versions = invoices.groupBy(
        "seller_code", "invoice_no", fallback_key, _non_key_fields()
    ).agg(
        count("*").alias("cnt"),
        F.sum("amount").alias("amount"),
        F.min("amount").alias("single_amount"),
        F.min(struct(*ARRIVAL_ORDER)).alias("first_arrival"),
    )
    invoice_totals = versions.groupBy("seller_code", "invoice_no", "own").agg(
        F.sum("cnt").alias("cnt"),
        F.sum("amount").alias("amount"),
        max_by("single_amount", "first_arrival").alias("last_amount"),
    )

    def sum_amount(amount_col: str) -> Column:
        return coalesce(F.sum(amount_col), lit(0)).cast("decimal(28,2)")

    return invoice_totals.groupBy("seller_code").agg(
        F.sum("cnt").alias("cnt"),
        count("*").alias("net_cnt"),
        sum_amount("amount").alias("total_amount"),
        sum_amount("last_amount").alias("net_amount"),
    )


def find_seller_code_variants(invoices: DataFrame) -> DataFrame:
    """Find likely variants of a more frequent seller code, which split that seller's count.

    Variants differ only in case, character width or characters matching ``NOISE_CHARS_PATTERN``,
    never in a letter or digit. Returns one row per variant with its ``cnt``, the canonical code
    (``usual_code``) and that code's count (``usual_cnt``).
    """
    counts = count_by_key(invoices, "seller_code").withColumn(
        "core", _normalize_code(col("seller_code"))
    )
    codes = materialize(counts, "spellings").filter(col("core") != "")
    is_clean = (col("seller_code") == upper("core")).alias("is_clean")
    most_frequent = F.max(struct("cnt", is_clean, "seller_code"))
    groups = codes.groupBy("core").agg(
        most_frequent.alias("usual"), count("*").alias("n_codes")
    )
    variant_groups = groups.filter(col("n_codes") > 1)
    matched = lookup_skewed(
        codes, variant_groups, "core", "usual", row_id=["seller_code"]
    )
    return matched.select(
        "seller_code",
        "cnt",
        col("usual.seller_code").alias("usual_code"),
        col("usual.cnt").alias("usual_cnt"),
    ).filter(col("seller_code") != col("usual_code"))


def compute_landing_delays(invoices: DataFrame) -> DataFrame:
    """Count dated invoices by landing month and delay in days from issue to landing.

    ``share_landed`` is the cumulative share up to that delay, which shows how long daily counts
    stay incomplete. The window runs over one aggregated row per delay, not over invoices.
    """
    delay = datediff(day_of("landed_at"), day_of("issued_at")).alias("delay_days")
    counts = count_by_key(
        filter_dated_invoices(invoices), month_of("landed_at").alias("month"), delay
    )
    month_window = Window.partitionBy("month")
    share = F.sum("cnt").over(month_window.orderBy("delay_days")) / F.sum("cnt").over(
        month_window
    )
    return counts.select(
        month_label("month").alias("landed_month"),
        "delay_days",
        "cnt",
        share.alias("share_landed"),
    )


def _non_key_fields() -> Column:
    """Concatenate the raw fields that follow the invoice number and seller code."""
    return array_join(
        F.slice("fields", 3, INVOICE_LAYOUT.width), INVOICE_LAYOUT.separator
    )


def _normalize_code(code: Column) -> Column:
    """Convert full-width characters to ASCII, lowercase the code and strip noise characters."""
    return regexp_replace(
        lower(translate(code, FULL_WIDTH, ASCII)), NOISE_CHARS_PATTERN, ""
    )


def query_invoice_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many lines of each invoice file are rejected, by reason."""
    return invoice_file_audit(read_lines(spark, data_dir, "invoice_lines"))


def query_seller_repeat_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how duplicate lines and reused invoice numbers contribute to each seller's count."""
    return seller_repeat_counts(read_invoices(spark, data_dir))


def query_net_seller_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and amounts per seller, with net totals from each invoice's latest version."""
    return compute_net_seller_totals(read_invoices(spark, data_dir))


def query_seller_code_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find seller codes that match a more frequent one except for case, width or noise."""
    return find_seller_code_variants(read_invoices(spark, data_dir))


def query_invoice_landing_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly distribution of invoice landing delays in days."""
    return compute_landing_delays(read_invoices(spark, data_dir))


INVOICE_FILE_AUDIT_SQL = f"""
SELECT file_path, count(*) AS n_lines, count(*) FILTER (len(f) = 0) AS n_blank,
       count(*) FILTER (len(f) BETWEEN 1 AND 5) AS n_short, count(*) FILTER (len(f) > 6) AS n_long,
       count(*) FILTER (len(f) = 6) AS n_accepted,
       count(*) FILTER (len(f) = 6 AND f[2] = '') AS n_empty_seller
FROM {INVOICE_FIELDS} GROUP BY file_path"""

SELLER_REPEAT_COUNTS_SQL = f"""
WITH {INVOICES_CTE}
SELECT seller_code, count(*) AS cnt, count(DISTINCT f) AS n_distinct,
       count(DISTINCT nullif(invoice_no, '')) AS n_numbers,
       count(DISTINCT nullif(invoice_no, '')) FILTER (f <> least_version) AS n_conflicts
FROM (SELECT *, min(f) OVER (PARTITION BY seller_code, invoice_no) AS least_version FROM invoices)
GROUP BY seller_code"""

NET_SELLER_TOTALS_SQL = f"""
WITH {INVOICES_CTE},
copies AS (
    SELECT *, row_number() OVER (PARTITION BY f ORDER BY landed_at, file_path, line_no) AS copy_no
    FROM invoices),
versions AS (
    SELECT *, invoice_no = '' OR lead(line_no) OVER arrival IS NULL AS is_last FROM copies
    WINDOW arrival AS (
        PARTITION BY seller_code, invoice_no ORDER BY copy_no = 1, landed_at, file_path, line_no))
SELECT seller_code, count(*) AS cnt, count(*) FILTER (is_last) AS net_cnt,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_amount,
       coalesce(sum(amount) FILTER (is_last), 0)::DECIMAL(28, 2) AS net_amount
FROM versions GROUP BY seller_code"""

SELLER_CODE_VARIANTS_SQL = f"""
WITH {SELLER_COUNTS_CTE},
spellings AS (
    SELECT *, lower(translate(seller_code, $q${FULL_WIDTH}$q$, $q${ASCII}$q$)) AS folded,
           regexp_replace(folded, '{NOISE_CHARS_PATTERN}', '', 'g') AS core
    FROM sellers)
SELECT seller_code, cnt, first_value(seller_code) OVER alike AS usual_code,
       first_value(cnt) OVER alike AS usual_cnt
FROM spellings WHERE core <> ''
WINDOW alike AS (
    PARTITION BY core ORDER BY cnt DESC, seller_code = upper(core) DESC, seller_code DESC)
QUALIFY seller_code <> usual_code"""

LANDING_DELAYS_SQL = f"""
WITH {INVOICES_CTE},
counts AS (
    SELECT strftime(landed_at, '%Y-%m') AS landed_month,
           (landed_at::DATE - issued_at::DATE)::INTEGER AS delay_days, count(*) AS cnt
    FROM invoices WHERE issued_at IS NOT NULL GROUP BY 1, 2)
SELECT *, sum(cnt) OVER (PARTITION BY landed_month ORDER BY delay_days)
          / sum(cnt) OVER (PARTITION BY landed_month) AS share_landed
FROM counts"""
