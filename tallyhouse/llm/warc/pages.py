"""Archive web pages as WARC records, deduplicating their payloads."""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    conv,
    count,
    format_string,
    length,
    lit,
    lpad,
    md5,
    regexp_extract_all,
    regexp_replace,
    sha1,
    sha2,
    substr,
    transform,
    translate,
    unhex,
    when,
)

from tallyhouse.llm.common.skew import join_skewed_groups
from tallyhouse.llm.common.tasks import utf8
from tallyhouse.llm.warc.source import FORMAT, read_warc, register_warc
from tallyhouse.storage.scratch import temporary_table

# Values defined by the WARC standard for HTTP responses and identical-payload revisits.
_CONTENT_TYPE = "application/http; msgtype=response"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADERS = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_DIGEST_LABEL = "sha1:"

_STORED_SCHEMA = (
    "x_page_id long, target_uri string, record_type string, x_refers_to_page long, "
    "x_payload_length long, payload_digest string, payload binary"
)


def archive_pages(pages: DataFrame, directory: str, min_revisit_bytes: int = 0) -> None:
    """Append one WARC record per (``page_id``, ``url``, ``html``) row to ``directory``.

    The payload is the UTF-8 encoded HTML, or empty if it is null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the highest id is written as a response,
    and the others as revisits that refer to it. Rows that share the highest id or have a null id
    are also written as responses.
    """
    register_warc(pages.sparkSession)
    df = pages.select(col("page_id").cast("long"), "url", utf8("html").alias("payload"))
    # Deduplicate on SHA-256: WARC files record SHA-1, but SHA-1 collisions can be crafted.
    df = df.withColumn("content", unhex(sha2("payload", 256)))
    response_id = F.max(when(length("payload") >= min_revisit_bytes, col("page_id")))
    groups = df.groupBy("content").agg(
        response_id.alias("response_id"), count("*").alias("n")
    )
    with temporary_table(groups.filter(col("n") > 1), "responses") as responses:
        joined = join_skewed_groups(
            df, responses, "content", col("n"), "page_id", "left"
        )
        _to_warc_records(joined).write.format(FORMAT).mode("append").save(directory)


def read_pages(spark: SparkSession, directory: str) -> DataFrame:
    """Read the pages written by :func:`archive_pages`.

    Columns: ``page_id``, ``url``, ``record_type``, ``refers_to`` (the page id of a revisit's
    response), ``payload`` (empty for a revisit), and ``payload_bytes`` and ``payload_digest`` of
    the full payload. For a response, the last two are computed from the bytes read.
    """
    records = read_warc(
        spark, directory, _STORED_SCHEMA, "record_type IN ('response', 'revisit')"
    )
    is_response = col("record_type") == "response"
    header_digest = substr("payload_digest", lit(len(_DIGEST_LABEL) + 1))
    size = when(is_response, length("payload")).otherwise(col("x_payload_length"))
    return records.select(
        col("x_page_id").alias("page_id"),
        col("target_uri").alias("url"),
        "record_type",
        col("x_refers_to_page").alias("refers_to"),
        "payload",
        size.alias("payload_bytes"),
        when(is_response, _sha1_base32())
        .otherwise(header_digest)
        .alias("payload_digest"),
    )


def _to_warc_records(pages: DataFrame) -> DataFrame:
    is_revisit = col("page_id") < col("response_id")
    return pages.select(
        when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id("page_id").alias("record_id"),
        col("url").alias("target_uri"),
        lit(_CONTENT_TYPE).alias("content_type"),
        concat(lit(_DIGEST_LABEL), _sha1_base32()).alias("payload_digest"),
        when(is_revisit, _REVISIT_PROFILE).alias("profile"),
        when(is_revisit, _record_id("response_id")).alias("refers_to"),
        col("page_id").alias("x_page_id"),
        when(is_revisit, col("response_id")).alias("x_refers_to_page"),
        length("payload").alias("x_payload_length"),
        format_string(_HTTP_HEADERS, length("payload"))
        .cast("binary")
        .alias("http_headers"),
        when(is_revisit, lit(b"")).otherwise(col("payload")).alias("payload"),
    )


def _record_id(page_id_col: str) -> Column:
    """Derive a UUID from the page id and content hash, so a revisit can reference its response."""
    hex_digest = md5(concat_ws(":", page_id_col, F.hex("content")))
    uuid_pattern = r"(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(hex_digest, uuid_pattern, "<urn:uuid:$1-$2-8$3-8$4-$5>")


def _sha1_base32() -> Column:
    """Return the Base32 SHA-1 of ``payload``, converting every 10 hex digits to 8 characters."""
    chunks = regexp_extract_all(sha1("payload"), lit(".{10}"), 0)
    digits = array_join(transform(chunks, lambda x: lpad(conv(x, 16, 32), 8, "0")), "")
    spark_alphabet = (string.digits + string.ascii_uppercase)[:32]
    return translate(digits, spark_alphabet, string.ascii_uppercase + "234567")
