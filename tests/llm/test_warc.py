"""Test WARC round trips, third-party files, partitioning and predicate pushdown."""

import base64
import gzip
import hashlib
import io
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import datasource as api
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tallyhouse.llm import queries
from tallyhouse.llm.warc.pages import archive_pages, read_pages
from tallyhouse.llm.warc.reader import WarcReader
from tallyhouse.llm.warc.records import WarcFormatError, encode_record, read_records
from tallyhouse.llm.warc.source import WarcDataSource, read_warc
from tallyhouse.llm.warc.writer import WarcWriter
from tests.helpers import executed_plan, make_df, collect_rows
from tests.llm.corpus import prose, encode_utf8

# Synthetic WARC record, also used as a payload that could be mistaken for a record.
RECORD = (
    b"WARC/1.0\r\nwarc-type: resource\r\nX-Note: one\r\n two\r\n"
    b"Content-Length: 3\r\n\r\nabc\r\n\r\n"
)


def write_archive(folder, options=None, **columns):
    writer = WarcWriter({"path": str(folder), **(options or {})})
    writer.commit([writer.write(iter([pa.record_batch(columns)]))])


def read_archives(folder, schema, filters=(), **options):
    """Return the rows of each partition, calling the reader directly without a Spark job."""
    options |= {"path": str(folder), "pushFilters": "true"}
    reader = WarcReader(options, StructType.fromDDL(schema))
    assert list(reader.pushFilters(list(filters))) == []
    return [
        [
            tuple(row.values())
            for batch in reader.read(partition)
            for row in batch.to_pylist()
        ]
        for partition in reader.partitions()
    ]


def test_all_pages_round_trip(spark, corpus_dir):
    pages = collect_rows(
        spark.read.parquet(f"{corpus_dir}/pages.parquet")["page_id", "html"]
    )
    response_id_by_payload = {
        encode_utf8(html): i for i, html in sorted(pages, key=lambda page: page[0] or 0)
    }

    def make_expected_row(page_id, payload):
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        response_id = response_id_by_payload[payload]
        type_and_ref = (
            ("response", None) if response_id == page_id else ("revisit", response_id)
        )
        return page_id, len(payload), digest, *type_and_ref

    expected = Counter(
        make_expected_row(page_id, encode_utf8(html)) for page_id, html in pages
    )
    assert (
        Counter(collect_rows(queries.query_archived_pages(spark, corpus_dir)))
        == expected
    )


def test_revisits_reference_responses_and_small_payloads_are_not_deduplicated(
    spark, tmp_path
):
    urls = ["http://a/\r\nWARC-Type: forged", None, "http://c/é", "", "http://e"]
    html = [RECORD.decode(), "x", RECORD.decode(), "x", "\r\n\r\n"]
    pages_df = make_df(
        spark, page_id=range(5), url=urls, html=html, payload="vwxyz", content="vwxyz"
    )
    archive_pages(pages_df, str(tmp_path), min_revisit_bytes=2)
    assert sorted(
        collect_rows(read_pages(spark, str(tmp_path)).drop("payload_digest"))
    ) == [
        (0, "http://a/%0D%0AWARC-Type: forged", "revisit", 2, b"", len(RECORD)),
        *(
            (n, urls[n], "response", None, html[n].encode(), len(html[n]))
            for n in range(1, 5)
        ),
    ]
    (records,) = read_archives(
        tmp_path, "x_page_id long, record_id string, refers_to string"
    )
    assert sorted(records)[0][2] == sorted(records)[2][1]
    assert len({record_id for _, record_id, _ in records}) == 5
    assert {gzip.decompress(f.read_bytes())[:8] for f in tmp_path.glob("*.gz")} == {
        b"WARC/1.1"
    }


@pytest.mark.parametrize("schema", ["x_note string", "x_note string, payload binary"])
@pytest.mark.parametrize(
    "content",
    [RECORD * 3, gzip.compress(RECORD) * 3, gzip.compress(RECORD * 3)],
    ids=["plain", "members", "whole"],
)
def test_reads_third_party_archives(spark, tmp_path, content, schema):
    (tmp_path / "crawl").write_bytes(content)
    (tmp_path / "_SUCCESS").write_bytes(b"ignored")
    expected = ("one two", b"abc") if "payload" in schema else ("one two",)
    assert read_archives(tmp_path, schema, splitBytes="10") == [[expected] * 3]


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_splits_large_archive_without_dropping_or_duplicating_records(
    spark, tmp_path, compression
):
    options = {"compression": compression, "splitPointBytes": "900"}
    write_archive(
        tmp_path,
        options,
        x_n=range(200),
        payload=[RECORD * (n % 9) for n in range(200)],
    )
    partitions = read_archives(tmp_path, "x_n long", splitBytes="2000")
    assert sum(partitions, []) == [(n,) for n in range(200)]
    assert max(map(len, partitions)) < 30


def test_filtered_or_pruned_payloads_are_not_decompressed(spark, tmp_path):
    payloads = [b"a", prose(1, 400).encode()]
    write_archive(tmp_path, record_type=["response", "metadata"], payload=payloads)
    (archive,) = tmp_path.glob("*.gz")
    # Corrupt the end of the second payload so that decompressing it fails.
    archive.write_bytes(archive.read_bytes()[:-500] + bytes(500))
    filters = [api.EqualTo(("record_type",), "response")]
    responses = read_archives(tmp_path, "record_type string, payload binary", filters)
    assert responses == [[("response", b"a")]]
    assert read_archives(tmp_path, "record_type string") == [
        [("response",), ("metadata",)]
    ]
    with pytest.raises(WarcFormatError):
        read_archives(tmp_path, "payload binary")


@pytest.mark.parametrize("with_blocks", [False, True])
@pytest.mark.parametrize("compress", [False, True])
def test_truncated_file_raises_format_error(compress, with_blocks):
    content = encode_record({}, prose(1, 400).encode(), compress)[:-100]
    with pytest.raises(WarcFormatError):
        list(
            read_records(
                io.BytesIO(content), 0, len(content), lambda _: True, with_blocks
            )
        )


def test_predicate_pushdown_matches_spark_semantics(spark, tmp_path):
    columns = {
        "record_type": [
            "response",
            "request",
            "response",
            "revisit",
            "response",
            "response",
        ],
        "target_uri": [
            "http://a/x",
            "http://a/x",
            None,
            "http://b/x",
            "http://a/y",
            "http://a/x",
        ],
        "x_n": [5, 6, 7, 8, 9, None],
    }
    write_archive(tmp_path, **columns)
    reference_df = make_df(spark, **columns)
    condition = "record_type IN ('response', 'revisit') AND target_uri NOT LIKE '%y' AND x_n > 4"
    warc_df = read_warc(spark, str(tmp_path), reference_df.schema, condition)
    assert collect_rows(warc_df) == collect_rows(reference_df.filter(condition)) != []
    assert "Filter (" not in executed_plan(warc_df)


def test_filters_do_not_leak_between_scans_of_same_dataframe(spark, tmp_path):
    write_archive(tmp_path, x_n=[1, 2, 3])
    pushdown_df = read_warc(spark, str(tmp_path), "x_n long", col("x_n") > 0)
    for df in (
        pushdown_df,
        spark.read.format("warc").schema("x_n long").load(str(tmp_path)),
    ):
        assert collect_rows(df.filter("x_n = 1").union(df.filter("x_n = 3"))) == [
            (1,),
            (3,),
        ]
        assert df.count() == 3


def test_only_committed_task_attempts_are_visible(spark, tmp_path):
    writer = WarcWriter({"path": str(tmp_path)})
    orphaned, aborted, committed = (
        writer.write(iter([pa.record_batch({"x_n": [n]})])) for n in range(3)
    )
    assert read_archives(tmp_path, "x_n long") == [[]]
    writer.abort([aborted, None])
    writer.commit([committed])
    assert read_archives(tmp_path, "x_n long") == [[(2,)]]
    assert list(tmp_path.glob(f"*{orphaned.name}")) and not list(
        tmp_path.glob(f"*{aborted.name}*")
    )
    with pytest.raises(ValueError, match="never replaced"):
        WarcDataSource({"path": str(tmp_path)}).writer(StructType(), overwrite=True)
