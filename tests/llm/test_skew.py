"""Test skewed joins with automatic broadcast joins and adaptive query execution disabled."""

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tallyhouse.llm.common.skew import join_skewed_groups
from tallyhouse.llm.dedup.near_duplicates import find_near_duplicate_groups
from tallyhouse.llm.warc.pages import archive_pages, read_pages
from tallyhouse.session import session_settings
from tests.helpers import collect_rows

N_ROWS = 6000

# Key 0 is a hot key with a third of the rows; most other keys have two rows each.
KEY = "IF(id % 3 = 0, 0, id div 3 + 1)"


@pytest.fixture(autouse=True)
def plain_shuffles(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "12",
    }
    with session_settings(spark, settings):
        yield


def test_hot_key_is_distributed_across_partitions(spark):
    df = spark.range(N_ROWS).selectExpr("id", f"{KEY} AS key")
    joined_df = join_skewed_groups(
        df, df.groupBy("key").count(), "key", col("count"), "id"
    )
    rows_per_partition = dict(
        collect_rows(joined_df.groupBy(spark_partition_id()).count())
    )
    assert sum(rows_per_partition.values()) == N_ROWS
    assert max(rows_per_partition.values()) < N_ROWS / 6


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("listed", ["key % 2 = 0", "false"])
def test_salted_join_matches_unsalted_join(spark, how, listed):
    df = spark.range(300).selectExpr("nullif(id, 3) AS id", f"nullif({KEY}, 4) AS key")
    groups_df = df.groupBy("key").count().filter(listed)
    joined_df = join_skewed_groups(df, groups_df, "key", col("count"), "id", how)
    assert sorted(collect_rows(joined_df), key=str) == sorted(
        collect_rows(df.join(groups_df, "key", how)), key=str
    )


def test_hot_payload_revisits_are_distributed_across_output_files(spark, tmp_path):
    pages_df = spark.range(N_ROWS).selectExpr(
        "id AS page_id", "'u' AS url", f"string({KEY}) AS html"
    )
    archive_pages(pages_df, str(tmp_path))
    file_sizes = [file.stat().st_size for file in tmp_path.glob("[!_.]*")]
    assert max(file_sizes) < sum(file_sizes) / 5
    revisits_df = read_pages(spark, str(tmp_path)).filter(
        col("refers_to") == N_ROWS - 3
    )
    assert revisits_df.count() == N_ROWS // 3 - 1


def test_groups_skewed_corpus_of_duplicates_near_duplicates_and_nulls(spark):
    passage = " ".join(f"word{i}" for i in range(60))
    texts = [("one short text", f"{passage} end{i}", None)[i % 3] for i in range(600)]
    docs_df = spark.createDataFrame(enumerate(texts), "doc_id long, text string")
    actual_df = find_near_duplicate_groups(docs_df, tile_sets=16).select(
        "doc_id", "component_id"
    )
    assert sorted(collect_rows(actual_df)) == [
        (i, i if texts[i] is None else i % 3) for i in range(600)
    ]
