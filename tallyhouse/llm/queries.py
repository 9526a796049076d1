"""Queries that run each corpus operator on a table in a data directory and report per-row results.

Vocabulary files are loaded from the directory specified by ``TOKENIZER_DIR``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from tallyhouse.llm.common.tasks import utf8
from tallyhouse.llm.dedup.near_duplicates import find_near_duplicate_groups
from tallyhouse.llm.dedup.repeated_passages import find_repeated_passages
from tallyhouse.llm.quality.labels import read_labels
from tallyhouse.llm.quality.ranker import classify_quality
from tallyhouse.llm.quality.rules import apply_quality_rules, fit_line_model
from tallyhouse.llm.search.top_k import quantize, top_k_by_inner_product
from tallyhouse.llm.secrets.patterns import PATTERNS
from tallyhouse.llm.secrets.scan import fit_secret_tagger, scan_secrets
from tallyhouse.llm.tokens.byte_bpe import encode_texts
from tallyhouse.llm.tokens.counts import count_tokens
from tallyhouse.llm.tokens.packing import pack_documents
from tallyhouse.llm.tokens.pretokens import vocabulary_path
from tallyhouse.llm.warc.pages import archive_pages, read_pages
from tallyhouse.sources.tables import read_table
from tallyhouse.storage.scratch import create_scratch_folder

CONTEXT_TOKENS = 2048


def query_nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbours by inner product for every 100th embedding, excluding itself."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"))
    return top_k_by_inner_product(
        vectors.filter(col("vec_id") % 100 == 0), vectors, k=10
    )


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id, score
FROM scored QUALIFY rank <= 10
"""


def query_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication retains it."""
    return find_near_duplicate_groups(_read_documents(spark, data_dir)).drop("text_key")


def query_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. A fixed third of the labels is ``held_out`` for testing."""
    held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    scored = classify_quality(_read_documents(spark, data_dir), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def query_secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the pattern matches.

    A pattern's span covers its full match, so the span of an assignment starts at the keyword.
    """
    docs = _read_documents(spark, data_dir)

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = transform(secrets, lambda s: concat_ws(":", s.kind, s.start, s.end))
        return array_join(spans, ",")

    return scan_secrets(docs, fit_secret_tagger(docs), whole_matches=True).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        sha2(format_spans(filter_by_kind(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def query_archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files in scratch space and read back each record's metadata."""
    archive_dir = create_scratch_folder(spark, "warc")
    archive_pages(read_table(spark, data_dir, "pages"), archive_dir)
    columns = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    return read_pages(spark, archive_dir).select(*columns)


def query_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    token_counts = count_tokens(
        _read_documents(spark, data_dir), vocabulary_path("word_bpe_49k.json")
    )
    over_limit = col("n_tokens") > CONTEXT_TOKENS
    return token_counts.select(
        "doc_id", _n_bytes(), "n_tokens", over_limit.alias("over_limit")
    )


def query_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document duplicates earlier ones, and a digest of the remainder."""
    return find_repeated_passages(_read_documents(spark, data_dir)).select(
        "doc_id",
        _n_bytes(),
        (_n_bytes() - length("remaining")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("remaining", 256).alias("kept_sha256"),
    )


def query_packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position and checksum of each document piece in the packed training sequences."""
    pieces = pack_documents(
        _read_documents(spark, data_dir), vocabulary_path("byte_bpe_50k.json")
    )
    return pieces.drop("token_ids")


def query_token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of its token IDs and decoded bytes."""
    ranks_path = vocabulary_path("byte_bpe_50k.tiktoken")
    return encode_texts(
        _read_documents(spark, data_dir), ranks_path, and_decode=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def query_quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics, content ratio and whether it passes the quality rules."""
    docs = _read_documents(spark, data_dir)
    model = fit_line_model(docs, read_labels(spark, data_dir))
    return apply_quality_rules(docs, model).drop("text", "content_lines")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _n_bytes() -> Column:
    return length(utf8()).cast("long").alias("n_bytes")
