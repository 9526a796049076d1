"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage consumes the full output of the previous one. All stages except the last preserve the
input schema and update ``n_chars`` when they modify the text. Empty input produces empty output.
"""

from argparse import ArgumentParser
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from tallyhouse.llm.dedup.near_duplicates import drop_near_duplicates
from tallyhouse.llm.dedup.repeated_passages import remove_repeated_passages
from tallyhouse.llm.quality.labels import read_labels
from tallyhouse.llm.quality.rules import filter_by_quality_rules, fit_line_model
from tallyhouse.llm.secrets.scan import fit_secret_tagger, redact_secrets
from tallyhouse.llm.tokens.packing import assemble_sequences, pack_documents
from tallyhouse.llm.tokens.pretokens import vocabulary_path
from tallyhouse.sources.tables import read_table
from tallyhouse.storage.scratch import eager_shuffle_cleanup, temporary_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, too short, repetitive or mostly boilerplate."""
    return filter_by_quality_rules(
        docs, fit_line_model(docs, read_labels(spark, sf_dir))
    )


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster. Documents with no words are always retained."""
    return drop_near_duplicates(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that also occur in an earlier document, dropping documents this empties."""
    return _refresh_char_count(remove_repeated_passages(docs))


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder. No rows are dropped, and null text remains null."""
    return _refresh_char_count(redact_secrets(docs, fit_secret_tagger(docs)))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack their chunks into full sequences, treating null text as empty."""
    return pack_documents(docs, vocabulary_path("byte_bpe_50k.json"))


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("secrets", secrets),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks.

    Intermediate results are materialized as Parquet in the shared scratch directory, so losing an
    executor only recomputes part of one stage. Each is deleted once the next stage is materialized.
    """
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with eager_shuffle_cleanup(spark), ExitStack() as temp_tables:
        for name, stage in cleaning_stages:
            with temp_tables.pop_all():
                docs = temp_tables.enter_context(
                    temporary_table(stage(spark, docs, sf_dir), name)
                )
        return final_stage(spark, docs, sf_dir)


def main() -> None:
    """Write the training sequences of a data folder as a new Parquet table."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="a folder with the table documents, and perhaps labels"
    )
    parser.add_argument("output", help="the folder to create")
    args = parser.parse_args()
    spark = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    assemble_sequences(run(spark, args.data_dir)).write.parquet(args.output)


def _refresh_char_count(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", coalesce(length("text").cast("long"), "n_chars"))


if __name__ == "__main__":
    main()
