"""Test the corpus pipeline end to end on synthetic data."""

from collections import Counter

from pyspark.sql.functions import col, length, lit

import corpus_pipeline
from tallyhouse.llm.tokens.byte_bpe import decode_ids
from tallyhouse.llm.tokens.pretokens import vocabulary_path
from tallyhouse.sources.tables import read_table
from tallyhouse.storage.scratch import materialize
from tests.helpers import collect_rows
from tests.llm.corpus import prose, write_corpus


def test_pipeline_applies_all_stages(spark, tmp_path):
    passage = prose(100, 9)
    clean_texts = [prose(n, 30) for n in range(4)]
    texts = [
        f"{clean_texts[0]}\n{passage}",
        f"{clean_texts[0]}\n{passage}",
        f"{clean_texts[0]} Edited.\n{passage}",
        f"{clean_texts[1]} {passage}",
        # Fake password for testing redaction.
        f'{clean_texts[2]} password = "k3JxQ9vTz7" {clean_texts[3]}',
        " | ".join(prose(5).split()),
        "Too short.",
        None,
    ]
    pieces_df = corpus_pipeline.run(
        spark, write_corpus(tmp_path, list(enumerate(texts)))
    )
    decoded_df = decode_ids(pieces_df, vocabulary_path("byte_bpe_50k.tiktoken")).sort(
        "start"
    )
    decoded_by_doc = {}
    for doc_id, piece in collect_rows(decoded_df["doc_id", "decoded"]):
        decoded_by_doc[doc_id] = decoded_by_doc.get(doc_id, b"") + piece
    assert {doc_id: text[:-1].decode() for doc_id, text in decoded_by_doc.items()} == {
        0: texts[0],
        3: f"{clean_texts[1]} ",
        4: f'{clean_texts[2]} password = "[REDACTED]" {clean_texts[3]}',
    }


def test_cleaning_stages_handle_edge_cases_and_preserve_schema(
    spark, odd_corpus, tmp_path
):
    conflicting_cols = {
        name: lit(name) for name in ("kept", "row", "key", "removed", "set_id", "a.b")
    }
    docs_df = read_table(spark, odd_corpus, "documents").withColumns(conflicting_cols)
    docs_df = docs_df.withColumn("n_chars", length("text").cast("long"))
    input_rows = Counter(collect_rows(docs_df.drop("text", "n_chars")))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        cleaned_df = materialize(stage(spark, docs_df, str(tmp_path)), name)
        assert cleaned_df.dtypes == docs_df.dtypes
        assert (
            Counter()
            < Counter(collect_rows(cleaned_df.drop("text", "n_chars")))
            <= input_rows
        )
        assert cleaned_df.filter(~length("text").eqNullSafe(col("n_chars"))).isEmpty()


def test_empty_corpus_produces_no_sequences(spark, empty_corpus, tmp_path, monkeypatch):
    output_path = str(tmp_path / "sequences")
    monkeypatch.setattr("sys.argv", ["corpus_pipeline.py", empty_corpus, output_path])
    corpus_pipeline.main()
    assert spark.read.parquet(output_path).isEmpty()
