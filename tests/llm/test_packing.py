"""Test that packing includes every token exactly once and places similar documents together."""

import zlib
from collections import Counter
from itertools import product
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tallyhouse.llm import queries
from tallyhouse.llm.tokens.hilbert import hilbert_keys
from tallyhouse.llm.tokens.packing import assemble_sequences, pack_documents
from tallyhouse.llm.tokens.pretokens import vocabulary_path
from tests.helpers import collect_rows
from tests.llm.corpus import documents


@pytest.fixture
def tokenizer_path():
    return vocabulary_path("byte_bpe_50k.json")


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[keys.argsort()], axis=0)).sum(axis=1) == 1).all()


def test_pieces_cover_documents_and_sequences_without_gaps_or_overlap(
    spark, corpus_dir, corpus, tokenizer_path
):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    encoded = [(i, [*tokenizer.encode(text or "").ids, 0]) for i, text in corpus]
    ids_by_doc = {(doc_id, len(ids)): np.array(ids, "<u4") for doc_id, ids in encoded}

    position, start, completed_docs = 0, 0, Counter()
    pieces_df = queries.query_packed_pieces(spark, corpus_dir)
    for piece in pieces_df.sort("sequence_id", "offset").collect():
        assert (piece.sequence_id, piece.offset) == divmod(position, 1024)
        assert piece.start == start and 0 < piece.length <= 1024 - piece.offset
        ids = ids_by_doc[piece.doc_id, piece.doc_tokens]
        assert piece.ids_crc32 == zlib.crc32(ids[start : start + piece.length])
        position = position + piece.length
        start = (start + piece.length) % len(ids)
        completed_docs[piece.doc_id, len(ids)] += start == 0
    assert completed_docs == Counter((doc_id, len(ids)) for doc_id, ids in encoded)


def test_packing_groups_documents_by_topic_regardless_of_partitioning(
    spark, tokenizer_path
):
    rng = Random(0)
    topics = [
        "sea ship sail wave port",
        "law court judge trial case",
        "seed soil root leaf bloom",
    ]
    corpus = [
        (i, " ".join(rng.choices(topics[i % 3].split(), k=200))) for i in range(150)
    ]
    packed_dfs = (
        pack_documents(documents(spark, corpus, n), tokenizer_path) for n in (1, 7)
    )
    single_partition_rows, multi_partition_rows = (
        collect_rows(df.sort("sequence_id", "offset")) for df in packed_dfs
    )
    assert single_partition_rows == multi_partition_rows
    assert (
        np.count_nonzero(np.diff([piece[0] % 3 for piece in single_partition_rows]))
        < 15
    )


@pytest.mark.parametrize(
    ("n_words", "last_sequence"), [(10, [257, 257, 0] + [9] * 5), (9, [257, 0])]
)
def test_last_sequence_is_padded_only_when_length_is_odd(
    spark, tokenizer_path, n_words, last_sequence
):
    docs_df = documents(spark, [(1, " a" * n_words)]).withColumns(
        {"row": lit(1), "ids": lit(2)}
    )
    sequences_df = assemble_sequences(
        pack_documents(docs_df, tokenizer_path, 8), 8, padding_id=9
    )
    actual = [
        np.frombuffer(ids, "<u4").tolist()
        for *_, ids in sorted(collect_rows(sequences_df))
    ]
    assert actual == [[257] * 8, last_sequence]
