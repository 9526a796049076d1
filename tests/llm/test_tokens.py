"""Test token counts and byte-level BPE against the tokenizers and tiktoken libraries."""

from collections import Counter
from hashlib import sha256
from random import Random

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tallyhouse.llm import queries
from tallyhouse.llm.tokens import byte_bpe
from tallyhouse.llm.tokens.counts import count_tokens, find_frequent_pretokens
from tallyhouse.llm.tokens.merging import PairMerger
from tallyhouse.llm.tokens.pretokens import (
    CachingEncoder,
    PretokenCache,
    vocabulary_path,
)
from tallyhouse.llm.tokens.tokenizer_files import ByteLevelTokenizer, WordTokenizer
from tests.helpers import executed_plan, make_df, collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, encode_utf8

RANKS = "byte_bpe_50k.tiktoken"
BYTE_LEVEL = "byte_bpe_50k.json"
WORD_LEVEL = "word_bpe_49k.json"

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r,.'sa1é€\x1c\u00a0\u0085\u2003\u3000上🙂",
    "  ",
    "'ll",
    "<|endoftext|>",
]
EDGE_CASE_TEXT_BATCHES = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join), max_size=5
)


def packed(ids):
    return np.array(ids, "<u4").tobytes()


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode([text.encode() for text in texts])
    return [token_ids.tolist() for token_ids in np.split(ids, offsets[1:])[:-1]]


def make_tiktoken_encoding(ranks, pattern=byte_bpe.SPLIT_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(vocabulary_path(RANKS))


def test_token_counts_match_reference_tokenizer(spark, corpus_dir, corpus):
    tokenizer = Tokenizer.from_file(vocabulary_path(WORD_LEVEL))
    counts = (
        len(tokenizer.encode(text or "", add_special_tokens=False))
        for _, text in corpus
    )
    assert Counter(
        collect_rows(queries.query_token_counts(spark, corpus_dir))
    ) == Counter(
        (doc_id, len(encode_utf8(text)), count, count > 2048)
        for (doc_id, text), count in zip(corpus, counts)
    )


def test_lookup_table_contains_frequent_pretokens_and_preserves_counts(spark):
    docs_df = documents(
        spark,
        enumerate([*EDGE_CASE_TEXTS, "often " * 9, "common often common\ncommon"]),
    )
    assert find_frequent_pretokens(docs_df, 2) == [b"often", b"common"]
    conflicting_df = docs_df.withColumn("n_tokens", lit("old"))
    no_lookup_df, with_lookup_df = (
        count_tokens(conflicting_df, vocabulary_path(WORD_LEVEL), size)
        for size in (0, 9)
    )
    assert sorted(collect_rows(no_lookup_df)) == sorted(collect_rows(with_lookup_df))


def test_token_counting_does_not_shuffle(spark, sample_dir):
    assert "Exchange" not in executed_plan(
        queries.query_token_counts(spark, sample_dir)
    )


def test_rejects_incompatible_tokenizer_files():
    with pytest.raises(ValueError, match="white space"):
        WordTokenizer(vocabulary_path(BYTE_LEVEL))
    with pytest.raises(ValueError, match="byte-level"):
        ByteLevelTokenizer(vocabulary_path(WORD_LEVEL))


def test_cache_computes_only_misses_and_respects_capacity():
    cache = PretokenCache(capacity=2)
    cache_misses = []

    def compute_lengths(pretokens):
        cache_misses.extend(pretokens)
        return map(len, pretokens)

    assert cache.get([b"", b"bb"], compute_lengths) == [0, 2]
    assert cache.get([b"bb", b"", b"c"], compute_lengths) == [2, 0, 1]
    assert cache.get([b"", b"c"], compute_lengths) == [0, 1]
    assert cache_misses == [b"", b"bb", b"c", b"c"]


def test_token_ids_match_tiktoken_and_round_trip(spark, corpus_dir, corpus, ranks):
    encoded = make_tiktoken_encoding(ranks).encode_ordinary_batch(
        [text or "" for _, text in corpus]
    )
    assert Counter(
        collect_rows(queries.query_token_round_trip(spark, corpus_dir))
    ) == Counter(
        (
            doc_id,
            len(ids),
            sha256(packed(ids)).hexdigest(),
            sha256(encode_utf8(text)).hexdigest(),
        )
        for (doc_id, text), ids in zip(corpus, encoded)
    )


@pytest.mark.parametrize("name", [RANKS, "byte_bpe_multi_50k.tiktoken"])
def test_batched_and_individual_bpe_merges_match_tiktoken(name):
    ranks = byte_bpe.read_ranks(vocabulary_path(name))
    rng = Random(0)
    alphabets = ("a", "ab", "-=", "0123", "etaoinsh ", "é上")
    pieces = ["".join(rng.choices(x, k=rng.randint(1, 70))) for x in alphabets * 200]
    expected = list(
        map(packed, make_tiktoken_encoding(ranks, ".+").encode_ordinary_batch(pieces))
    )
    merger = PairMerger(ranks)
    assert merger.encode([piece.encode() for piece in pieces]) == expected
    assert [merger.encode([piece.encode()])[0] for piece in pieces] == expected


def test_pretokenization_preserves_token_ids(ranks):
    bpe_encoder = byte_bpe.BytePairCodec(ranks).encoder
    tiktoken_encoding = make_tiktoken_encoding(ranks)
    hf_tokenizer = Tokenizer.from_file(vocabulary_path(BYTE_LEVEL))
    caching_encoder = CachingEncoder(
        ByteLevelTokenizer(vocabulary_path(BYTE_LEVEL)).packed_ids
    )

    @settings(max_examples=300)
    @given(EDGE_CASE_TEXT_BATCHES)
    def assert_ids_match(texts):
        assert encode_texts(bpe_encoder, texts) == [
            tiktoken_encoding.encode_ordinary(text) for text in texts
        ]
        assert encode_texts(caching_encoder, texts) == [
            hf_tokenizer.encode(text).ids for text in texts
        ]

    assert_ids_match()


def test_unicode_splitting_matches_tiktoken(ranks):
    texts = [
        f"{chr(codepoint)}'s"
        for codepoint in range(0, 0x34000, 13)
        if not 0xD800 <= codepoint < 0xE000
    ]
    expected = list(map(make_tiktoken_encoding(ranks).encode_ordinary, texts))
    assert encode_texts(byte_bpe.BytePairCodec(ranks).encoder, texts) == expected


def test_decode_handles_null_and_unknown_ids(spark, ranks):
    ids_df = make_df(
        spark, token_ids=[None, packed([ranks[b"a"], 2**31])], decoded="xy"
    )
    decoded_df = byte_bpe.decode_ids(ids_df, vocabulary_path(RANKS)).select("decoded")
    assert collect_rows(decoded_df) == [(b"",), ("a\ufffd".encode(),)]
