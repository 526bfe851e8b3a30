"""Tests for token counts, encoding and decoding against tokenizer libraries run on whole texts."""

import base64
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer, decoders, models, pre_tokenizers

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_boundary_texts,
)
from tests.support.compare import assert_rows
from tillbook.llm import byte_bpe, jobs
from tillbook.llm.chunks import ChunkCache
from tillbook.llm.token_counts import TokenCounter, count_tokens, whole_tokens

RANKS_FILE = jobs.tokenizer_path(jobs.RANKS_FILE)
TOKENIZER_FILE = jobs.tokenizer_path(jobs.TOKENIZER_FILE)
PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
TEXTS = [
    *EDGE_CASE_TEXTS,
    *generate_boundary_texts(6000),
    "A long text, ending late. " * 120_000 + "Fin",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(TOKENIZER_FILE)


@pytest.fixture(scope="module")
def by_ranks():
    lines = map(bytes.split, Path(RANKS_FILE).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "test", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_counts_match_reference_tokenizer(spark, library):
    expected = [
        (doc_id, len((text or "").encode()), len(library.encode(text or "")))
        for doc_id, text in enumerate(TEXTS)
    ]
    assert_rows(count_tokens(documents(spark, TEXTS), TOKENIZER_FILE), expected)


def test_counts_sample_corpus_and_flags_documents_over_limit(
    spark, corpus_dir, sample, library
):
    expected = [
        (doc_id, len(text.encode()), count := len(library.encode(text)), count > 1024)
        for doc_id, text in sample("documents", "doc_id", "text")
    ]
    assert_rows(jobs.document_token_counts(spark, corpus_dir), expected)


def test_whole_tokens_excludes_entries_unreachable_by_merges():
    vocabulary = {
        token: i for i, token in enumerate(["a", "b", "c", "bc", "ab", "abc"])
    }
    tokenizer = Tokenizer(models.BPE(vocabulary, [("b", "c"), ("a", "b"), ("ab", "c")]))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.decoder = decoders.ByteLevel()
    reachable_tokens = whole_tokens(tokenizer.to_str())
    assert reachable_tokens == set(vocabulary) - {"abc"}
    assert TokenCounter(tokenizer.to_str(), reachable_tokens).count(
        pa.array(["abc", "ab"])
    ).tolist() == [2, 1]


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(documents(spark, []), jobs.tokenizer_path("word_bpe_49k.json"))


def test_full_cache_recomputes_uncached_chunks_correctly():
    misses = []
    cache = ChunkCache(
        lambda chunks: misses.extend(chunks) or list(map(len, chunks)), max_bytes=1000
    )
    chunks = pa.array([b"x" * size for size in range(1, 20)])
    assert cache.values(chunks) == cache.values(chunks) == list(range(1, 20))
    assert misses.count("x") == 1 and misses.count("x" * 19) == 2


def test_token_ids_match_tiktoken_and_round_trip(spark, by_ranks):
    encoded = byte_bpe.encode(documents(spark, TEXTS), RANKS_FILE)
    decoded = byte_bpe.decode(encoded, RANKS_FILE, carry=["doc_id", "token_ids"])
    texts = [text or "" for text in TEXTS]
    expected = [
        (i, by_ranks.encode_ordinary(t), t.encode(), t) for i, t in enumerate(texts)
    ]
    assert_rows(decoded, expected)


def test_offsets_match_reference_tokenizer(spark, library):
    texts = [*generate_boundary_texts(500), "", "naïve 日本語 🙂"]
    offsets = [library.encode(text).offsets for text in texts]
    expected = [
        (i, [s for s, _ in spans], [e for _, e in spans])
        for i, spans in enumerate(offsets)
    ]
    assert_rows(
        byte_bpe.encode(documents(spark, texts), RANKS_FILE).drop("token_ids"), expected
    )


def test_truncated_utf8_and_unknown_ids_decode_to_replacement_character(
    spark, by_ranks
):
    ids = by_ranks.encode_ordinary("a🙂")
    truncated = by_ranks.decode_bytes(ids[:-1])
    replacement = "�"
    rows = [(0, ids[:-1]), (1, [ids[0], 99_999, None, -4]), (2, None), (3, [])]
    encoded = spark.createDataFrame(rows, "doc_id long, token_ids array<int>")
    assert_rows(
        byte_bpe.decode(encoded, RANKS_FILE),
        [
            (0, truncated, f"a{replacement}"),
            (1, f"a{replacement * 3}".encode(), f"a{replacement * 3}"),
            (2, b"", ""),
            (3, b"", ""),
        ],
    )


def test_sample_corpus_has_expected_digests(spark, corpus_dir, sample, by_ranks):
    expected = []
    for doc_id, text in sample("documents", "doc_id", "text"):
        ids = by_ranks.encode_ordinary(text)
        digests = [
            sha256(part.encode()).hexdigest()
            for part in (" ".join(map(str, ids)), text)
        ]
        expected.append((doc_id, len(ids), *digests))
    assert_rows(jobs.token_round_trip(spark, corpus_dir), expected)


def test_handles_duplicate_rows_column_name_collisions_and_empty_input(spark):
    schema = f"{DOCUMENTS_SCHEMA}, N_Tokens string, token_ids string, `a.b` int"
    docs = spark.createDataFrame([(None, "a", "x", "y", 1)] * 2, schema)
    counted = count_tokens(docs, TOKENIZER_FILE, carry=docs.columns)
    assert_rows(counted, [(None, "a", "y", 1, 1, 1)] * 2)
    encoded = byte_bpe.encode(docs, RANKS_FILE, carry=docs.columns)
    assert_rows(encoded, [(None, "a", "x", 1, [64], [0], [1])] * 2)
    assert count_tokens(docs.limit(0), TOKENIZER_FILE).collect() == []
    assert (
        byte_bpe.decode(
            byte_bpe.encode(docs.limit(0), RANKS_FILE), RANKS_FILE
        ).collect()
        == []
    )


def test_handles_batch_of_only_null_and_empty_texts(spark):
    docs = documents(spark, [None, ""])
    assert_rows(count_tokens(docs, TOKENIZER_FILE), [(0, 0, 0), (1, 0, 0)])
    decoded = byte_bpe.decode(byte_bpe.encode(docs, RANKS_FILE), RANKS_FILE)
    assert_rows(decoded, [(0, b"", ""), (1, b"", "")])
