"""Score documents by cross-entropy difference (Moore and Lewis, 2010).

The target and background models share the same n-gram order, smoothing and vocabulary, so their
per-token losses differ only because of their training data. N-grams are never pruned, and the
models are fully distributed: each block of documents sends its local n-gram counts to the owning
shards and receives the corpus-wide counts of those n-grams. The vocabulary is also unbounded: the
most frequent words are broadcast, and each block resolves its remaining words with a join.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import (
    as_binary,
    as_lists,
    lengths_to_offsets,
    flatten_bytes,
    flatten_values,
    offsets_to_segment_ids,
)
from tillbook.llm.batches import map_column_batches
from tillbook.llm.cluster import hint_shuffle_hash, settle
from tillbook.llm.vocabulary import Vocabulary, build_top_k_vocabulary, count_words
from tillbook.llm.words import GOLDEN_RATIO_64, LOWER_CASE, Words, mix64
from tillbook.operators.joins import lookup, union_by_name

_MIN_WORD_COUNT = 2
_TOKEN_BITS = 21
_BOUNDARY_TOKEN = 1
_UNKNOWN_TOKEN = 2
_FIRST_WORD_TOKEN = 3
_REQUEST_SCHEMA = "shard long, asker long, ngrams array<long>, in_target array<int>, in_corpus array<int>"
_RESPONSE_SCHEMA = (
    "shard long, asker long, in_target array<long>, in_corpus array<long>"
)
_SCORES_SCHEMA = (
    "doc_id long, n_words long, target_entropy double, background_entropy double"
)


def cross_entropy_difference(
    docs: DataFrame,
    is_target: Column,
    order: int = 2,
    prior_weight: float = 200.0,
    broadcast_words: int = 2_000_000,
    block_bytes: int = 5 << 20,
    shard_ngrams: int = 2_000_000,
) -> DataFrame:
    """Return `n_words`, both entropies and their difference `score` per (`doc_id`, `text`) row.

    Entropies are mean losses in bits per token. Tokens are the words (split on ASCII whitespace,
    with A-Z lowercased) plus an end-of-text marker. Lower scores mean closer to the target.

    The target model is trained on rows where `is_target` is true, and the background model on all
    rows, scaled to the same size. Scoring is leave-one-out: a document's own counts are excluded.
    The vocabulary is every word that occurs at least twice in the target, with no size limit; all
    other words map to one unknown token. Each order is smoothed with `prior_weight` pseudo-counts
    from the next lower order. Words and n-grams are compared by 64-bit keys. Scores do not depend
    on `broadcast_words`.

    Null texts and texts without words contribute no counts and have null entropies. Long texts are
    not truncated. Every input row is counted and produces one output row, including duplicates and
    rows with a null id. A null `is_target` is treated as false, and with no target rows every score
    is 0. Empty input returns no rows. Other columns are ignored.
    """
    if (
        not 1 <= order * _TOKEN_BITS < 64
        or broadcast_words + _FIRST_WORD_TOKEN >= 1 << _TOKEN_BITS
    ):
        raise ValueError(
            "order must be from 1 to 3, and broadcast_words two million at most"
        )
    target_flag = F.coalesce(is_target, F.lit(False)).alias("is_target")
    docs = docs.select(F.col("doc_id").cast("long"), target_flag, "text")
    target_word_counts = count_words(docs.where("is_target"), LOWER_CASE)
    vocab_df = settle(target_word_counts.where(F.col("uses") >= _MIN_WORD_COUNT))
    vocab_size = vocab_df.count()
    common_vocab = build_top_k_vocabulary(vocab_df, broadcast_words)
    encoded_df = settle(
        _encode(docs, common_vocab, len(common_vocab) == vocab_size, block_bytes)
    )
    first_rare = len(common_vocab) + _FIRST_WORD_TOKEN
    known_words_df = settle(_lookup_known_words(encoded_df, vocab_df, first_rare))
    totals_df = encoded_df.agg(
        F.sum(F.when(F.col("is_target"), F.col("n_tokens"))), F.sum("n_tokens")
    )
    corpus_sizes = np.array([total or 0 for total in totals_df.first()], np.float64)
    shards = int(order * corpus_sizes[1] // shard_ngrams) + 1
    num_outcomes = vocab_size + len((_BOUNDARY_TOKEN, _UNKNOWN_TOKEN))

    blocks = union_by_name([encoded_df.drop("words"), known_words_df]).groupBy("block")
    make_block = partial(TokenBlock, order=order, shards=shards, first_rare=first_rare)
    requests_df = blocks.applyInArrow(
        lambda rows: make_block(rows).requests(), _REQUEST_SCHEMA
    )
    responses_df = settle(
        requests_df.groupBy("shard").applyInArrow(
            _lookup_ngram_counts, _RESPONSE_SCHEMA
        )
    )
    scored_df = blocks.cogroup(responses_df.groupBy("asker")).applyInArrow(
        lambda rows, responses: make_block(rows).score(
            responses, corpus_sizes, num_outcomes, prior_weight
        ),
        _SCORES_SCHEMA,
    )
    return scored_df.withColumn(
        "score", F.col("target_entropy") - F.col("background_entropy")
    )


class TokenBlock:
    """A block of tokenized documents, with the same n-gram ordering in the count and score passes.

    In addition to its document rows, a block has one row listing its in-vocabulary rare words
    (`known`), if any. Rare words are identified by hash and common words by token id.
    """

    def __init__(
        self, rows: pa.Table, order: int, shards: int, first_rare: int
    ) -> None:
        known_words = rows["known"].combine_chunks().flatten()
        self._rows = rows = rows.drop_columns("known").filter(rows["known"].is_null())
        self._bounds = lengths_to_offsets(rows["n_tokens"].to_numpy())
        self._documents = offsets_to_segment_ids(self._bounds)
        self._is_target = rows["is_target"].to_numpy()[self._documents]
        self._opens_text = np.diff(self._documents, prepend=-1) > 0

        tokens = flatten_bytes(rows["tokens"].combine_chunks())[0].view(np.int32)
        word_keys = np.arange(tokens.max(initial=_BOUNDARY_TOKEN) + 1, dtype=np.uint64)
        word_keys[first_rare:] = _UNKNOWN_TOKEN
        word_keys[known_words.field("token").to_numpy()] = (
            known_words.field("word").to_numpy().view(np.uint64)
        )
        unique_ngrams, self._ngram_at = [], []
        for keys in self._keys(word_keys[tokens], order):
            ngrams, inverse = np.unique(keys, return_inverse=True)
            self._ngram_at.append(
                (inverse + sum(map(len, unique_ngrams))).astype(np.int32)
            )
            unique_ngrams.append(ngrams)
        self._ngrams = np.concatenate(unique_ngrams).view(np.int64)
        hashes = mix64(self._ngrams.view(np.uint64))
        self._shards = (hashes % shards).astype(np.min_scalar_type(shards))
        self._by_shard = np.argsort(self._shards, kind="stable")

    def requests(self) -> pa.Table:
        """Build one request per shard, containing this block's n-grams and their local counts."""
        shard_ids, lengths = np.unique(self._shards, return_counts=True)
        list_columns = {"ngrams": self._ngrams}
        ngram_indices = np.array(self._ngram_at)
        for name, indices in (
            ("in_target", ngram_indices[:, self._is_target]),
            ("in_corpus", ngram_indices),
        ):
            list_columns[name] = np.bincount(
                indices.ravel(), None, len(self._ngrams)
            ).astype(np.int32)
        block_ids = pa.repeat(self._rows["block"][0], len(shard_ids))
        columns = {"shard": shard_ids.astype(np.int64), "asker": block_ids}
        for name, values in list_columns.items():
            columns[name] = as_lists(
                values[self._by_shard], lengths_to_offsets(lengths)
            )
        return pa.table(columns)

    def score(
        self,
        responses: pa.Table,
        corpus_sizes: np.ndarray,
        num_outcomes: int,
        prior_weight: float,
    ) -> pa.Table:
        """Compute each document's entropies from the shard responses and the two corpus sizes."""
        responses = responses.sort_by("shard")
        doc_lengths = np.diff(self._bounds)
        scores = {
            "doc_id": self._rows["doc_id"],
            "n_words": np.maximum(doc_lengths - 1, 0),
        }
        doc_counts_by_order = list(map(self._own_counts, self._ngram_at))
        for entropy_col, count_col, corpus_size, in_training_set in (
            ("target_entropy", "in_target", corpus_sizes[0], self._is_target),
            ("background_entropy", "in_corpus", corpus_sizes[1], True),
        ):
            counts = np.empty(len(self._ngrams))
            counts[self._by_shard] = flatten_values(responses[count_col])
            scale = corpus_sizes[0] / max(corpus_size, 1)
            context_counts = (
                corpus_size - in_training_set * doc_lengths[self._documents]
            ) * scale
            num_docs = (counts[:1].sum() - in_training_set) * scale
            probs = 1 / num_outcomes
            for indices, doc_counts in zip(self._ngram_at, doc_counts_by_order):
                ngram_counts = (counts[indices] - in_training_set * doc_counts) * scale
                probs = (ngram_counts + prior_weight * probs) / (
                    context_counts + prior_weight
                )
                context_counts = np.where(
                    self._opens_text, num_docs, np.roll(ngram_counts, 1)
                )
            losses = np.bincount(self._documents, -np.log2(probs), len(doc_lengths))
            scores[entropy_col] = pa.array(
                losses / np.maximum(doc_lengths, 1), mask=doc_lengths == 0
            )
        return pa.table(scores)

    def _keys(self, tokens: np.ndarray, order: int) -> Iterator[np.ndarray]:
        """Yield, for each order, the keys of the n-grams ending at each token.

        Common words are bit-packed, which compresses well. N-grams with a rare word are hashed.

        The boundary token both terminates and left-pads each text. The boundary unigram has the
        smallest key, and its count equals the number of texts.
        """
        keys, padding = tokens, _BOUNDARY_TOKEN
        yield keys
        for prefix_length in range(1, order):
            prefix_keys = np.where(self._opens_text, padding, np.roll(keys, 1))
            keys = prefix_keys << _TOKEN_BITS | tokens
            rare_indices = np.flatnonzero(
                prefix_keys >> prefix_length * _TOKEN_BITS | tokens >> _TOKEN_BITS
            )
            keys[rare_indices] = (
                mix64(prefix_keys[rare_indices] + GOLDEN_RATIO_64)
                + tokens[rare_indices]
            )
            padding = padding << _TOKEN_BITS | _BOUNDARY_TOKEN
            yield keys

    def _own_counts(self, ngram_indices: np.ndarray) -> np.ndarray:
        doc_ngram_keys = self._documents << 32 | ngram_indices
        _, inverse, counts = np.unique(
            doc_ngram_keys, return_inverse=True, return_counts=True
        )
        return counts.astype(np.int32)[inverse]


def _encode(
    docs: DataFrame, common_vocab: Vocabulary, is_full_vocab: bool, block_bytes: int
) -> DataFrame:
    """Encode each text as packed `tokens`. Rows encoded in the same batch form one `block`.

    Token ids beyond `common_vocab` index the block's remaining `words`, whose hashes are stored in
    its first row. If `is_full_vocab` is true, those words are marked unknown without a lookup.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(common_vocab)
    block_counters = {}

    def encode_batch(texts: pa.Array) -> tuple:
        partition_id = TaskContext.get().partitionId()
        block_id = next(
            block_counters.setdefault(partition_id, count(partition_id << 32))
        )
        words = Words.of(texts, LOWER_CASE)
        has_words = np.diff(words.bounds) > 0
        token_ids = (broadcast_vocab.value.numbers(words) + _FIRST_WORD_TOKEN).astype(
            np.int32
        )
        is_rare = token_ids == len(broadcast_vocab.value) + _FIRST_WORD_TOKEN
        rare_hashes = np.empty(0, np.int64)
        if is_full_vocab:
            token_ids[is_rare] = _UNKNOWN_TOKEN
        else:
            rare_hashes, inverse = np.unique(
                words.hashes()[is_rare].view(np.int64), return_inverse=True
            )
            token_ids[is_rare] += inverse
        tokens = np.insert(token_ids, words.bounds[1:][has_words], _BOUNDARY_TOKEN)
        lengths = np.diff(words.bounds) + has_words
        packed_tokens = as_binary(
            tokens.view(np.uint8), 4 * lengths_to_offsets(lengths)
        )
        rare_hash_lists = as_lists(
            rare_hashes, np.r_[0, [len(rare_hashes)] * len(texts)]
        )
        return np.full(len(texts), block_id), lengths, packed_tokens, rare_hash_lists

    output_schema = "block long, n_tokens long, tokens binary, words array<long>"
    return map_column_batches(
        docs, "text", encode_batch, output_schema, ["doc_id", "is_target"], block_bytes
    )


def _lookup_known_words(
    encoded_df: DataFrame, vocab_df: DataFrame, first_rare: int
) -> DataFrame:
    """Collect each block's in-vocabulary rare words into `known` as (`token`, `word` hash)."""
    words_df = encoded_df.select("block", F.posexplode("words").alias("place", "word"))
    entry = F.struct((F.col("place") + first_rare).alias("token"), "word")
    known_words_df = lookup(
        words_df, hint_shuffle_hash(vocab_df), ["word"], "left_semi"
    )
    return known_words_df.groupBy("block").agg(F.collect_list(entry).alias("known"))


def _lookup_ngram_counts(requests: pa.Table) -> pa.Table:
    """Return corpus-wide counts for each request to a shard, preserving its n-gram ordering."""
    offsets = lengths_to_offsets(pc.list_value_length(requests["ngrams"]).to_numpy())
    _, inverse = np.unique(flatten_values(requests["ngrams"]), return_inverse=True)
    responses = {name: requests[name] for name in ("shard", "asker")}
    for name in ("in_target", "in_corpus"):
        totals = np.bincount(inverse, flatten_values(requests[name])).astype(np.int64)
        responses[name] = as_lists(totals[inverse], offsets)
    return pa.table(responses)
