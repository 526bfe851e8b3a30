"""Byte-level BPE encoding and decoding, with the tokenizers library over Arrow batches.

The library merges characters, so each byte is mapped to one printable character. A ranks file is
converted to a vocabulary and merge list in that alphabet, and decoding applies the inverse
mapping.
"""

import base64
import os
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from tillbook.llm.arrays import as_binary, as_lists, lengths_to_offsets, flatten_bytes
from tillbook.llm.batches import map_column_batches, carried
from tillbook.llm.chunks import Chunks, ChunkCache

_ENCODED_SCHEMA = "token_ids array<int>, starts array<int>, ends array<int>"
_DECODED_SCHEMA = "decoded binary"
_CHUNKS_PER_CALL = 4096
_SLICE_SIZE = 1 << 20
_REPLACEMENT = "\ufffd".encode()


def _byte_characters() -> dict[int, int]:
    """Map space and non-printable bytes to code points from 256; others keep their Latin-1 value."""
    invisible_bytes = [
        byte for byte in range(256) if chr(byte) == " " or not chr(byte).isprintable()
    ]
    return {byte: 256 + i for i, byte in enumerate(invisible_bytes)}


_CHARACTER_OF_BYTE = _byte_characters()
_BYTE_OF_CHARACTER = {character: byte for byte, character in _CHARACTER_OF_BYTE.items()}


def encode(
    docs: DataFrame,
    ranks_file: str,
    text_col: str = "text",
    carry: Sequence[str] = ("doc_id",),
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each row, returning the `carry` columns, `token_ids`, `starts` and `ends`.

    Offsets are in code points, with exclusive ends. If a character is split across tokens, each of
    them spans that character. Special token strings are treated as ordinary text. Set `round_trip`
    to add the `decoded` bytes, as `decode` would return them but computed in the same worker.

    Null and empty texts produce empty lists, and long texts are not truncated. There is exactly one
    output row per input row, including duplicates and rows with a null id. Result columns
    overwrite `carry` columns of the same name.
    """
    tokenizer = _BroadcastTokenizer(tokenizer_from_ranks(ranks_file).to_str())
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode_slice(texts: pa.Array) -> tuple:
        encoder = tokenizer_bc.value.encoder
        ids = encoder.ids(texts)
        encoded = ids, *encoder.offsets(ids)
        return (
            (*encoded, decode_token_ids(ids, encoder.table)) if round_trip else encoded
        )

    result_schema = (
        f"{_ENCODED_SCHEMA}, {_DECODED_SCHEMA}" if round_trip else _ENCODED_SCHEMA
    )
    return map_column_batches(
        docs, text_col, encode_slice, result_schema, carry, _SLICE_SIZE
    )


def decode(
    df: DataFrame,
    ranks_file: str,
    ids_col: str = "token_ids",
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Decode token ids, returning the `carry` columns, the raw `decoded` bytes and their `text`.

    Token bytes are concatenated before UTF-8 decoding, which restores characters split across
    tokens. A truncated character is preserved in `decoded` and becomes U+FFFD in `text`. A null or
    unknown id becomes U+FFFD in both, and a null list is treated as empty. Rows and `carry` columns
    are handled as in `encode`.
    """
    token_table = token_bytes(tokenizer_from_ranks(ranks_file))
    token_table_bc = df.sparkSession.sparkContext.broadcast(token_table)

    def decode_slice(id_lists: pa.Array) -> tuple:
        return (decode_token_ids(id_lists, token_table_bc.value),)

    carry_cols = carried(carry, ["text"])
    decoded = map_column_batches(
        df, ids_col, decode_slice, _DECODED_SCHEMA, carry_cols, _SLICE_SIZE
    )
    return decoded.withColumn(
        "text", F.make_valid_utf8(F.col("decoded").cast("string"))
    )


def tokenizer_from_ranks(ranks_file: str) -> Tokenizer:
    """Build a tokenizer from a file with one base64 token and its rank per line.

    Adjacent tokens merge if their concatenation is in the vocabulary, lowest rank first.
    """
    vocabulary = {}
    for line in Path(ranks_file).read_bytes().splitlines():
        token, rank = line.split()
        token_str = (
            base64.b64decode(token).decode("latin-1").translate(_CHARACTER_OF_BYTE)
        )
        vocabulary[token_str] = int(rank)
    merges = [
        (token[:i], token[i:])
        for token in sorted(vocabulary, key=vocabulary.get)
        for i in range(1, len(token))
        if token[:i] in vocabulary and token[i:] in vocabulary
    ]
    tokenizer = Tokenizer(models.BPE(vocabulary, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    return tokenizer


def token_bytes(tokenizer: Tokenizer) -> pa.Array:
    """Build a lookup table from token id to bytes, with a final U+FFFD entry for unknown ids."""
    vocabulary = tokenizer.get_vocab()
    table = [_REPLACEMENT] * (max(vocabulary.values()) + 2)
    for token, token_id in vocabulary.items():
        table[token_id] = token.translate(_BYTE_OF_CHARACTER).encode("latin-1")
    return pa.array(table, pa.large_binary())


def decode_token_ids(id_lists: pa.Array, table: pa.Array) -> pa.Array:
    """Decode each list of token ids to bytes using the lookup table from `token_bytes`."""
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    unk_id = len(table) - 1
    data, token_offsets = flatten_bytes(
        table.take(np.where((ids < 0) | (ids > unk_id), unk_id, ids))
    )
    list_offsets = lengths_to_offsets(
        pc.list_value_length(id_lists).fill_null(0).to_numpy()
    )
    return as_binary(data, token_offsets[list_offsets])


class Encoder:
    """Batch text encoder that tokenizes each distinct chunk once and caches the result."""

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._encoded = ChunkCache(self._encode_chunks)
        self.table = token_bytes(self._tokenizer)
        data, token_offsets = flatten_bytes(self.table)
        is_continuation = data & 0xC0 == 0x80
        self._characters_begun = np.diff(
            lengths_to_offsets(~is_continuation)[token_offsets]
        )
        self._begins_within_character = is_continuation[token_offsets[:-1]]

    def ids(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text."""
        chunks = Chunks.of(texts)
        packed_ids = pa.array(self._encoded.values(chunks.distinct), pa.large_binary())
        data, chunk_offsets = flatten_bytes(packed_ids.take(chunks.sequence))
        return as_lists(data.view(np.int32), chunk_offsets[chunks.bounds] // 4)

    def offsets(self, id_lists: pa.ListArray) -> tuple[pa.ListArray, pa.ListArray]:
        """Return each token's start and end offsets in its text, given the output of `ids`."""
        ids = id_lists.values.to_numpy()
        list_offsets = id_lists.offsets.to_numpy()
        char_pos = lengths_to_offsets(self._characters_begun.take(ids))
        ends = (
            char_pos[1:] - np.repeat(char_pos[list_offsets[:-1]], np.diff(list_offsets))
        ).astype("i4")
        starts = (
            ends
            - np.diff(char_pos).astype("i4")
            - self._begins_within_character.take(ids)
        )
        return as_lists(starts, list_offsets), as_lists(ends, list_offsets)

    def _encode_chunks(self, chunks: list[str]) -> list[bytes]:
        return [
            pack(f"{len(encoding)}i", *encoding.ids)
            for i in range(0, len(chunks), _CHUNKS_PER_CALL)
            for encoding in self._tokenizer.encode_batch_fast(
                chunks[i : i + _CHUNKS_PER_CALL]
            )
        ]


@dataclass(frozen=True)
class _BroadcastTokenizer:
    """Serialized tokenizer for broadcasting, with a lazily built encoder.

    A worker process reuses a broadcast across tasks, and with it the encoder and its cache. It
    releases the broadcast at the first task that does not use it.
    """

    json: str

    @cached_property
    def encoder(self) -> Encoder:
        """Build the encoder, disabling tokenizer parallelism by default as a task has one core."""
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return Encoder(self.json)
