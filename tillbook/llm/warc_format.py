"""Serialize and parse WARC 1.1 records and archives compressed with a Zstandard dictionary.

An archive starts with a skippable frame containing its dictionary. Each record is a separate frame
so that it can be read independently, and the dictionary recovers the compression ratio lost by not
compressing the records together.
"""

import base64
import hashlib
import io
import struct
from collections.abc import Iterable, Iterator, Mapping
from itertools import chain, cycle, islice
from typing import BinaryIO

import zstandard

# Magic number of the dictionary frame, as defined by the WARC Zstandard specification.
_DICTIONARY_MAGIC = 0x184D2A5D
_SKIPPABLE_HEADER = struct.Struct("<II")

_DICTIONARY_BYTES = 110 << 10
_TRAINING_BYTES = 4 << 20
_SAMPLE_BYTES = 16 << 10
_MIN_TRAINING_SAMPLES = 16


class CorruptArchive(ValueError):
    """Raised when an archive is truncated or a record does not match its digest."""


def sha1_base32(content: bytes) -> str:
    """Return the base32 SHA-1 digest used in WARC headers, without the `sha1:` prefix."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, adding the block's digest and length and omitting headers set to None."""
    block_headers = {
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    lines = [
        f"{name}: {value}\r\n"
        for name, value in (headers | block_headers).items()
        if value is not None
    ]
    return b"".join(
        [b"WARC/1.1\r\n", "".join(lines).encode(), b"\r\n", block, b"\r\n\r\n"]
    )


def write_archive(
    sink: BinaryIO, records: Iterator[bytes], max_bytes: int, level: int
) -> tuple[int, int]:
    """Write records until exhausted or `max_bytes` is reached; return the record and byte counts.

    The dictionary is trained on the first records. Unwritten records remain in the iterator.
    """
    training_records = _take_bytes(records, min(max_bytes, _TRAINING_BYTES))
    dictionary = _train_dictionary(training_records, level)
    compressed_dict = zstandard.ZstdCompressor(level, write_checksum=True).compress(
        dictionary.as_bytes()
    )
    size = sink.write(
        _SKIPPABLE_HEADER.pack(_DICTIONARY_MAGIC, len(compressed_dict))
        + compressed_dict
    )

    compressor = zstandard.ZstdCompressor(level, dictionary, write_checksum=True)
    for count, record in enumerate(chain(training_records, records), start=1):
        size += sink.write(compressor.compress(record))
        if size >= max_bytes and count >= len(training_records):
            break
    return count, size


def read_archive(source: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers, keyed by lowercase name, and its validated content block."""
    magic, size = _SKIPPABLE_HEADER.unpack(source.read(8).ljust(8, b"\0"))
    if magic != _DICTIONARY_MAGIC:
        raise CorruptArchive("the archive does not begin with a dictionary")
    dict_data = source.read(size)
    if dict_data.startswith(zstandard.FRAME_HEADER):
        dict_data = zstandard.decompress(dict_data)
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dict_data))
    stream = io.BufferedReader(
        decompressor.stream_reader(source, read_across_frames=True)
    )

    while version := stream.readline():
        headers = read_headers(stream)
        block = stream.read(int(headers.get("content-length", 0)))
        if not version.startswith(b"WARC/") or stream.read(4) != b"\r\n\r\n":
            raise CorruptArchive(f"record {headers.get('warc-record-id')} is not whole")
        expected_digest = headers.get("warc-block-digest", "")
        if (
            expected_digest.startswith("sha1:")
            and expected_digest != f"sha1:{sha1_base32(block)}"
        ):
            raise CorruptArchive(
                f"record {headers.get('warc-record-id')} has another digest"
            )
        yield headers, block


def read_headers(lines: Iterable[bytes]) -> dict[str, str]:
    """Parse header fields up to the first blank line into a dict keyed by lowercase name."""
    headers = {}
    for line in lines:
        if not line.strip():
            break
        name, _, value = line.partition(b":")
        headers[name.decode().lower()] = value.strip().decode()
    return headers


def _take_bytes(records: Iterator[bytes], remaining_bytes: int) -> list[bytes]:
    batch = []
    for record in records:
        batch.append(record)
        remaining_bytes -= len(record)
        if remaining_bytes <= 0:
            break
    return batch


def _train_dictionary(
    records: list[bytes], level: int
) -> zstandard.ZstdCompressionDict:
    """Train a Zstandard dictionary, repeating samples if there are too few for the trainer."""
    samples = [
        record[start : start + _SAMPLE_BYTES]
        for record in records
        for start in range(0, len(record), _SAMPLE_BYTES)
    ]
    samples = list(islice(cycle(samples), max(len(samples), _MIN_TRAINING_SAMPLES)))
    dict_size = min(_DICTIONARY_BYTES, 1024 + sum(map(len, samples)) // 30)
    return zstandard.train_dictionary(
        dict_size, samples, k=256, d=8, split_point=1.0, level=level
    )
