"""Write and read web pages as dictionary-compressed WARC files.

Tasks stream records directly to the target folder, which can be on any file system that pyarrow
supports. Each task attempt uses unique file names, and a manifest committed by Spark lists only the
files from successful attempts, so executor loss never drops or duplicates a record.
"""

import io
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote, urlsplit
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.llm import warc_format
from tillbook.llm.batches import SLICE_SIZE, Batches, slices
from tillbook.llm.cluster import settle
from tillbook.operators.joins import lookup
from tillbook.storage import files
from tillbook.storage.published import PublishedTable
from tillbook.storage.shipping import distribute_package

_MANIFEST_SCHEMA = "file string, records long, bytes long"
_RECORD_SCHEMA = """
    page_id long, url string, record_type string, refers_to long, payload binary,
    payload_bytes long, payload_digest string, file string
"""
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_SAFE_CHARS = "%:/?#[]@!$&'()*+,;="
_PLACEHOLDER_URI = "about:invalid"


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 128 << 20,
    level: int = 3,
) -> DataFrame:
    """Write one WARC record per page (`page_id`, `url`, `html`) and return the archive manifest.

    The payload is the UTF-8 encoded html. Payloads of at least `min_revisit_bytes` are
    deduplicated: the page with the largest id is written as a response, and its duplicates as
    revisit records without a payload. Records are dated `captured_at`, which defaults to now.

    Null html becomes an empty payload, and payloads are never truncated. A null or empty url is
    written as `about:invalid`, and characters not allowed in a URI are percent-encoded. Null ids
    sort lowest. Every row produces a record, and rows tied for the largest id are all responses.
    Empty input produces no archives. Other columns are ignored.
    """
    spark = pages.sparkSession
    distribute_package(spark)
    target = files.make_folder(spark, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Batches) -> Batches:
        rows = chain.from_iterable(
            batch.to_pylist() for batch in slices(batches, "payload")
        )
        records = (_build_record(page, date) for page in rows)
        file_system, path = _resolve_filesystem(target)
        for first_record in records:
            file_name = f"pages-{uuid4().hex}.warc.zst"
            with file_system.open_output_stream(
                f"{path}/{file_name}", None, SLICE_SIZE
            ) as sink:
                pending = chain([first_record], records)
                count, size = warc_format.write_archive(
                    sink, pending, archive_bytes, level
                )
            yield pa.record_batch(
                {"file": [file_name], "records": [count], "bytes": [size]}
            )

    archives = _with_original_page(pages, min_revisit_bytes).mapInArrow(
        write_partition, _MANIFEST_SCHEMA
    )
    return _manifest(spark, folder).publish(archives).read()


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records from the latest `write_archives` run in `folder`. Corrupt files raise.

    A revisit record has a null `payload` and the original response's page id in `refers_to`. Its
    `payload_bytes` and `payload_digest` (base32 SHA-1) describe the original payload.
    """
    distribute_package(spark)
    source = files.qualify_path(spark, folder)
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))

    def read_partition(batches: Batches) -> Batches:
        for archive in chain.from_iterable(batch.to_pylist() for batch in batches):
            rows, batch_bytes = [], 0
            for row in _read_archived_pages(
                source, archive["file"], archive["records"]
            ):
                rows.append(row)
                batch_bytes += 256 + len(row["payload"] or b"")
                if batch_bytes >= SLICE_SIZE:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, batch_bytes = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    archives = _manifest(spark, folder).read()
    return archives.repartition(max(archives.count(), 1)).mapInArrow(
        read_partition, _RECORD_SCHEMA
    )


def _manifest(spark: SparkSession, folder: str) -> PublishedTable:
    return PublishedTable(spark, f"{folder}/manifest")


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if urlsplit(uri).scheme == "file":
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(quote(uri, ":/@").replace("s3a://", "s3://", 1))


def _with_original_page(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each page with its payload and, for duplicates, the `original` page that stores it."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"))
    pages = pages.withColumn("content", F.unhex(F.sha2("payload", 256)))
    duplicates = (
        pages.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("copies"),
        )
        .where("copies > 1")
    )
    return lookup(pages, settle(duplicates.drop("copies")), ["content"]).drop("content")


def _build_record(page: dict, date: str) -> bytes:
    payload = page["payload"]
    original = page["original"] or page
    digest = warc_format.sha1_base32(payload)
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page, date, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(page),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http;msgtype=response",
    }
    http_headers = (
        "HTTP/1.1 200 OK\r\n"
        "Content-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    if original["page_id"] == page["page_id"]:
        return warc_format.format_record(headers, http_headers + payload)
    headers |= {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original, date, digest),
        "WARC-Refers-To-Target-URI": _encode_target_uri(original),
        "WARC-Refers-To-Date": date,
        "WARC-Refers-To-Page-ID": original["page_id"],
    }
    return warc_format.format_record(headers, http_headers)


def _encode_target_uri(page: dict) -> str:
    return quote(page["url"] or _PLACEHOLDER_URI, _URI_SAFE_CHARS)


def _record_id(page: dict, date: str, digest: str) -> str:
    """Build a deterministic id, so that a revisit can reference a record from another task."""
    name = " ".join([str(page["page_id"]), _encode_target_uri(page), date, digest])
    return f"<{uuid5(NAMESPACE_URL, name).urn}>"


def _read_archived_pages(
    folder: str, file_name: str, expected_count: int
) -> Iterator[dict]:
    file_system, path = _resolve_filesystem(folder)
    count = 0
    with file_system.open_input_stream(
        f"{path}/{file_name}", compression=None
    ) as source:
        for count, (headers, block) in enumerate(
            warc_format.read_archive(source), start=1
        ):
            yield _parse_page(headers, block) | {"file": file_name}
    if count != expected_count:
        raise warc_format.CorruptArchive(
            f"{file_name} holds {count} of its {expected_count} records"
        )


def _parse_page(headers: dict[str, str], block: bytes) -> dict:
    message = io.BytesIO(block)
    http_headers = warc_format.read_headers(message)
    payload = message.read()
    page_id = headers.get("warc-page-id")
    original_id = headers.get("warc-refers-to-page-id")
    page = {
        "page_id": page_id and int(page_id),
        "url": headers["warc-target-uri"],
        "record_type": headers["warc-type"],
        "refers_to": original_id and int(original_id),
    }
    if headers["warc-type"] == "revisit":
        size = int(http_headers["content-length"])
        digest = headers["warc-payload-digest"]
        payload = None
        digest = digest.removeprefix("sha1:")
    else:
        size = len(payload)
        digest = warc_format.sha1_base32(payload)
    return page | {"payload": payload, "payload_bytes": size, "payload_digest": digest}
