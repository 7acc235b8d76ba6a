"""Write pages to WARC archives, with revisit records for duplicates, and read archives as a table of payload chunks.

In the chunk table, a record spans one or more rows identified by ``record_id`` and ``chunk_number``. Each row carries
the running size and SHA-1 of the payload, so a record of any size can be read, verified and rewritten with only a few
chunks in memory.
"""

from __future__ import annotations

import gzip
import io
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    isnotnull,
    isnull,
    length,
    lit,
    sha2,
    struct,
    upper,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from cotejo.errors import require_columns
from cotejo.llm.batches import Batches, limit_batch_bytes, split_batches
from cotejo.llm.sparse_joins import join_sparse
from cotejo.llm.warc_format import (
    Chunk,
    base32,
    read_chunks,
    write_chunks,
    write_record,
)
from cotejo.scaling import default_parallelism, join_summary
from cotejo.sinks.tasks import resolve_uri, new_file
from cotejo.storage import Folder, materialize, write_table

CHUNK_BYTES = 1 << 20
ARCHIVE_BYTES = 128 << 20
_BATCH_BYTES = 4 << 20
_HEADER_BYTES = 512
_PAGE_ID_HEADER = "X-Page-ID"
_URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_NO_URI = "about:blank"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_CHUNK_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "record_number": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.binary(),
        "chunk_number": pa.int64(),
        "data": pa.binary(),
        "bytes_so_far": pa.int64(),
        "digest_so_far": pa.string(),
        "is_last": pa.bool_(),
    }
)

# One callable per record, which appends that record to an archive.
_RecordWriters = Iterator[Callable[[pa.NativeFile], None]]


def _target_uri(page: dict) -> str:
    return quote(page["url"] or _NO_URI, safe=_URI_PUNCTUATION)


def _record_id(page: dict, sha1: str) -> str:
    name = " ".join([_target_uri(page), str(page["page_id"]), sha1])
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _write_page(
    output: pa.NativeFile, page: dict, payload: memoryview, date: str
) -> None:
    original = page["original"]
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, page["sha1"]),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": f"sha1:{base32(bytes.fromhex(page['sha1']))}",
        _PAGE_ID_HEADER: page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, page["sha1"]),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": date,
        }
    http_head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['size']}\r\n\r\n"
    body = (
        payload[start : start + CHUNK_BYTES]
        for start in range(0, len(payload), CHUNK_BYTES)
    )
    write_record(
        output,
        headers,
        chain([http_head.encode()], body),
        len(http_head) + len(payload),
    )


def _iter_pages(batches: Batches) -> Iterator[tuple[dict, memoryview]]:
    for batch in split_batches(batches, column="payload"):
        payloads = (memoryview(payload.as_buffer()) for payload in batch["payload"])
        yield from zip(batch.drop_columns("payload").to_pylist(), payloads)


def _deduplicate_payloads(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each page's id, url, ``size``, ``sha1``, and either its ``payload`` or the ``original`` it duplicates."""
    payload = coalesce("html", lit("")).cast("binary")
    payloads = pages.select(
        col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload")
    )
    payloads = payloads.withColumns(
        {"size": length("payload"), "content_key": sha2("payload", 256)}
    )
    first_page = F.min(struct(isnull("page_id").alias("unnumbered"), "page_id", "url"))
    duplicate_groups = (
        payloads.where(col("size") >= min_revisit_bytes)
        .groupBy("content_key")
        .agg(first_page.alias("original"), count("*").alias("n_pages"))
        .where("n_pages > 1")
    )
    originals = materialize(duplicate_groups.drop("n_pages"), "originals")
    is_revisit = isnotnull("original") & ~col("page_id").eqNullSafe(
        col("original.page_id")
    )
    return join_sparse(payloads, originals, "content_key", "left").select(
        "page_id",
        "url",
        "size",
        F.sha1("payload").alias("sha1"),
        when(is_revisit, col("original")).alias("original"),
        when(is_revisit, lit(b"")).otherwise(col("payload")).alias("payload"),
    )


def _write_partition_archives(
    df: DataFrame,
    make_writers: Callable[[Batches], _RecordWriters],
    output_dir: str,
    archive_bytes: int,
) -> DataFrame:
    """Write each partition's records to new archives, and save a manifest of those archives."""
    limit_batch_bytes(df.sparkSession)
    target = Folder(df.sparkSession, output_dir)
    target.make()
    uri = target.uri

    def write_partition(batches: Batches) -> Batches:
        writers = make_writers(batches)
        for first_writer in writers:
            filename = f"{uuid.uuid4().hex}.warc.gz"
            with new_file(*resolve_uri(uri), filename) as output:
                for n_records, append_record in enumerate(
                    chain([first_writer], writers), 1
                ):
                    append_record(output)
                    if output.tell() >= archive_bytes:
                        break
            yield pa.record_batch(
                {"path": [f"{uri}/{filename}"], "n_records": [n_records]}
            )

    return write_table(
        df.mapInArrow(write_partition, "path string, n_records long"),
        target / "archives",
    )


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
    date: datetime | None = None,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html``; return ``path`` and ``n_records`` per archive.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest id becomes a response record
    and the others become revisit records. Each task writes ``.warc.gz`` files of about ``archive_bytes``. The returned
    manifest is saved in ``output_dir`` as the table ``archives``, which must not already exist. It lists only files
    from successful tasks, so always read archives through the manifest: a lost executor may leave orphan files.

    Null html becomes an empty payload, a null url becomes ``about:blank``, and invalid URI characters are
    percent-encoded. Null ids sort last. Pages that tie for the lowest id are all written as responses, and duplicate
    rows produce duplicate records.
    """
    require_columns(pages, ["page_id", "url", "html"], "the page table")
    timestamp = f"{(date or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def make_writers(batches: Batches) -> _RecordWriters:
        return (
            partial(_write_page, page=page, payload=payload, date=timestamp)
            for page, payload in _iter_pages(batches)
        )

    return _write_partition_archives(
        _deduplicate_payloads(pages, min_revisit_bytes),
        make_writers,
        output_dir,
        archive_bytes,
    )


def write_chunk_table(
    chunks: DataFrame, output_dir: str, archive_bytes: int = ARCHIVE_BYTES
) -> DataFrame:
    """Write the records of a chunk table to new archives, with a manifest as in :func:`write_archives`.

    To filter or merge archives, call this on selected records from :func:`read_archives`. Rows may be in any order;
    Spark sorts them, so a payload is never fully loaded into memory. Blocks are preserved byte for byte, and header
    names are lower-cased. A missing, duplicated or modified chunk fails the job with an error giving the record id.
    """
    require_columns(chunks, _CHUNK_SCHEMA.names, "the chunk table")
    record_key = ["path", "record_number"]
    fields = _CHUNK_SCHEMA.names[1:]

    def make_writers(batches: Batches) -> _RecordWriters:
        rows = chain.from_iterable(
            batch.to_pylist() for batch in split_batches(batches, column="data")
        )
        for _, record_rows in groupby(rows, itemgetter(*record_key)):
            yield partial(
                write_chunks,
                chunks=(Chunk(*map(row.get, fields)) for row in record_rows),
            )

    sorted_chunks = (
        chunks.select(*_CHUNK_SCHEMA.names)
        .repartition(*record_key)
        .sortWithinPartitions(*record_key, "chunk_number")
    )
    return _write_partition_archives(
        sorted_chunks, make_writers, output_dir, archive_bytes
    )


def _read_archive_chunks(path: str, chunk_bytes: int) -> Iterator[Chunk]:
    filesystem, fs_path = resolve_uri(path)
    with filesystem.open_input_stream(fs_path, compression=None) as file:
        stream = (
            gzip.GzipFile(fileobj=file)
            if path.endswith(".gz")
            else io.BufferedReader(file)
        )
        try:
            yield from read_chunks(stream, chunk_bytes)
        except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            raise ValueError(f"{path} is damaged: {error}") from error


def _batch_chunks(chunks: Iterable[Chunk]) -> Iterator[list[Chunk]]:
    batch, batch_bytes = [], 0
    for chunk in chunks:
        batch.append(chunk)
        batch_bytes += len(chunk.data) + len(chunk.http_head) + _HEADER_BYTES
        if batch_bytes >= _BATCH_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def _get_header(name: str) -> Column:
    return col("headers")[name.lower()]


def read_archives(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files at the URIs in the ``path`` column into a chunk table.

    The columns are ``record_id``, ``path``, ``record_number`` (within the file), ``headers`` (keyed by lower-cased
    name, keeping the last value of a repeated header), the raw ``http_head`` (first chunk only), ``chunk_number``
    (from 0), ``data`` (at most ``chunk_bytes``), ``bytes_so_far``, ``digest_so_far`` (base32 SHA-1) and ``is_last``.
    A corrupt archive fails the job with an error giving its path.
    """

    def read_partition(batches: Batches) -> Batches:
        for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            for chunk_batch in _batch_chunks(_read_archive_chunks(path, chunk_bytes)):
                yield pa.record_batch(
                    [[path] * len(chunk_batch), *map(list, zip(*chunk_batch))],
                    schema=_CHUNK_SCHEMA,
                )

    paths = archives.select("path").dropna()
    chunks = paths.repartition(
        max(paths.count(), default_parallelism(paths))
    ).mapInArrow(read_partition, from_arrow_schema(_CHUNK_SCHEMA))
    return chunks.select(_get_header("WARC-Record-ID").alias("record_id"), "*")


def summarize_records(chunks: DataFrame) -> DataFrame:
    """Return one row per record of a chunk table, resolving each revisit to the record that stores its payload.

    ``payload_bytes`` and ``payload_digest`` describe the bytes actually read, ``refers_to`` is the ``page_id`` of a
    revisit's original response, and ``intact`` is true if the digest matches the declared one. All four are null for
    a revisit whose response is missing from ``chunks``.
    """
    last_chunks = chunks.where("is_last").select(
        "record_id",
        _get_header(_PAGE_ID_HEADER).try_cast("long").alias("page_id"),
        _get_header("WARC-Type").alias("record_type"),
        _get_header("WARC-Target-URI").alias("url"),
        _get_header("WARC-Refers-To").alias("holder_id"),
        _get_header("WARC-Payload-Digest").alias("declared"),
        col("bytes_so_far").alias("payload_bytes"),
        col("digest_so_far").alias("payload_digest"),
    )
    records = materialize(last_chunks, "records")
    is_revisit = col("record_type").eqNullSafe("revisit")
    payload_cols = ["payload_bytes", "payload_digest"]
    originals = (
        records.where(~is_revisit)
        .groupBy(col("record_id").alias("holder_id"))
        .agg(
            F.min(struct(col("page_id").alias("refers_to"), *payload_cols)).alias(
                "holder"
            )
        )
        .select("holder_id", "holder.*")
    )
    revisits = join_summary(
        records.where(is_revisit).drop(*payload_cols), originals, ["holder_id"]
    )
    digest_matches = upper("declared") == concat(lit("SHA1:"), "payload_digest")
    return revisits.unionByName(
        records.where(~is_revisit), allowMissingColumns=True
    ).select(
        "page_id",
        *payload_cols,
        "record_type",
        "refers_to",
        digest_matches.alias("intact"),
        "record_id",
        "url",
    )
