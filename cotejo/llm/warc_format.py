"""Read and write WARC 1.1 records on byte streams. Payloads are streamed in chunks, never fully loaded into memory."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterable, Iterator, Mapping
from itertools import chain
from typing import BinaryIO, NamedTuple

_LINE_END = b"\r\n"
_MAX_HEADER_BYTES = 16 << 20
_GZIP_WBITS = 16 + zlib.MAX_WBITS


class Chunk(NamedTuple):
    """A slice of a record's payload, with the running size and digest of the payload through the end of the chunk.

    ``http_head`` holds the bytes that precede the payload in the record's block. It is set only on the first chunk.
    """

    record_number: int
    headers: dict[str, str]
    http_head: bytes
    number: int
    data: bytes
    bytes_so_far: int
    digest_so_far: str
    is_last: bool


def base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def write_record(
    output: BinaryIO,
    headers: Mapping[str, object],
    block: Iterable[bytes | memoryview],
    block_bytes: int,
) -> None:
    """Append a record as a separate gzip member. Headers whose value is None are omitted."""
    fields = {**headers, "Content-Length": block_bytes}
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
        "",
        "",
    ]
    compressor = zlib.compressobj(zlib.Z_BEST_SPEED, wbits=_GZIP_WBITS)
    output.write(compressor.compress("\r\n".join(lines).encode()))
    for part in block:
        output.write(compressor.compress(part))
    output.write(compressor.compress(2 * _LINE_END) + compressor.flush())


def _read_header_lines(stream: BinaryIO, limit: int) -> list[bytes]:
    """Read lines up to and including the first blank line, or until ``limit`` bytes have been read."""
    lines = []
    while limit:
        if not (line := stream.readline(limit)):
            raise ValueError("the archive ends inside a header")
        lines.append(line)
        limit -= len(line)
        if not line.strip(_LINE_END):
            break
    return lines


def _parse_headers(lines: Iterable[bytes]) -> dict[str, str]:
    """Parse headers into a dict keyed by lower-cased name. An indented line continues the previous header."""
    fields, name = {}, None
    for line in (line.decode(errors="replace") for line in lines):
        if line[0] in " \t" and name:
            fields[name] += f" {line.strip()}"
        elif line.strip():
            name, _, value = line.partition(":")
            name = name.strip().lower()
            fields[name] = value.strip()
    return fields


def _read_payload_chunks(
    stream: BinaryIO,
    record_number: int,
    headers: dict[str, str],
    http_head: bytes,
    chunk_bytes: int,
) -> Iterator[Chunk]:
    digest = hashlib.sha1(usedforsecurity=False)
    size = int(headers["content-length"]) - len(http_head)
    for chunk_number, start in enumerate(range(0, max(size, 1), chunk_bytes)):
        end = min(start + chunk_bytes, size)
        if len(data := stream.read(end - start)) < end - start:
            raise ValueError(
                f"the archive ends inside record {headers.get('warc-record-id')}"
            )
        digest.update(data)
        head = b"" if chunk_number else http_head
        yield Chunk(
            record_number,
            headers,
            head,
            chunk_number,
            data,
            end,
            base32(digest.digest()),
            end == size,
        )


def read_chunks(stream: BinaryIO, chunk_bytes: int) -> Iterator[Chunk]:
    """Yield the payload chunks of every record in an uncompressed stream. An empty payload yields one empty chunk.

    For an HTTP message the payload is the raw body; for any other record it is the entire block.
    """
    record_number = 0
    while line := stream.readline(_MAX_HEADER_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected the start of a record, found {line[:40]!r}")
        headers = _parse_headers(_read_header_lines(stream, _MAX_HEADER_BYTES))
        if not headers.get("content-length", "").isdecimal():
            raise ValueError(
                f"record {headers.get('warc-record-id')} has no valid Content-Length"
            )
        http_head = b""
        if headers.get("content-type", "").lower().startswith("application/http"):
            http_head = b"".join(
                _read_header_lines(
                    stream, min(int(headers["content-length"]), _MAX_HEADER_BYTES)
                )
            )
        yield from _read_payload_chunks(
            stream, record_number, headers, http_head, chunk_bytes
        )
        record_number += 1


def write_chunks(output: BinaryIO, chunks: Iterator[Chunk]) -> None:
    """Reassemble a record from its ordered chunks and append it, verifying each chunk against its running digest."""
    first_chunk = next(chunks)
    headers = dict(first_chunk.headers)
    record_id = headers.get("warc-record-id")
    block_bytes = int(headers.pop("content-length"))

    def iter_verified_block() -> Iterator[bytes]:
        yield first_chunk.http_head
        digest = hashlib.sha1(usedforsecurity=False)
        for chunk in chain([first_chunk], chunks):
            digest.update(chunk.data)
            if base32(digest.digest()) != chunk.digest_so_far:
                raise ValueError(
                    f"record {record_id} has lost, repeated or changed chunks up to number {chunk.number}"
                )
            yield chunk.data
        if len(first_chunk.http_head) + chunk.bytes_so_far != block_bytes:
            raise ValueError(
                f"record {record_id} doesn't have the length that it declares"
            )

    write_record(output, headers, iter_verified_block(), block_bytes)
