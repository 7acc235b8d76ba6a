"""Tests for writing WARC archives and reading them back in chunks."""

import base64
import gzip
import hashlib
import io
from pathlib import Path

import pyarrow as pa
import pytest

from cotejo.llm.warc import (
    read_archives,
    summarize_records,
    write_archives,
    write_chunk_table,
)
from cotejo.llm.warc_format import read_chunks, write_chunks
from tests.llm.samples import table
from tests.support import collect_sorted_tuples

PAYLOAD_WITH_WARC_HEADER = "ñ\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\0"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def pages(spark, rows):
    return table(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())


def test_duplicate_payloads_become_revisits_of_lowest_page_id(spark, tmp_path):
    rows = [
        (
            5,
            "http://a.example/ñ\r\nWARC-Type: x",
            PAYLOAD_WITH_WARC_HEADER,
            "revisit",
            3,
        ),
        (3, None, PAYLOAD_WITH_WARC_HEADER, "response", None),
        (3, None, PAYLOAD_WITH_WARC_HEADER, "response", None),
        (None, "u", PAYLOAD_WITH_WARC_HEADER, "revisit", 3),
        (7, "u", None, "response", None),
        (8, "", "", "revisit", 7),
        (None, "u", "alone", "response", None),
    ]
    archives_df = write_archives(
        pages(spark, rows), str(tmp_path / "with space"), archive_bytes=400
    )
    records_df = summarize_records(read_archives(archives_df)).drop("record_id", "url")
    payloads = [(html or "").encode() for _, _, html, _, _ in rows]
    expected = [
        (row[0], len(payload), digest(payload), *row[3:], True)
        for row, payload in zip(rows, payloads)
    ]
    assert sorted(collect_sorted_tuples(records_df), key=str) == sorted(
        expected, key=str
    )
    raw_warc = b"".join(
        gzip.decompress(Path(row.path.removeprefix("file:")).read_bytes())
        for row in archives_df.collect()
    )
    assert raw_warc.count(PAYLOAD_WITH_WARC_HEADER.encode()) == 2


def test_payloads_below_size_threshold_are_not_deduplicated(spark, tmp_path):
    archives_df = write_archives(
        pages(spark, [(n, "u", "x" * (2 + n // 2)) for n in range(4)]), str(tmp_path), 3
    )
    records_df = summarize_records(read_archives(archives_df))
    assert collect_sorted_tuples(records_df.select("page_id", "refers_to")) == [
        (0, None),
        (1, None),
        (2, None),
        (3, 2),
    ]


def test_reads_large_payload_in_chunks_with_running_digests(spark, tmp_path):
    html = "é<p>" * 700_000
    chunks = read_archives(
        write_archives(pages(spark, [(1, "u", html)]), str(tmp_path)),
        chunk_bytes=500_000,
    ).collect()
    payload = html.encode()
    assert b"".join(chunk.data for chunk in chunks) == payload
    assert len({chunk.record_id for chunk in chunks}) == 1
    assert [
        (chunk.chunk_number, chunk.digest_so_far, chunk.is_last) for chunk in chunks
    ] == [(n, digest(payload[: 500_000 * (n + 1)]), n == 6) for n in range(7)]


def test_rewrites_filtered_records_from_shuffled_chunks(spark, tmp_path):
    rows = [
        (1, "u", "é<p>" * 5000),
        (1, "u", "é<p>" * 5000),
        (2, "u", None),
        (3, "u", ""),
        (4, "unwanted", "x"),
    ]
    chunks_df = read_archives(
        write_archives(pages(spark, rows), str(tmp_path / "all")), chunk_bytes=999
    )
    filtered_df = chunks_df.filter("headers['warc-target-uri'] = 'u'")
    archives_df = write_chunk_table(
        filtered_df.repartition(3, "digest_so_far"),
        str(tmp_path / "chosen"),
        archive_bytes=600,
    )

    def collect_content(df):
        rows = df.drop("path", "record_number").collect()
        return sorted(
            (record_id, sorted(headers.items()), *rest)
            for record_id, headers, *rest in rows
        )

    assert sum(archive.n_records for archive in archives_df.collect()) == 4
    assert collect_content(
        read_archives(archives_df, chunk_bytes=999)
    ) == collect_content(filtered_df)
    assert write_chunk_table(chunks_df.limit(0), str(tmp_path / "none")).collect() == []


@pytest.mark.parametrize("numbers", [[1, 2], [0, 2], [0, 1], [0, 1, 1, 2]])
def test_rejects_record_with_missing_or_duplicate_chunks(numbers):
    chunks = list(
        read_chunks(
            io.BytesIO(
                b"WARC/1.1\r\nWARC-Record-ID: <a>\r\nContent-Length: 5\r\n\r\nabcde"
            ),
            2,
        )
    )
    with pytest.raises(ValueError, match="record <a>"):
        write_chunks(io.BytesIO(), (chunks[number] for number in numbers))


def test_reads_uncompressed_third_party_archives(spark, tmp_path):
    path = tmp_path / "other.warc"
    path.write_bytes(
        b"WARC/1.0\r\nwarc-type: resource\r\nX-Note: a\r\n b\r\nContent-Length: 4\r\n\r\na\n\nb\r\n\r\n"
    )
    (chunk,) = read_archives(
        table(spark, [(str(path),), (None,)], path=pa.string())
    ).collect()
    assert (chunk.headers["x-note"], chunk.data) == ("a b", b"a\n\nb")


# These archives are intentionally malformed.
@pytest.mark.parametrize(
    "archive",
    [
        b"junk\r\n",
        b"WARC/1.1\r\nA: b",
        b"WARC/1.1\r\n\r\n",
        b"WARC/1.1\r\nContent-Length: 9\r\n\r\ncut",
    ],
)
def test_raises_on_malformed_archive(archive):
    with pytest.raises(ValueError):
        list(read_chunks(io.BytesIO(archive), 4))
