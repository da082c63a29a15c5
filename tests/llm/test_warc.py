import gzip
import tracemalloc
import zlib
from base64 import b32encode
from hashlib import sha1
from random import Random

import pyarrow as pa
import pytest

from shelfwork.llm.queries import archived_pages, read_table
from shelfwork.llm.task_files import finished_file
from shelfwork.llm.warc_format import (
    FormatError,
    extract_http_payload,
    build_http_response,
    serialize_record,
)
from shelfwork.llm.warc_reader import _scan_archives, list_captures, read_archives
from shelfwork.llm.warc_writer import write_archives
from tests.llm.corpus import generate_prose, with_conflicting_columns
from tests.support import assert_same_rows, make_df, collect_sorted_rows

COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
    "fault",
)
CHUNKED_RESPONSE_HEADERS = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"


def expected_captures(pages):
    payloads = {(page_id, (html or "").encode()) for page_id, *_, html in pages}
    for page_id, payload in payloads:
        response_id = max(
            other_id
            for other_id, other_payload in payloads
            if other_payload == payload and other_id is not None
        )
        type_and_ref = (
            ("response", None) if page_id == response_id else ("revisit", response_id)
        )
        yield page_id, len(payload), b32encode(
            sha1(payload).digest()
        ).decode(), *type_and_ref, None


def segment(origin_id, segment_number, block, total_length=None):
    id_header = "WARC-Record-ID" if segment_number == 1 else "WARC-Segment-Origin-ID"
    return serialize_record(
        {
            id_header: origin_id,
            "Name": origin_id,
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": total_length,
        },
        block,
    )


def test_drops_chunk_extensions_and_trailers():
    assert (
        extract_http_payload(
            CHUNKED_RESPONSE_HEADERS
            + b"A;note=1\r\n0\r\n\r\n56789\r\n1\r\n!\r\n0\r\nExpires: never\r\n\r\n"
        )
        == b"0\r\n\r\n56789!"
    )
    assert (
        extract_http_payload(b"HTTP/1.0 200 OK\r\n\r\nTransfer-Encoding: chunked")
        == b"Transfer-Encoding: chunked"
    )


@pytest.mark.parametrize(
    "body", [b"", b"5\r\nabc\r\n0\r\n\r\n", b"3\r\nabc\r\n", b"x\r\n"]
)
def test_rejects_malformed_chunks(body):
    with pytest.raises(FormatError):
        extract_http_payload(CHUNKED_RESPONSE_HEADERS + body)


def test_archive_write_is_atomic_and_idempotent(tmp_path):
    uri = (tmp_path / "part.warc").as_uri()
    with pytest.raises(RuntimeError), finished_file(uri) as archive:
        archive.write(b"half")
        raise RuntimeError("stopped by the test")
    assert not list(tmp_path.glob("[!.]*"))
    for _ in range(2):
        with finished_file(uri) as archive:
            archive.write(b"whole")
    assert [path.read_bytes() for path in tmp_path.glob("[!.]*")] == [b"whole"]


def test_large_archive_round_trips_with_bounded_read_memory(spark, tmp_path):
    html = Random(0).randbytes(8_000).hex()
    pages_df = spark.range(3_000).selectExpr(
        "id AS page_id", "'http://a.test/' AS url", f"concat(id, '{html}') AS html"
    )
    output_dir = tmp_path / "one archive, é & 100%"
    ((filename, n_records, n_bytes),) = collect_sorted_rows(
        write_archives(pages_df, str(output_dir), archive_bytes=1 << 30)
    )
    assert (
        n_records == 3_000 and n_bytes == (output_dir / filename).stat().st_size > 25e6
    )
    actual = collect_sorted_rows(
        list_captures(read_archives(spark, str(output_dir), with_payloads=False)),
        "page_id",
        "payload_digest",
    )
    assert actual == [
        (page_id, b32encode(sha1(f"{page_id}{html}".encode()).digest()).decode())
        for page_id in range(3_000)
    ]

    tracemalloc.start()
    n_rows = sum(
        len(columns[0])
        for columns in _scan_archives(
            [pa.record_batch({"path": [f"file:{output_dir}/{filename}"]})]
        )
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert n_rows == 3_000 and peak_bytes < 5e6
    with pytest.raises(FileExistsError):
        write_archives(pages_df, str(output_dir))


def test_edge_case_pages_round_trip(cluster_like, tmp_path):
    warc_like_html = "0\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\0😀" * 20
    pages = [
        (1, None, None),
        (2, "", ""),
        (3, "http://a.test/é b\r\nPage-ID: 9", warc_like_html),
        (None, "http://a.test/", warc_like_html),
    ]
    pages += [(4, "http://a.test/", generate_prose(4, 40_000))] * 2 + [
        (10 + i, "http://a.test/", generate_prose(5)) for i in range(300)
    ]
    pages_df = with_conflicting_columns(
        make_df(cluster_like, "page_id long, url string, html string", pages)
    )
    write_archives(
        pages_df,
        str(tmp_path / "out"),
        segment_bytes=200,
        chunk_bytes=37,
        archive_bytes=200_000,
    )

    records_df = read_archives(cluster_like, str(tmp_path / "out"))
    assert {payload for (payload,) in collect_sorted_rows(records_df, "payload")} == {
        None,
        *((html or "").encode() for *_, html in pages),
    }
    assert_same_rows(
        collect_sorted_rows(list_captures(records_df), *COLUMNS),
        list(expected_captures(pages)),
    )
    archives = [path.read_bytes() for path in (tmp_path / "out").glob("*.warc.gz")]
    assert len(archives) > 1 and b"WARC-Type: continuation" in gzip.decompress(
        b"".join(archives)
    )
    assert (
        zlib.decompressobj(31)
        .decompress(max(archives, key=len))
        .count(b"WARC-Record-ID")
        == 1
    )


def test_reassembles_segments_across_archives_and_reports_corruption(spark, tmp_path):
    # These archives are synthetic and intentionally corrupted.
    plain_records = [
        segment("sound", 3, b"\xff", 4),
        segment("sound", 1, b"ab"),
        segment("gap", 1, b"a"),
        segment("open", 1, b"a"),
    ]
    plain_records += [
        segment("long", 1, b"a"),
        segment("twice", 1, b"a"),
        segment("twice", 2, b"b", 2),
        segment("sound", 2, b"c"),
    ]
    gzip_records = [
        segment("sound", 2, b"c"),
        segment("gap", 3, b"c", 2),
        segment("long", 2, b"b", 3),
        segment("twice", 2, b"x", 2),
    ]
    bad_digest_headers = {
        "Name": "forged",
        "Content-Type": "application/http",
        "WARC-Payload-Digest": "sha1:" + "A" * 32,
    }
    gzip_records += [
        serialize_record(bad_digest_headers, build_http_response(b"abc", 2)),
        serialize_record({"Name": "cut"}, b"0123456789")[:-9],
    ]
    (tmp_path / "1.warc").write_bytes(b"".join(plain_records))
    (tmp_path / "2.warc.gz").write_bytes(gzip.compress(b"".join(gzip_records)))
    assert collect_sorted_rows(
        read_archives(spark, str(tmp_path)).select("headers.name", "payload", "fault")
    ) == [
        (None, None, "truncated record"),
        ("forged", None, "wrong digest"),
        ("gap", None, "missing segment"),
        ("long", None, "wrong total length"),
        ("open", None, "missing segment"),
        ("sound", b"abc\xff", None),
        ("twice", None, "conflicting segments"),
    ]


def test_empty_input(spark, tmp_path):
    write_archives(
        make_df(spark, "page_id long, url string, html string", []),
        str(tmp_path / "out"),
    )
    assert (
        collect_sorted_rows(list_captures(read_archives(spark, str(tmp_path / "out"))))
        == []
    )


def test_sample_pages_round_trip(spark, data_dir):
    sample_dir = str(data_dir / "sf0.01")
    pages = collect_sorted_rows(read_table(spark, sample_dir, "pages"))
    assert_same_rows(
        collect_sorted_rows(archived_pages(spark, sample_dir), *COLUMNS),
        list(expected_captures(pages)),
    )
