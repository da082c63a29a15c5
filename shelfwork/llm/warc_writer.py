"""Write web pages to WARC archives, segmenting large responses and deduplicating payloads with revisit records."""

import gzip
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain, groupby
from operator import itemgetter
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, length, sha2, struct, unhex

from shelfwork.llm.task_files import finished_file
from shelfwork.llm.tasks import (
    Columns,
    map_partitions,
    text_bytes,
    slice_batches_by_bytes,
)
from shelfwork.llm.warc_format import digest, build_http_response, serialize_record
from shelfwork.operators.joins import spread_join
from shelfwork.operators.scratch import (
    freeing_shuffles,
    materialize,
    materialize_and_measure,
)
from shelfwork.sources import filesystem

SEGMENT_BYTES, CHUNK_BYTES = 16 << 10, 4 << 10

# Target uncompressed archive size, and the estimated header overhead per page that counts toward it.
ARCHIVE_BYTES, HEADER_BYTES = 16 << 20, 512

# The profile that the WARC standard defines for a revisit of an unchanged payload.
SAME_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    segment_bytes: int = SEGMENT_BYTES,
    chunk_bytes: int = CHUNK_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write ``pages`` (page_id, url, html) to a new ``output_dir`` as ``.warc.gz`` files, gzipped per record.

    Among pages with identical payloads, the one with the largest id is written as the response and the rest as
    revisits. Responses larger than ``segment_bytes`` are split into continuation records. The page id is stored in a
    ``Page-ID`` header.

    Each task names and streams its own archive, and an empty ``_SUCCESS`` file marks the output as complete. Returns
    a manifest with each ``archive`` name and its ``n_records`` and ``n_bytes``.

    Null html becomes an empty payload, a null url becomes "about:blank", and invalid URI characters are escaped.
    Null ids sort first. Rows are deduplicated by id and html, keeping the smallest url. Pages are never truncated,
    empty input produces no archives, and other columns are ignored regardless of name.
    """
    sc = pages.sparkSession.sparkContext
    output_uri = filesystem.make_folder(sc, output_dir)
    warc_date = (
        (captured_at or datetime.now(timezone.utc))
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    key = struct(
        "page_id", unhex(sha2(text_bytes("html"), 256)).alias("content")
    ).alias("key")
    captures_df = pages.select(key, text_bytes("url"), text_bytes("html").alias("text"))
    sizes_df = captures_df.select("key", (length("text") + HEADER_BYTES).alias("size"))
    sizes_df, total_bytes = materialize_and_measure(sizes_df, "sum(size)")
    partitioned_df = (
        captures_df.repartition(total_bytes // archive_bytes + 1, "key")
        .join(
            _find_revisits(sizes_df).repartition(
                total_bytes // archive_bytes + 1, "key"
            ),
            "key",
            "left",
        )
        .sortWithinPartitions("key", "url")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = (
            page
            for batch in slice_batches_by_bytes(batches)
            for page in batch.to_pylist()
        )
        unique_pages = (next(group) for _, group in groupby(rows, itemgetter("key")))
        records = (
            record
            for page in unique_pages
            for record in _serialize_page(page, warc_date, segment_bytes, chunk_bytes)
        )
        if first_record := next(records, None):
            filename = f"part-{TaskContext.get().partitionId():07d}.warc.gz"
            n_records = 0
            n_bytes = 0
            with finished_file(f"{output_uri}/{filename}") as archive:
                for n_records, record in enumerate(chain([first_record], records), 1):
                    n_bytes += archive.write(
                        gzip.compress(record, compresslevel=1, mtime=0)
                    )
            yield [filename], [n_records], [n_bytes]

    with freeing_shuffles(pages.sparkSession):
        manifest_df = materialize(
            map_partitions(
                partitioned_df,
                write_partition,
                "archive string, n_records long, n_bytes long",
            )
        )
    filesystem.create_file(sc, f"{output_dir}/_SUCCESS", b"")
    return manifest_df


def _find_revisits(keys_df: DataFrame) -> DataFrame:
    """Return the ``key`` of each page whose payload is stored under a larger id, with that id as ``response_id``."""
    pages_df = keys_df.select("key", "key.content")
    responses_df = pages_df.groupBy("content").agg(
        F.max("key.page_id").alias("response_id"), count("*").alias("n_pages")
    )
    duplicates_df = spread_join(
        pages_df, materialize(responses_df.filter("n_pages > 1")), "content", by="key"
    )
    return materialize(
        duplicates_df.filter("NOT key.page_id <=> response_id")
        .select("key", "response_id")
        .distinct()
    )


def _serialize_page(
    page: dict, warc_date: str, segment_bytes: int, chunk_bytes: int
) -> Iterator[bytes]:
    page_id = page["key"]["page_id"]
    content_hash = page["key"]["content"]
    origin_id = _record_id(page_id, content_hash)
    common_headers = {
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(page["url"], punctuation) or "about:blank",
    }
    origin_headers = {
        "WARC-Record-ID": origin_id,
        **common_headers,
        "WARC-Payload-Digest": digest(page["text"]),
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id,
    }
    if page["response_id"] is not None:
        revisit_headers = {
            "WARC-Profile": SAME_PAYLOAD_PROFILE,
            "WARC-Refers-To": _record_id(page["response_id"], content_hash),
        }
        yield serialize_record(
            {"WARC-Type": "revisit", **origin_headers, **revisit_headers},
            build_http_response(None, chunk_bytes),
        )
        return

    block = build_http_response(page["text"], chunk_bytes)
    segments = [
        block[start : start + segment_bytes]
        for start in range(0, len(block), segment_bytes)
    ]
    segment_headers = {"WARC-Segment-Number": 1} if len(segments) > 1 else {}
    yield serialize_record(
        {"WARC-Type": "response", **origin_headers, **segment_headers}, segments[0]
    )
    for segment_number, segment in enumerate(segments[1:], 2):
        headers = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": _record_id(page_id, content_hash, segment_number),
            **common_headers,
            "WARC-Segment-Origin-ID": origin_id,
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if segment_number == len(segments) else None
            ),
        }
        yield serialize_record(headers, segment)


def _record_id(
    page_id: int | None, content_hash: bytes, segment_number: int = 1
) -> str:
    """Return a deterministic record id, so task retries and tasks writing revisits derive the same value."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}/{content_hash.hex()}/{segment_number}').urn}>"
