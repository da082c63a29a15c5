"""Read WARC archives and reassemble segmented records, including those that span archives."""

from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from shelfwork.llm.task_files import open_file
from shelfwork.llm.tasks import SLICE_BYTES, Columns, map_partitions, map_texts
from shelfwork.llm.warc_format import (
    FormatError,
    digest,
    extract_http_payload,
    parse_records,
)
from shelfwork.operators.joins import spread_join
from shelfwork.operators.scratch import materialize

_RECORD_SCHEMA = (
    "archive string, headers map<string, string>, "
    "payload binary, payload_bytes long, payload_digest string, fault string"
)

# Estimated size of a row, excluding its content block.
_ROW_BYTES = 512


def read_archives(
    spark: SparkSession, path: str, with_payloads: bool = True
) -> DataFrame:
    """Return one row per logical record in the plain or gzipped archives at ``path``, streaming each archive once.

    Returns ``archive``, ``headers`` keyed by lowercase name, ``payload``, and the computed ``payload_bytes`` and
    ``payload_digest``. An HTTP message's payload is its body with chunked encoding removed; revisit records have no
    payload. If ``with_payloads`` is False, payloads are still validated and measured, but not stored or returned.
    Archives can be any size because a task holds only a few records in memory at a time. Only segments are shuffled.

    Corrupt records have a null payload and an error in ``fault``: missing or conflicting segments, a total length
    mismatch, invalid framing or a digest mismatch. A truncated archive yields its valid records plus one error row.
    Segments may appear in any order and in any archive, and are deduplicated. With no archives, the result is empty.
    """
    drop_columns = [] if with_payloads else ["payload"]
    files_df = spark.read.format("binaryFile").load(path).select("path")
    scanned_df = materialize(
        map_partitions(
            files_df, _scan_archives, f"{_RECORD_SCHEMA}, block binary"
        ).drop(*drop_columns)
    )

    def decode_batch(batch: pa.RecordBatch) -> Columns:
        rows = zip(*(column.to_pylist() for column in batch.columns))
        return list(
            zip(
                *(
                    _decode_record(archive, dict(headers), block, fault)
                    for archive, headers, block, fault in rows
                )
            )
        )

    reassembled_df = map_texts(
        _reassemble_segments(scanned_df.filter("block IS NOT NULL")),
        decode_batch,
        _RECORD_SCHEMA,
    )
    return (
        scanned_df.filter("block IS NULL")
        .drop("block")
        .union(reassembled_df.drop(*drop_columns))
    )


def list_captures(records: DataFrame) -> DataFrame:
    """Index the responses and revisits in ``records``, resolving each revisit to the payload it references.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest`` without its algorithm prefix, ``record_type``, the
    referenced response's page id as ``refers_to``, ``url`` and ``fault``. Also includes corrupt records of any type
    and revisits whose response is missing.
    """
    index_df = materialize(
        records.selectExpr(
            "try_cast(headers['page-id'] AS long) AS page_id",
            "struct(payload_bytes, substr(payload_digest, 6) AS payload_digest) AS own",
            "headers['warc-type'] AS record_type",
            "headers['warc-record-id'] AS record_id",
            "headers['warc-refers-to'] AS referred_id",
            "headers['warc-target-uri'] AS url",
            "fault",
        ).filter("record_type IN ('response', 'revisit') OR fault IS NOT NULL")
    )
    responses_df = index_df.filter("record_type = 'response' AND fault IS NULL")
    responses_df = responses_df.selectExpr(
        "record_id AS referred_id", "page_id AS refers_to", "own AS referred"
    ).distinct()
    revisits_df = spread_join(
        index_df.filter("record_type = 'revisit'"),
        responses_df,
        "referred_id",
        "left",
        by="record_id",
    )
    fault_expr = "coalesce(fault, if(referred IS NULL, 'missing response', NULL))"
    return (
        index_df.filter("NOT record_type <=> 'revisit'")
        .selectExpr(
            "page_id",
            "own.*",
            "record_type",
            "bigint(NULL) AS refers_to",
            "url",
            "fault",
        )
        .union(
            revisits_df.selectExpr(
                "page_id", "referred.*", "record_type", "refers_to", "url", fault_expr
            )
        )
    )


def _scan_archives(files: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield size-bounded batches, decoding unsegmented records and keeping the raw ``block`` of each segment."""
    for path in (path for batch in files for path in batch["path"].to_pylist()):
        rows, n_bytes = [], 0
        try:
            with open_file(quote(path, "/:@")) as archive:
                for headers, block in parse_records(archive):
                    if "warc-segment-number" in headers:
                        rows.append((*_row_without_payload(path, headers), block))
                    else:
                        rows.append((*_decode_record(path, headers, block), None))
                    n_bytes += _ROW_BYTES + len(block)
                    if n_bytes >= SLICE_BYTES:
                        yield list(zip(*rows))
                        rows, n_bytes = [], 0
        except FormatError as error:
            rows.append((*_row_without_payload(path, {}, str(error)), None))
        if rows:
            yield list(zip(*rows))


def _reassemble_segments(segments_df: DataFrame) -> DataFrame:
    """Group segments by origin record, deduplicate and concatenate them in order, and validate the result."""
    parsed_df = segments_df.selectExpr(
        "coalesce(headers['warc-segment-origin-id'], headers['warc-record-id']) AS origin",
        "try_cast(headers['warc-segment-number'] AS int) AS number",
        "try_cast(headers['warc-segment-total-length'] AS long) AS total_length",
        "block",
        "struct(archive, headers) AS source",
    )
    records_df = parsed_df.groupBy("origin").agg(
        expr("min_by(source, struct(number, source.archive)) AS first"),
        expr(
            "sort_array(collect_list(struct(number, total_length, block))) AS delivered"
        ),
    )
    fault_expr = """CASE
        WHEN size(array_distinct(parts.number)) < size(parts) THEN 'conflicting segments'
        WHEN NOT parts.number <=> sequence(1, size(parts)) OR total_length IS NULL THEN 'missing segment'
        WHEN length(text) != total_length THEN 'wrong total length'
    END"""
    return (
        records_df.selectExpr(
            "first",
            "filter(delivered, (part, i) -> NOT part <=> get(delivered, i - 1)) AS parts",
        )
        .withColumn("total_length", expr("element_at(parts, -1).total_length"))
        .withColumn(
            "text", expr("binary(array_join(cast(parts.block AS array<string>), ''))")
        )
        .selectExpr("first.*", "text", f"{fault_expr} AS fault")
    )


def _decode_record(
    archive: str, headers: dict[str, str], block: bytes, fault: str | None = None
) -> tuple:
    if fault or headers.get("warc-type") == "revisit":
        return _row_without_payload(archive, headers, fault)
    try:
        payload = (
            extract_http_payload(block)
            if headers.get("content-type", "").startswith("application/http")
            else block
        )
    except FormatError as error:
        return _row_without_payload(archive, headers, str(error))
    actual = digest(payload)
    expected = headers.get("warc-payload-digest", "")
    if (
        expected.startswith("sha1:")
        and len(expected) == len(actual)
        and expected.upper() != actual.upper()
    ):
        return _row_without_payload(archive, headers, "wrong digest")
    return archive, headers, payload, len(payload), actual, None


def _row_without_payload(
    archive: str, headers: dict[str, str], fault: str | None = None
) -> tuple:
    return archive, headers, None, None, None, fault
