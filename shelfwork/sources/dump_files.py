"""Read text dumps as ordered ``(file_name, block, line)`` rows for ``parse_dump``.

A block is a contiguous range of one file's lines within one partition: an input split of a text file, or a sorted
range of a table of lines. Lines may end in LF, CRLF or CR, and files may be compressed.
"""

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import btrim, decode, expr, lit, regexp_replace

from shelfwork.operators.numbering import assign_range_blocks
from shelfwork.operators.ranking import union_all
from shelfwork.sources import filesystem
from shelfwork.sources.feeds import file_stream_options
from shelfwork.sources.store import Store

DEFAULT_ENCODING = "ISO-8859-1"

# Table name under which an export commits its dump files to a store.
EXPORTED_DUMP = "dump"

# Block n of a gzip file has 2n - 1 times this many lines, so small files parallelize and large ones have few blocks.
FIRST_BLOCK_LINES = 1000

# Stripped from file names so that compressing a file changes neither its name nor the read order.
_COMPRESSION_SUFFIX = r"\.(gz|bz2)$"

# Auxiliary files created by writers: commit markers, checksums and in-progress uploads.
_MARKER = re.compile(r"_SUCCESS|_(started|committed)_\d+|\..*\.crc|.*\._COPYING_")


class LoadRefused(ValueError):
    """Raised when a dump cannot be loaded. The catalog is left unchanged."""


def list_dump_files(spark: SparkSession, path: str) -> dict[str, str]:
    """Map ``file_name`` to the fully qualified path of each file matched by a file path, folder or glob.

    Spark's readers skip names that start with an underscore or a dot. To prevent an incomplete load, such files
    raise ``LoadRefused`` unless they are marker files. An export's output folder resolves to
    its latest dump.
    """
    file_paths = filesystem.list_files(spark.sparkContext, path)
    if not file_paths and EXPORTED_DUMP in (store := Store.open(spark, path)).tables:
        return list_dump_files(spark, *store.paths(EXPORTED_DUMP))
    files: dict[str, str] = {}
    for file_path in file_paths:
        name = re.sub(_COMPRESSION_SUFFIX, "", file_path.rpartition("/")[2])
        if _MARKER.fullmatch(name):
            continue
        if name.startswith(("_", ".")):
            raise LoadRefused(
                f"{file_path} would be skipped as a hidden file; rename it or move it away"
            )
        if files.setdefault(name, file_path) != file_path:
            raise LoadRefused(
                f"dump files are told apart by name, but {files[name]} and {file_path} share one"
            )
    return files


def read_dump(
    spark: SparkSession, path: str, encoding: str = DEFAULT_ENCODING
) -> DataFrame:
    """Read the lines of a dump file, or of all files in a folder or glob."""
    return read_dump_files(spark, list_dump_files(spark, path).values(), encoding)


def read_dump_files(
    spark: SparkSession, addresses: Iterable[str], encoding: str = DEFAULT_ENCODING
) -> DataFrame:
    """Read the lines of the given files, treating ``addresses`` as literal paths rather than globs."""
    escaped_paths = _escape_globs(addresses)
    dfs = []
    if splittable := [path for path in escaped_paths if not path.endswith(".gz")]:
        dfs.append(_decode_text(spark.read.text(splittable), encoding))
    if gzipped := [path for path in escaped_paths if path.endswith(".gz")]:
        dfs.append(
            _repartition_compressed(_decode_text(spark.read.text(gzipped), encoding))
        )
    return union_all(*dfs) if dfs else _empty_lines_df(spark)


def read_paragraphs(
    spark: SparkSession, addresses: Iterable[str], encoding: str = DEFAULT_ENCODING
) -> DataFrame:
    """Read paragraphs separated by single blank lines into a ``text`` column. Requires LF line endings."""
    paragraphs = spark.read.text(_escape_globs(addresses), lineSep="\n\n")
    return paragraphs.select(
        btrim(decode(expr("binary(value)"), encoding), lit("\n")).alias("text")
    )


def watch_dump_files(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the paths of files arriving in ``folder`` as an ``address`` column, for ``read_dump_files``.

    Streaming the lines directly is unsafe. When one file in a batch has a bracket or brace in its name,
    Spark lists the others twice. Paths can be deduplicated, but duplicate lines look like real data.
    Hidden files are treated as in-progress writes and are picked up once renamed.
    """
    reader = spark.readStream.format("binaryFile").options(
        **file_stream_options(files_per_batch)
    )
    files = reader.schema(
        "path string, modificationTime timestamp, length bigint, content binary"
    ).load(folder)
    return files.selectExpr("path AS address")


def dump_from_table(lines: DataFrame) -> DataFrame:
    """Convert a ``(line_id, file_name, line)`` table to dump rows. Line ids must ascend within each file."""
    return assign_range_blocks(lines, "file_name", "line_id").select(
        "file_name", "block", "line"
    )


def _escape_globs(addresses: Iterable[str]) -> list[str]:
    return [re.sub(r"([\\*?\[\]{}])", r"\\\1", path) for path in addresses]


def _decode_text(text: DataFrame, encoding: str) -> DataFrame:
    file_name = expr("url_decode(replace(_metadata.file_name, '+', '%2B'))")
    return text.select(
        regexp_replace(file_name, _COMPRESSION_SUFFIX, "").alias("file_name"),
        expr("_metadata.file_block_start AS block"),
        # The text source has no encoding option, but it preserves the raw bytes of each line.
        decode(expr("binary(value)"), encoding).alias("line"),
    )


def _repartition_compressed(lines: DataFrame) -> DataFrame:
    """Repartition non-splittable compressed files into blocks so they can be parsed in parallel."""
    # The lower 33 bits of this id are the row index within the partition.
    indexed = lines.withColumn(
        "index", expr(f"monotonically_increasing_id() % {2**33}")
    )
    return (
        indexed.withColumn("block", expr(f"floor(sqrt(index / {FIRST_BLOCK_LINES}))"))
        .repartition(
            int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            "file_name",
            "block",
        )
        .sortWithinPartitions("file_name", "index")
        .drop("index")
    )


def _empty_lines_df(spark: SparkSession) -> DataFrame:
    return spark.range(0).selectExpr("'' AS file_name", "id AS block", "'' AS line")
