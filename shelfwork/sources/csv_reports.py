"""UTF-8 CSV reports with a header, minimal quoting, quotes escaped by doubling, and whitespace preserved.

Each file is written by a single task, so use this for top-k and single-product reports, not full tables.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, posexplode, regexp_extract_all

from shelfwork.functions.numeric import plain_number
from shelfwork.sources import filesystem

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "lineSep": "\n",
    # The writer quotes a line that starts with the comment character, so use one that needs quoting anyway.
    "comment": '"',
}

# Matches one CSV record: everything up to the next unquoted newline.
_RECORD_PATTERN = r'(?:[^"\n]++|"[^"]*+")++'


def write_csv(
    report: DataFrame, order_by: Sequence[str], columns: Sequence[str], path: str
) -> None:
    """Write a report's ``columns`` sorted by ``order_by``, replacing any existing file only after a complete write."""
    sc = report.sparkSession.sparkContext
    formatted_doubles = {
        name: plain_number(name) for name, dtype in report.dtypes if dtype == "double"
    }
    output = (
        report.repartition(1)
        .sortWithinPartitions(*order_by)
        .withColumns(formatted_doubles)
        .select(*columns)
    )
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    try:
        output.write.options(
            maxRecordsPerFile=0, compression="none", **_CSV_OPTIONS
        ).csv(temp_path)
        (part_file,) = (
            name
            for name in filesystem.list_names(sc, temp_path)
            if name.endswith(".csv")
        )
        filesystem.move_file(sc, f"{temp_path}/{part_file}", path)
    finally:
        filesystem.remove_folder(sc, temp_path)


def read_csv_records(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read the raw text of each CSV record as ``(file_name, row_no, line)``. The header is row 0."""
    records = regexp_extract_all("value", lit(_RECORD_PATTERN), 0)
    files = spark.read.text(list(paths), wholetext=True)
    return files.select(
        "_metadata.file_name", posexplode(records).alias("row_no", "line")
    )
