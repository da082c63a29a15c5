"""Helpers for building small tables and comparing results."""

import math
from contextlib import contextmanager, redirect_stdout, suppress
from importlib import import_module
from io import StringIO
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfwork.schema import SCHEMAS
from shelfwork.sources.store import Store

CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    previous_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def make_arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table, padding short rows with nulls. ``schema`` is a DDL string or a table name."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def write_tables(folder: Path, **tables) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order, nulls first."""
    table = _to_arrow(result)
    values = [table.column(name).to_pylist() for name in columns or table.column_names]
    return sorted(zip(*values), key=_sort_key)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows in place of {len(expected)}"


def connect_duckdb(folder: Path | str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in ``folder``."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def run_sql(folder: Path | str, sql: str) -> pa.Table:
    with connect_duckdb(folder) as connection:
        return pa.table(connection.sql(sql))


def assert_matches_sql(
    result: DataFrame | pa.Table, folder: Path | str, sql: str
) -> None:
    actual = _to_arrow(result)
    expected = run_sql(folder, sql)
    assert actual.column_names == expected.column_names
    assert _non_nested_types(actual) == _non_nested_types(
        expected
    ), f"{actual.schema} is not {expected.schema}"
    assert_same_rows(collect_sorted_rows(actual), collect_sorted_rows(expected))


def collect_sql_test_cases(*packages: str) -> list:
    """Return pytest params pairing each function in a package's ``queries`` with its matching ``sql`` constant."""
    modules = [
        (import_module(f"{package}.queries"), import_module(f"{package}.sql"))
        for package in packages
    ]
    return [
        pytest.param(function, getattr(sql, name.upper()), id=name)
        for queries, sql in modules
        for name, function in vars(queries).items()
        if not name.startswith("_")
        and callable(function)
        and hasattr(sql, name.upper())
    ]


@contextmanager
def stop_at_commit(number: int = 1, *, after_publishing: bool = False):
    """Inject a failure just before or after the block's ``number``-th commit and assert that the block raises."""
    original_commit = Store.commit
    call_counter = count(1)

    def failing_commit(store: Store) -> Store:
        if next(call_counter) != number:
            return original_commit(store)
        if after_publishing:
            original_commit(store)
        raise RuntimeError("stopped by the test")

    with patch.object(Store, "commit", failing_commit), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


def partition_sizes(rows: DataFrame) -> list[int]:
    return [
        size
        for _, size in collect_sorted_rows(rows.groupBy(spark_partition_id()).count())
    ]


def get_shuffle_write_rows(spark: SparkSession, n_stages: int = 200) -> dict[int, int]:
    """Return the shuffle write record counts of the last ``n_stages`` stages, keyed by stage ID."""
    sc = spark.sparkContext._jsc.sc()
    sc.listenerBus().waitUntilEmpty()
    rows_by_stage = {}
    for stage_id in range(sc.dagScheduler().nextStageId())[-n_stages:]:
        with suppress(Py4JJavaError):
            rows_by_stage[stage_id] = (
                sc.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
            )
    return rows_by_stage


def track_shuffle_write_bytes(spark: SparkSession):
    """Return a context manager yielding a list that is filled on exit with each stage's shuffle write bytes."""
    return _track_stage_metric(spark, "shuffleWriteBytes")


def track_input_rows(spark: SparkSession):
    """Return a context manager yielding a list that is filled on exit with each stage's file input row count."""
    return _track_stage_metric(spark, "inputRecords")


def get_physical_plan(rows: DataFrame) -> str:
    with redirect_stdout(StringIO()) as buffer:
        rows.explain("formatted")
    return buffer.getvalue()


@contextmanager
def _track_stage_metric(spark: SparkSession, counter: str):
    sc = spark.sparkContext._jsc.sc()
    first_stage_id = sc.dagScheduler().nextStageId()
    values = []
    yield values
    sc.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, sc.dagScheduler().nextStageId()):
        with suppress(Py4JJavaError):
            values.append(
                getattr(sc.statusStore().lastStageAttempt(stage_id), counter)()
            )


def _to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result if isinstance(result, pa.Table) else result.toArrow()


def _non_nested_types(table: pa.Table) -> list:
    return [field.type for field in table.schema if not pa.types.is_nested(field.type)]


def _sort_key(value):
    if isinstance(value, dict):
        return _sort_key(tuple(value.values()))
    if isinstance(value, (tuple, list)):
        return (1, [_sort_key(item) for item in value])
    return (
        (0,)
        if value is None
        else (1, round(value, 7) if isinstance(value, float) else value)
    )


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
