"""Materialize intermediate tables in the cluster's shared checkpoint directory.

A materialized table truncates lineage, survives executor loss, and gives the planner accurate size
statistics, so it is broadcast in joins only when it really is small.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import NamedTuple
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from shelfwork.sources import filesystem

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class _Scope(NamedTuple):
    spark: SparkSession
    folder: str


_scope: ContextVar[_Scope | None] = ContextVar("scope", default=None)
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this run's scratch directory, which is deleted when the application ends."""
    context = spark.sparkContext
    shared_folder = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    return f"{_run_folder(context, shared_folder)}/{prefix}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame, replacing: DataFrame | None = None, compression: str | None = None
) -> DataFrame:
    """Write ``rows`` to Parquet once and return a DataFrame that reads the result.

    ``replacing`` is an earlier result to delete, such as a loop's previous iteration. It must not be read again.
    ``compression`` overrides the session's Parquet codec.
    """
    if rows in _materialized_paths:
        return rows
    scope = _scope.get()
    spark = scope.spark if scope else rows.sparkSession
    path = (
        f"{scope.folder}/{uuid.uuid4().hex}" if scope else scratch_path(spark, "table")
    )
    rows.write.parquet(path, compression=compression)
    materialized = spark.read.schema(rows.schema).parquet(path)
    _materialized_paths[materialized] = path
    if replacing is not None and replacing in _materialized_paths:
        filesystem.remove_folder(spark.sparkContext, _materialized_paths.pop(replacing))
    return materialized


def materialize_and_measure(
    rows: DataFrame, agg_expr: str, replacing: DataFrame | None = None
) -> tuple[DataFrame, float]:
    """Materialize ``rows`` and also return the value of a SQL aggregate (0 if null) observed during the write."""
    observation = Observation()
    materialized = materialize(
        rows.observe(observation, expr(f"{agg_expr} AS value")), replacing
    )
    return materialized, observation.get["value"] or 0


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Bind tables materialized in this context to ``spark`` and delete them on exit, as streaming jobs require."""
    scope = _Scope(spark, scratch_path(spark, "scope"))
    token = _scope.set(scope)
    try:
        yield
    finally:
        _scope.reset(token)
        filesystem.remove_folder(spark.sparkContext, scope.folder)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files after each action instead of at GC, for writes and DataFrames created in this context."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


@cache
def _run_folder(context: SparkContext, shared_folder: str | None) -> str:
    if shared_folder is None:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        shared_folder = tempfile.gettempdir()
    return filesystem.make_temporary_folder(
        context, f"{shared_folder}/shelfwork-{uuid.uuid4().hex}"
    )
