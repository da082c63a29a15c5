"""A versioned store of Parquet tables with atomic multi-table commits.

A job stages its tables in new subfolders that are invisible to readers, then commits them by writing a
small numbered manifest to ``_commits`` that lists every table's folders. If a job stops before committing,
the previous version stays current. Nothing is overwritten or deleted.

A table missing from the manifest is read from ``<name>.parquet``, so a plain folder of tables is also a valid store.
For a table stored as a change log, the manifest's ``folds`` entry holds the SQL that computes its current rows.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce
from operator import or_
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import encode

from shelfwork.operators.concurrent import map_concurrently
from shelfwork.operators.scratch import scratch_path
from shelfwork.schema import SCHEMAS
from shelfwork.sources import filesystem

# ASINs are unclustered, so min/max statistics cannot prune. A Bloom filter lets single-product reports skip row groups.
_PARQUET_OPTIONS = {
    "parquet.bloom.filter.enabled#asin": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",
}


@dataclass(frozen=True)
class Store:
    """A snapshot of a folder's tables at one version. Use ``store["review"]`` to read a table.

    ``tables`` holds each written table's schema and part folders, ``base`` is the path to the unversioned tables,
    and ``notes`` holds small metadata values, such as counters, that are committed along with the tables.
    """

    spark: SparkSession
    folder: str
    version: int = 0
    base: str | None = None
    tables: Mapping[str, Mapping[str, Any]] = field(default_factory=dict)
    notes: Mapping[str, Any] = field(default_factory=dict)
    folds: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Store:
        """Open the latest committed version of ``folder``, which need not exist yet."""
        sc = spark.sparkContext
        commits = [
            name
            for name in filesystem.list_names(sc, f"{folder}/_commits")
            if name.endswith(".json")
        ]
        if not commits:
            return cls(spark, folder)
        return cls(
            spark,
            folder,
            **json.loads(filesystem.read_text(sc, f"{folder}/_commits/{commits[-1]}")),
        )

    def __contains__(self, name: str) -> bool:
        return name in {*self.tables, *self.folds} or filesystem.exists(
            self.spark.sparkContext, self.paths(name)[0]
        )

    def __getitem__(self, name: str) -> DataFrame:
        if name in self.folds:
            return self.spark.sql(self.folds[name], rows=self[change_log_name(name)])
        schema = (
            self.tables[name].get("schema")
            if name in self.tables
            else SCHEMAS.get(name)
        )
        if schema is None:
            raise FileNotFoundError(f"table {name} in {self.folder}")
        return self.spark.read.schema(schema).parquet(*self.paths(name))

    def get(self, name: str, schema: str | None = None) -> DataFrame:
        """Read a table. If it is missing, return an empty DataFrame with ``schema`` or the table's standard schema."""
        if name in self:
            return self[name]
        return (
            self.spark.range(0)
            .selectExpr(f"cast(NULL AS struct<{schema or SCHEMAS[name]}>) AS row")
            .select("row.*")
        )

    def last_written(self, name: str, n_parts: int = 1) -> DataFrame:
        """Read the rows added to a table by its latest ``n_parts`` writes."""
        return self.spark.read.schema(self.tables[name]["schema"]).parquet(
            *self.paths(name)[-n_parts:]
        )

    def paths(self, name: str) -> list[str]:
        """Return the Parquet folders that make up a table, for use by external readers."""
        return [
            part if ":" in part else f"{self.folder}/{part}"
            for part in self._parts(name)
        ]

    def superseded_paths(self) -> list[str]:
        """List earlier versions' part folders that this version does not reference, for a retention job to delete."""
        return [
            f"{self.folder}/{name}/{part}"
            for name, table in self.tables.items()
            for part in filesystem.list_names(
                self.spark.sparkContext, f"{self.folder}/{name}"
            )
            if f"{name}/{part}" not in table["parts"]
            and part < f"{self.version + 1:08d}"
        ]

    def branch(self, folder: str) -> Store:
        """Return a shallow clone that shares this store's data files and writes its changes to the new ``folder``."""
        tables = {
            name: {**table, "parts": self._addresses(name)}
            for name, table in self.tables.items()
        }
        base = filesystem.qualify_path(
            self.spark.sparkContext, self.base or self.folder
        )
        return replace(self, folder=folder, version=0, base=base, tables=tables)

    def emptied(self) -> Store:
        """Return a copy with ``tables``, ``notes`` and ``folds`` cleared, as a starting point for the next version."""
        return replace(self, tables={}, notes={}, folds={})

    def stage(
        self,
        replaced: Mapping[str, DataFrame] | None = None,
        appended: Mapping[str, DataFrame] | None = None,
        partition_by: Sequence[str] = (),
    ) -> Store:
        """Write table replacements and appends concurrently, without committing them.

        The returned store reads the staged data, so it can be validated before ``commit``. A table
        written with ``partition_by`` keeps that partitioning.
        """
        appended = appended or {}
        dfs = {**(replaced or {}), **appended}
        part = self._new_part()

        def write_table(name: str) -> dict[str, Any]:
            layout = list(
                partition_by or self.tables.get(name, {}).get("partition_by", ())
            )
            dfs[name].write.options(**_PARQUET_OPTIONS).partitionBy(*layout).parquet(
                f"{self.folder}/{name}/{part}"
            )
            return {
                "partition_by": layout,
                "schema": ", ".join(
                    f"{column} {dtype}" for column, dtype in dfs[name].dtypes
                ),
                "parts": [
                    *(self._parts(name) if name in appended and name in self else []),
                    f"{name}/{part}",
                ],
            }

        table_metadata = list(map_concurrently(self.spark, write_table, dfs))
        return replace(self, tables={**self.tables, **dict(zip(dfs, table_metadata))})

    def stage_text(self, name: str, lines: DataFrame, encoding: str) -> Store:
        """Stage a column of lines as text files, one per partition. Use ``paths`` to locate them."""
        part = f"{name}/{self._new_part()}"
        encoded = encode(lines.columns[0], encoding).cast("string")
        lines.select(encoded).write.options(
            maxRecordsPerFile=0, compression="none"
        ).text(f"{self.folder}/{part}")
        return replace(self, tables={**self.tables, name: {"parts": [part]}})

    def stage_results(self, *jobs: Callable[[], Mapping[str, DataFrame]]) -> Store:
        """Run independent jobs concurrently, staging each job's output tables as soon as it returns."""

        def run_and_stage(job: Callable[[], Mapping[str, DataFrame]]) -> dict[str, Any]:
            dfs = job()
            return {
                name: table
                for name, table in self.stage(dfs).tables.items()
                if name in dfs
            }

        return replace(
            self,
            tables=reduce(
                or_,
                map_concurrently(self.spark, run_and_stage, jobs),
                dict(self.tables),
            ),
        )

    def merge_parts(
        self, name: str, n_parts: int, combine: Callable[[DataFrame], DataFrame]
    ) -> Store:
        """Compact a table's latest ``n_parts`` parts into one staged part, applying ``combine`` to their rows."""
        table = self.tables[name]
        without_latest = replace(
            self,
            tables={**self.tables, name: {**table, "parts": table["parts"][:-n_parts]}},
        )
        return without_latest.stage(
            appended={name: combine(self.last_written(name, n_parts))}
        )

    def noting(self, **notes: Any) -> Store:
        """Stage updates to the ``notes`` metadata."""
        return replace(self, notes={**self.notes, **notes})

    def folding(self, **folds: str) -> Store:
        """Stage merge-on-read tables, each defined by a SQL query in which ``{rows}`` refers to its change log."""
        return replace(self, folds={**self.folds, **folds})

    def commit(self) -> Store:
        """Commit all staged changes. Raises ``FileExistsError`` if a concurrent job committed first."""
        manifest = {
            name: getattr(self, name) for name in ("base", "tables", "notes", "folds")
        }
        manifest["version"] = self.version + 1
        path = f"{self.folder}/_commits/{manifest['version']:012d}.json"
        filesystem.create_file(
            self.spark.sparkContext, path, json.dumps(manifest, indent=1).encode()
        )
        return replace(self, **manifest)

    def _new_part(self) -> str:
        return f"{self.version + 1:08d}-{uuid.uuid4().hex}"

    def _parts(self, name: str) -> list[str]:
        """Return a table's part paths: relative if inside the store's folder, fully qualified otherwise."""
        if name in self.tables:
            return self.tables[name]["parts"]
        return [f"{self.base}/{name}.parquet" if self.base else f"{name}.parquet"]

    def _addresses(self, name: str) -> list[str]:
        return [
            filesystem.qualify_path(self.spark.sparkContext, path)
            for path in self.paths(name)
        ]


def change_log_name(name: str) -> str:
    """Return the name of the internal change log that backs a merge-on-read table."""
    return f"_{name}_changes"


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read the named tables, all from the same committed version of ``folder``."""
    store = Store.open(spark, folder)
    return [store[name] for name in names]


def create_temporary_branch(spark: SparkSession, folder: str) -> Store:
    """Create a shallow clone of the store in ``folder``. Changes to the clone are discarded on application exit."""
    return Store.open(spark, folder).branch(scratch_path(spark, "catalog"))
