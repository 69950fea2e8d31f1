"""Readers for the pulse tables, one Parquet dataset per table under a base folder."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from pulseboard.sources.schemas import SCHEMAS
from pulseboard.sources.storage import path_exists

#: A folder of tables, or a list of one followed by the run folders of jobs that changed them, oldest first.
Folders = str | Sequence[str]


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir`` (``{base_dir}/{name}.parquet``)."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: Folders, name: str) -> DataFrame:
    """Read one table with its explicit schema; filters and projections push down to the scan.

    After run folders, the table is as those jobs left it: a run's ``{name}``
    replaces it, and its ``{name}_appended`` rows are added.
    """
    base, *runs = [base_dir] if isinstance(base_dir, str) else base_dir
    reader = spark.read.schema(SCHEMAS[name])
    table = reader.parquet(table_path(base, name))
    for run in runs:
        if path_exists(spark, f"{run}/{name}"):
            table = reader.parquet(f"{run}/{name}")
        if path_exists(spark, f"{run}/{name}_appended"):
            added = reader.parquet(f"{run}/{name}_appended").drop("batch_id")  # a stream writes a folder for each batch
            table = table.unionByName(added, allowMissingColumns=True)
    return table


@dataclass
class Tables:
    """Lazy access to the tables under ``base_dir``; each table is read once per instance."""

    spark: SparkSession
    base_dir: Folders
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base_dir, name)
        return self._cache[name]
