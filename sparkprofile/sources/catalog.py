"""A dataset root and the tables in it.

A dataset is one folder holding every input table. A table is either a Parquet
table ``<root>/<name>.parquet`` or a JSON Lines table (``<root>/<name>_table.json``
for a concept table, ``<root>/<name>.json`` for a document collection). Unless a
format is asked for, each table is read in the one it is stored in. JSON is read
with the declared schema when one is known, so that requests can be validated
against the schema before any data is scanned.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sparkprofile.schemas import declared_schema
from sparkprofile.sources.fs import path_exists
from sparkprofile.sources.json_scan import infer_json_schema, read_json_lines

# What follows a table's name in each format, in the order of preference.
FILE_ENDINGS = {"parquet": ".parquet", "json": "_table.json", "documents": ".json"}


class UnknownTableError(ValueError):
    """A request names a table that does not exist in the dataset."""


class UnknownPropertyError(ValueError):
    """A request names a property the table does not have."""


@dataclass
class Dataset:
    """Resolves table names under one root to DataFrames, reading each once."""

    spark: SparkSession
    root: str
    fmt: str | None = None
    schemas: dict[str, T.StructType] = field(default_factory=dict)
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: dict[str, DataFrame]) -> "Dataset":
        """A dataset over DataFrames already at hand (for example snapshots of tables)."""
        ds = cls(spark, root="<frames>")
        ds._cache.update(frames)
        return ds

    def path(self, name: str) -> str:
        """Where the table is, or would be as Parquet if it does not exist."""
        paths = {fmt: f"{self.root.rstrip('/')}/{name}{end}" for fmt, end in FILE_ENDINGS.items()}
        if self.fmt is not None:
            return paths[self.fmt]
        return next((p for p in paths.values() if path_exists(self.spark, p)), paths["parquet"])

    def schema_of(self, name: str) -> T.StructType | None:
        return self.schemas.get(name) or declared_schema(name)

    def exists(self, name: str) -> bool:
        return name in self._cache or path_exists(self.spark, self.path(name))

    def table(self, name: str) -> DataFrame:
        """The table as a DataFrame (lazy; the same plan object for repeated calls)."""
        if name in self._cache:
            return self._cache[name]
        if not self.exists(name):
            raise UnknownTableError(f"table {name!r} not found under {self.root}")
        path = self.path(name)
        if path.endswith(FILE_ENDINGS["parquet"]):
            # As stored: undeclared columns stay, and missing ones are seen before any computing.
            df = self.spark.read.parquet(path)
        else:
            schema = self.schema_of(name)
            # Part-file folders or single files; a malformed line still counts
            # as a (null) row.
            df = read_json_lines(self.spark, path, schema, corrupt_column=None)
        self._cache[name] = df
        return df

    def files(self, name: str, files: list[str]) -> DataFrame:
        """Only these files of a table that is a folder, with the table's columns."""
        path, schema = self.path(name), self.table(name).schema
        reader, paths = self.spark.read.schema(schema), [f"{path}/{f}" for f in files]
        return reader.parquet(*paths) if path.endswith(FILE_ENDINGS["parquet"]) else reader.json(paths)

    def stored_schema(self, name: str) -> T.StructType:
        """The table's schema as its files hold it; for JSON it is inferred from every line, declared types aside."""
        if name in self._cache or not self.exists(name) or self.path(name).endswith(FILE_ENDINGS["parquet"]):
            return self.table(name).schema
        return infer_json_schema(self.spark, self.path(name))

    def columns_of(self, name: str) -> list[str]:
        return self.table(name).columns

    def check(self, name: str, *properties: str) -> None:
        """Fail before any computing if the table or one of its properties is unknown."""
        if not self.exists(name):
            raise UnknownTableError(f"table {name!r} not found under {self.root}")
        columns = set(self.columns_of(name))
        for prop in properties:
            if prop not in columns:
                raise UnknownPropertyError(f"table {name!r} has no property {prop!r}")


def read_table(spark: SparkSession, root: str, name: str, fmt: str | None = None) -> DataFrame:
    """One table of a dataset; JSON is read with its declared schema when known."""
    return Dataset(spark, root, fmt).table(name)
