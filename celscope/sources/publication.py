"""Versioned job outputs with atomic commits.

A publication is a directory of Parquet tables. Every write goes to a new part directory, and a numbered
JSON manifest, written last, lists the parts that make up a release. A failed or interrupted run
leaves the previous release current. Nothing is overwritten or deleted, so concurrent readers are
unaffected. A publication supports only one writer at a time.
"""

import copy
import json
import uuid
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from celscope.errors import MissingInputError
from celscope.functions.names import quoted
from celscope.sources.filesystem import Folder

_PART_COLUMN = "_part"


class Publication:
    """The latest release at a location: its tables, plus metadata in ``notes`` about the run that produced it."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.folder = Folder(spark, location)
        self.version = self._latest_version()
        manifest = (
            json.loads(self.folder.read_text(_release_manifest_path(self.version)))
            if self.version
            else {}
        )
        self.notes: dict = manifest.get("notes", {})
        self._tables: dict = manifest.get("tables", {})
        self._releasing = False

    def has(self, table: str) -> bool:
        """Return whether the table exists."""
        return table in self._tables

    def parts(self, table: str) -> list[str]:
        """Return the table's part directories, oldest first."""
        return list(self._tables[table]["parts"]) if self.has(table) else []

    def read(self, table: str, parts: Sequence[str] | None = None) -> DataFrame:
        """Read a table, or only the given parts of it."""
        if not self.has(table):
            raise MissingInputError(
                f"no table {table!r} is published at {self.folder.location}"
            )
        schema = StructType.fromJson(self._tables[table]["schema"])
        paths = [self.folder.path(part) for part in parts or self.parts(table)]
        options = {"basePath": self.folder.path(table)} if paths else {}
        return self.spark.read.load(paths, "parquet", schema, **options).selectExpr(
            *map(quoted, schema.names)
        )

    @contextmanager
    def release(self) -> Iterator[None]:
        """Commit the block's writes and notes atomically. Until then, they are visible only to this instance."""
        previous_state = copy.deepcopy((self.version, self._tables, self.notes))
        self.version += 1
        self._releasing = True
        try:
            yield
            manifest_json = json.dumps({"notes": self.notes, "tables": self._tables})
            self.folder.create_text(
                _release_manifest_path(self.version),
                manifest_json,
                f"_releases/.{uuid.uuid4().hex}",
            )
        except BaseException:
            self.version, self._tables, self.notes = previous_state
            raise
        finally:
            self._releasing = False

    def declare(self, table: str, schema: str) -> None:
        """Register an empty table with the given DDL schema."""
        self._tables[table] = {
            "schema": StructType.fromDDL(schema).jsonValue(),
            "parts": [],
        }

    def replace(
        self,
        table: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        keep: Sequence[str] = (),
    ) -> DataFrame:
        """Replace the table's parts, except those in ``keep``, with the rows, and read the new part back."""
        part = self.new_part(table)
        rows.write.partitionBy(*partition_by).parquet(self.folder.path(part))
        self._tables[table] = {
            "schema": rows.schema.jsonValue(),
            "parts": [*keep, part],
        }
        return self.read(table, [part])

    def append(
        self, table: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Append the rows to the table as a new part, and read them back."""
        return self.replace(table, rows, partition_by, keep=self.parts(table))

    def new_part(self, table: str) -> str:
        """Generate a part directory name that cannot collide with an earlier attempt at this release."""
        if not self._releasing:
            raise RuntimeError("tables can only be written inside a release")
        return f"{table}/{_PART_COLUMN}=v{self.version:08d}-{uuid.uuid4().hex[:12]}"

    def _latest_version(self) -> int:
        """Find the latest version by exponential search.

        Versions are consecutive, so a few existence checks avoid listing an ever-growing directory.
        """

        def is_missing(version: int) -> bool:
            return not self.folder.exists(_release_manifest_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)


def publish_table(rows: DataFrame, location: str, table: str) -> DataFrame:
    """Replace the table's contents with the rows in a new release, and read them back."""
    store = Publication(rows.sparkSession, location)
    with store.release():
        return store.replace(table, rows)


def _release_manifest_path(version: int) -> str:
    return f"_releases/{version:08d}.json"
