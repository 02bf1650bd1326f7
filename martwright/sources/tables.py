"""Versioned Parquet tables with atomic commits.

Overwriting Parquet in place deletes the old rows before the new ones exist. Instead, each write goes
to a new directory, and only then is a small commit file created that lists the table's directories::

    catalog_mart/
        _commits/00000002.json      {"parts": ["write=00000002-9f3c"], "schema": ..., "tag": ...}
        write=00000001-51ab/
        write=00000002-9f3c/

If a job stops before committing, the previous version stays current. With two concurrent writers, the
second commit fails. Nothing is ever deleted, so a DataFrame keeps reading the snapshot it was created from.
"""

import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martwright.operators.joins import join_null_safe
from martwright.sources.files import Folder

# The directory name that Spark uses for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Commit:
    """One version of a table. ``parts`` lists its data directories, relative to the table root and oldest first."""

    version: int = 0
    parts: Sequence[str] = ()
    schema: dict | None = None
    keys: Sequence[str] = ()
    tag: str | None = None


def _commit_file(version: int) -> str:
    return f"_commits/{version:08d}.json"


class Table:
    """A table that supports full overwrite, append and partition overwrite.

    A write with the same ``tag`` as the latest commit is skipped, which makes retries idempotent.
    """

    keys: Sequence[str] = ()

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.partition_by = partition_by
        self._last_seen = Commit()

    def latest(self) -> Commit:
        """Return the latest commit, or version 0 if there is none. Skips the directory listing once one is cached."""
        version = self._last_seen.version or int(
            (self.folder.last_name("_commits/*.json") or "0").split(".")[0]
        )
        while self.folder.has(_commit_file(version + 1)):
            version += 1
        if version > self._last_seen.version:
            self._last_seen = Commit(**self.folder.read_json(_commit_file(version)))
        return self._last_seen

    def exists(self) -> bool:
        """Return whether the table has a commit, even an empty one."""
        return self.latest().version > 0

    def is_tagged(self, tag: str | None) -> bool:
        """Return whether the latest commit has this tag."""
        return tag is not None and self.latest().tag == tag

    def size(self) -> int:
        """Return the size of the latest version's files in bytes."""
        return sum(map(self.folder.size, self.latest().parts))

    def partition_values(self) -> list[str | None]:
        """Return the stored partition values, as Spark encodes them in directory names."""
        values = (part.rpartition("=")[2] for part in self.latest().parts)
        return [None if value == _NULL_PARTITION else value for value in values]

    def unused_folders(self) -> list[str]:
        """List the data directories that the latest version does not reference, as candidates for cleanup."""
        referenced_dirs = {part.partition("/")[0] for part in self.latest().parts}
        return [
            f"{self.folder.path}/{name}"
            for name in self.folder.names("write=*")
            if name not in referenced_dirs
        ]

    def read(self) -> DataFrame:
        """Read the latest version of the table."""
        return self._scan(self.latest().parts).drop("write")

    def replace(self, df: DataFrame, tag: str | None = None) -> None:
        """Overwrite the whole table with ``df``."""
        self._commit(df, tag, keep=lambda existing_parts, new_parts: [])

    def append(self, df: DataFrame, tag: str | None = None) -> None:
        """Append ``df`` without rewriting existing rows."""
        self._commit(df, tag, keep=lambda existing_parts, new_parts: existing_parts)

    def replace_partitions(
        self,
        df: DataFrame,
        emptied: Iterable[date | int | str | None] = (),
        tag: str | None = None,
    ) -> None:
        """Overwrite the partitions present in ``df``, and drop any others listed in ``emptied``."""

        def get_unchanged_partitions(
            existing_parts: Sequence[str], new_parts: Sequence[str]
        ) -> list[str]:
            replaced_values = {part.rpartition("=")[2] for part in new_parts}
            replaced_values |= {
                _NULL_PARTITION if value is None else str(value) for value in emptied
            }
            return [
                part
                for part in existing_parts
                if part.rpartition("=")[2] not in replaced_values
            ]

        self._commit(df, tag, keep=get_unchanged_partitions)

    def _commit(
        self, df: DataFrame, tag: str | None, keep: Callable[..., Sequence[str]]
    ) -> None:
        """Write ``df`` and commit it together with the parts that ``keep(existing_parts, new_parts)`` returns."""
        if self.is_tagged(tag):
            return
        previous_commit = self.latest()
        version = previous_commit.version + 1
        new_parts = self._write(df, f"write={version:08d}-{uuid.uuid4().hex}")
        commit = Commit(
            version,
            [*keep(previous_commit.parts, new_parts), *new_parts],
            df.schema.jsonValue(),
            self.keys,
            tag,
        )
        self.folder.create_json(_commit_file(version), asdict(commit))
        self._last_seen = commit

    def _write(self, df: DataFrame, dir_name: str) -> list[str]:
        df.write.parquet(
            f"{self.folder.path}/{dir_name}", partitionBy=self.partition_by
        )
        if self.partition_by is None:
            return [dir_name]
        return [
            f"{dir_name}/{partition}"
            for partition in self.folder.names(f"{dir_name}/{self.partition_by}=*")
        ]

    def _scan(self, parts: Sequence[str]) -> DataFrame:
        """Read the given parts, with a ``write`` column that sorts in commit order."""
        if self._last_seen.schema is None:
            raise FileNotFoundError(
                f"No table has been committed at {self.folder.path}"
            )
        schema = StructType.fromJson(self._last_seen.schema).add("write", "string")
        if not parts:
            null_columns = (
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            )
            return self.spark.range(1).select(*null_columns).limit(0)
        reader = self.spark.read.schema(schema).option("basePath", self.folder.path)
        df = reader.parquet(*(f"{self.folder.path}/{part}" for part in parts))
        return df if self.partition_by is None else df.select(schema.names)


class KeyedTable(Table):
    """A merge-on-read table in which an upsert replaces all existing rows with matching keys.

    Even a small batch touches keys in nearly every file of a large table, so copy-on-write would amount
    to a full rewrite each time. An upsert only appends its rows, and readers merge them with the base.
    Upserts are compacted every ``max_upserts`` writes, and merged into the base once they reach a quarter of its size.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], max_upserts: int = 16
    ):
        super().__init__(spark, path)
        self.keys = list(keys)
        self.max_upserts = max_upserts

    def read(self) -> DataFrame:
        """Return the current rows: for each key, those from the latest write that contains it."""
        return self._overlay(self.latest().parts)

    def read_all_writes(self) -> DataFrame:
        """Scan all stored rows without merging, including superseded ones."""
        return super().read()

    def upsert(self, df: DataFrame, tag: str | None = None) -> None:
        """Replace the existing rows for the keys in ``df`` and insert rows for new keys."""
        if len(self.latest().parts) > self.max_upserts and not self.is_tagged(tag):
            self._fold()
        self.append(df, tag)

    def last_upsert(self) -> DataFrame:
        """Return the rows written by the latest upsert."""
        return self._scan(self.latest().parts[-1:]).drop("write")

    def before_last_upsert(self) -> DataFrame:
        """Return the rows that were current before the latest upsert."""
        return self._overlay(self.latest().parts[:-1])

    def last_replaced(self) -> DataFrame:
        """Return the rows superseded by the latest upsert."""
        previous_df = self._scan(self.latest().parts[:-1])
        return self._last_written(
            join_null_safe(
                previous_df,
                self.last_upsert().select(self.keys),
                self.keys,
                "left_semi",
            )
        )

    def _overlay(self, parts: Sequence[str]) -> DataFrame:
        base_df = self._scan(parts[:1]).drop("write")
        if len(parts) <= 1:
            return base_df
        upserts_df = self._scan(parts[1:])
        latest_upserts_df = (
            upserts_df.drop("write")
            if len(parts) == 2
            else self._last_written(upserts_df)
        )
        return join_null_safe(
            base_df, upserts_df.select(self.keys), self.keys, "left_anti"
        ).unionByName(latest_upserts_df)

    def _last_written(self, df: DataFrame) -> DataFrame:
        latest_write_window = Window.partitionBy(self.keys).orderBy(F.desc("write"))
        return (
            df.withColumn("_age", F.rank().over(latest_write_window))
            .where("_age = 1")
            .drop("_age", "write")
        )

    def _fold(self) -> None:
        base_part, *upsert_parts = self.latest().parts
        if 4 * sum(map(self.folder.size, upsert_parts)) >= self.folder.size(base_part):
            self.replace(self.read())
        else:
            self._commit(
                self._last_written(self._scan(upsert_parts)),
                None,
                keep=lambda existing_parts, new_parts: [base_part],
            )


def publish(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and read it back."""
    table = Table(df.sparkSession, path)
    table.replace(df)
    return table.read()


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current rows of a published table, whether keyed or not."""
    commit = Table(spark, path).latest()
    df = (
        KeyedTable(spark, path, commit.keys) if commit.keys else Table(spark, path)
    ).read()
    return df.select(StructType.fromJson(commit.schema).names)


def list_published_tables(spark: SparkSession, output_dir: str) -> list[str]:
    """List the names of the committed tables in an output directory."""
    return [
        name
        for name in Folder(spark, output_dir).names("*")
        if Table(spark, f"{output_dir}/{name}").exists()
    ]
