"""Versioned warehouse tables that follow the write-audit-publish pattern.

Overwriting a Parquet folder deletes the old data before the new data is committed, and an
interrupted append leaves a partial load. To avoid both, Spark writes each load to a new folder,
which is published through a small numbered manifest listing the folders to read:

    <root>/<table>/data/_write=<id>/[_part=<name>/]*.parquet
    <root>/<table>/versions/0000000007.json

An append's manifest references a base version and lists only the folders added since, so that a
stream's metadata does not grow quadratically with the number of batches.

Files are never overwritten or deleted. Each table expects a single writer at a time; if two writes
overlap, the one that finishes later fails.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Collection, Iterable, Iterator
from dataclasses import asdict, dataclass, replace
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, expr
from pyspark.sql.types import StringType, StructType

from starcheck.errors import NoSuchTable
from starcheck.frames import create_local_df, union_all
from starcheck.functions.keys import quoted
from starcheck.runtime import scratch_folder
from starcheck.sources.filesystem import FileSystem
from starcheck.sources.partitions import (
    DIGEST_PREFIX,
    PARTITION_COL,
    collect_per_partition,
    partition_name,
    partition_value,
)

TABLE_NAME_PATTERN = re.compile(r"[^\W_][\w.-]*")
# All table versions stay on disk, so default to high compression unless the session sets a codec.
CODEC = "zstd"


@dataclass(frozen=True)
class Folder:
    """A folder of Parquet files, with a path relative to the table root."""

    path: str
    partition: str | None
    load_id: str | None


@dataclass(frozen=True)
class Version:
    """Metadata for a published or draft table snapshot.

    `partition_by` is a SQL expression over the table's columns. `load_id` identifies the load that
    created the version, so that a restarted job can detect work it has already committed.
    """

    number: int
    schema: dict
    partition_by: str | None
    folders: tuple[Folder, ...]
    load_id: str | None
    written_rows: int


class Warehouse:
    """A folder of tables on storage accessible to all executors."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.files = FileSystem(spark, root)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the cluster's shared folder, for dry runs."""
        return cls(spark, scratch_folder(spark))

    def table(self, name: str) -> Table:
        if not isinstance(name, str) or not TABLE_NAME_PATTERN.fullmatch(name):
            raise ValueError(f"not a table name: {name!r}")
        return Table(self, name)

    def tables(self) -> list[Table]:
        names = filter(TABLE_NAME_PATTERN.fullmatch, self.files.names(self.root, "*"))
        return [table for table in map(self.table, names) if table.exists()]

    def create_views(self) -> None:
        """Register each table's current snapshot as a temporary view of the same name."""
        for table in self.tables():
            table.read().createOrReplaceTempView(f"`{table.name}`")


class Table:
    def __init__(self, warehouse: Warehouse, name: str):
        self.warehouse = warehouse
        self.name = name
        self.root = f"{warehouse.root}/{name}"
        self._files = warehouse.files

    def version_number(self) -> int:
        """Return the latest published version number, or 0 if there is none."""
        latest_manifest = self._files.last_name(f"{self.root}/versions", "*.json")
        return int(latest_manifest.removesuffix(".json")) if latest_manifest else 0

    def exists(self) -> bool:
        return self.version_number() > 0

    def history(self, after: int = 0) -> Iterator[Version]:
        """Return the published versions numbered higher than `after`, newest first."""
        return map(self._version, range(self.version_number(), after, -1))

    def live(self) -> Version:
        version = next(self.history(), None)
        if version is None:
            raise NoSuchTable(f"no table named {self.name!r} in {self.warehouse.root}")
        return version

    def read(
        self, version: Version | None = None, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read a snapshot, by default the live version. Later loads do not affect the result.

        If the table is partitioned by a string column, that column is derived from the folder
        names, so that any filter on it benefits from partition pruning.
        """
        version = version or self.live()
        spark = self.warehouse.spark
        schema = StructType.fromJson(version.schema)
        has_string_partition = (version.partition_by, StringType()) in [
            (c.name, c.dataType) for c in schema
        ]
        prunable_paths, other_paths, scans = [], [], []
        for folder in version.folders:
            if partitions is None or folder.partition in partitions:
                is_prunable = has_string_partition and not folder.partition.startswith(
                    DIGEST_PREFIX
                )
                (prunable_paths if is_prunable else other_paths).append(
                    f"{self.root}/{folder.path}"
                )
        if prunable_paths:
            reader = spark.read.schema(
                StructType(list(schema)).add(PARTITION_COL, "string")
            )
            df = reader.option("basePath", f"{self.root}/data").parquet(*prunable_paths)
            df = df.withColumn(
                version.partition_by, partition_value(col(PARTITION_COL))
            )
            scans.append(df.select(*map(quoted, schema.names)))
        if other_paths:
            scans.append(spark.read.schema(schema).parquet(*other_paths))
        return union_all(scans) if scans else create_local_df(spark, [], schema)

    def partitions_of(self, rows: DataFrame) -> set[str | None]:
        """Return the partition names for `rows`, or `{None}` if the table is unpartitioned."""
        partition_by = self.live().partition_by
        if partition_by is None:
            return {None}
        values_df = rows.select(expr(partition_by).alias("value")).distinct()
        return {
            name
            for (name,) in collect_per_partition(
                values_df.select(partition_name("value"))
            )
        }

    def empty_draft(
        self, schema: StructType, partition_by: str | None = None
    ) -> Version:
        schema_json = schema.toNullable().jsonValue()
        return Version(
            self.version_number() + 1, schema_json, partition_by, (), None, 0
        )

    def draft(
        self,
        rows: DataFrame,
        partition_by: str | None = None,
        load_id: str | None = None,
        arranged: bool = False,
    ) -> Version:
        """Stage `rows` in a new folder and return an unpublished version, invisible to readers.

        Set `arranged` to skip the shuffle if the rows are already clustered by table partition.
        """
        version = self.empty_draft(rows.schema, partition_by)
        path = f"data/_write=w{uuid.uuid4().hex}"
        if partition_by:
            rows = rows.withColumn(PARTITION_COL, partition_name(partition_by))
        if partition_by and not arranged:
            # Rebalance to avoid many small files and to split skewed partitions across tasks.
            rows = rows.hint("rebalance", PARTITION_COL)
        observation = Observation()
        codec = (
            rows.sparkSession.conf.get("spark.sql.parquet.compression.codec", None)
            or CODEC
        )
        writer = rows.observe(observation, count("*").alias("rows")).write.options(
            compression=codec
        )
        writer.parquet(
            f"{self.root}/{path}", partitionBy=PARTITION_COL if partition_by else None
        )
        written_rows = observation.get["rows"]

        if partition_by:
            folders = tuple(
                Folder(f"{path}/{name}", unquote(name.partition("=")[2]), load_id)
                for name in self._partition_folders(path)
            )
        else:
            folders = (Folder(path, None, load_id),) if written_rows else ()
        return replace(
            version, folders=folders, load_id=load_id, written_rows=written_rows
        )

    def publish(self, draft: Version, keep: Iterable[Folder] = ()) -> None:
        """Atomically publish `draft`, retaining the existing folders listed in `keep`."""
        keep = tuple(keep)
        # Clearing the lowest set bit keeps the chain of base manifests logarithmic in length.
        base = draft.number & (draft.number - 1)
        inherited = self._version(base).folders if base and keep else ()
        if not inherited or keep[: len(inherited)] != inherited:
            base, inherited = 0, ()
        manifest = asdict(
            replace(draft, folders=(*keep[len(inherited) :], *draft.folders))
        )
        manifest_json = json.dumps(manifest | {"extends": base})
        self._files.create_text(self._version_file(draft.number), manifest_json)

    def retired_folders(self) -> list[str]:
        """List unused folders from old versions and abandoned drafts. Do not call during a load."""
        live_paths = {folder.path for folder in self.live().folders}
        retired_paths = []
        for write_id in self._files.names(f"{self.root}/data", "*"):
            path = f"data/{write_id}"
            leaf_paths = [
                f"{path}/{name}" for name in self._partition_folders(path)
            ] or [path]
            retired_paths += [
                f"{self.root}/{leaf}" for leaf in leaf_paths if leaf not in live_paths
            ]
        return retired_paths

    def _version(self, number: int) -> Version:
        manifest = json.loads(self._files.read_text(self._version_file(number)))
        base = manifest.pop("extends", 0)
        inherited = self._version(base).folders if base else ()
        added = [Folder(**folder) for folder in manifest.pop("folders")]
        return Version(folders=(*inherited, *added), **manifest)

    def _partition_folders(self, path: str) -> list[str]:
        return self._files.names(f"{self.root}/{path}", f"{PARTITION_COL}=*")

    def _version_file(self, number: int) -> str:
        return f"{self.root}/versions/{number:010d}.json"
