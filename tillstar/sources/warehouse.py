"""A directory of Parquet tables with atomic multi-table commits.

Plain Parquet cannot commit several tables at once, so every write goes to a new subdirectory, a
*layer*, and a small versioned file in ``_commits`` lists the layers that make up each table.
Readers follow the latest commit file and never see uncommitted layers from a failed job.

Upserts are merge-on-read: only affected rows are written, and reads take each key from the newest
layer that contains it. This module never deletes committed data. A warehouse supports a single
writer and any number of concurrent readers.
"""

import json
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, field
from hashlib import sha256
from itertools import count
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillstar.operators.groups import last_per_key, union_all
from tillstar.sources.files import Location
from tillstar.sources.key_ranges import (
    build_key_range_filter,
    get_or_create_sorted_copy,
)
from tillstar.sources.workspace import (
    COMPRESSED_TEXT_WRITE_OPTIONS,
    new_work_dir,
    create_writer,
)

# Compact small layers once this many accumulate, so reads list few directories.
COMPACTION_LAYER_THRESHOLD = 8
# Layers of at least this size are never compacted, which bounds the compaction cost per commit.
COMPACTION_MAX_LAYER_BYTES = 32 << 30
# Up to this table size, a full scan is cheaper than looking up the keys of a batch.
SMALL_TABLE_BYTES = 8 << 20
# A full scan is also cheaper up to this size per lookup key, which is less than the key's message.
SCAN_BYTES_PER_KEY = 1 << 10

_SORTED_COPIES_DIR = "_sorted"


class ConcurrentCommitError(RuntimeError):
    """Another writer committed after this transaction began."""


class Layer(NamedTuple):
    """A Parquet directory and its size in bytes. A ``settled`` layer is never compacted."""

    path: str
    size: int
    settled: bool


@dataclass
class _Table:
    schema: str
    key: list[str] = field(default_factory=list)
    layers: list[Layer] = field(default_factory=list)

    def __post_init__(self):
        self.layers = [Layer(*layer) for layer in self.layers]


class Snapshot:
    """The tables and the saved job state of a warehouse as of one commit."""

    def __init__(self, root: Location, commit_file: Location | None):
        commit = json.loads(commit_file.read_text()) if commit_file else {}
        self.spark = root.spark
        self.version: int = commit.get("version", 0)
        self.state: dict = commit.get("state", {})
        self._root = root
        self._tables = {
            name: _Table(**entry) for name, entry in commit.get("tables", {}).items()
        }

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def folders(self, name: str) -> list[str]:
        """Return a table's layer directories, oldest first."""
        return [self._resolve(layer) for layer in self._tables[name].layers]

    def sorted_copies(self) -> list[str]:
        """Return the directories where key lookups cache sorted copies of the layers."""
        layers = (layer for table in self._tables.values() for layer in table.layers)
        return [self._copies_of(layer).path for layer in layers]

    def read(self, name: str, keys_df: DataFrame | None = None) -> DataFrame:
        """Return a table's current rows, or at least those matching ``keys_df`` if given.

        Key lookups avoid full scans of large layers by creating a key-sorted copy once and reading
        only the pages around the requested keys.
        """
        table = self._tables[name]
        return self._current_rows(table, table.layers, keys_df)

    def parts(self, name: str) -> dict[tuple[str, ...], DataFrame]:
        """Split a table's current rows into parts, keyed by the directories each one depends on."""
        table = self._tables[name]
        is_single_part = table.key or not table.layers
        groups = (
            [table.layers] if is_single_part else [[layer] for layer in table.layers]
        )
        return {
            tuple(map(self._resolve, group)): self._current_rows(table, group)
            for group in groups
        }

    def look_up(
        self, name: str, keys_df: DataFrame, *columns: str, key_count: int = 0
    ) -> DataFrame:
        """Like ``read``, but for immutable ``columns``. A row may be returned once per write.

        ``key_count`` is the row count of ``keys_df``. If it is large relative to the table, all
        rows are returned.
        """
        table = self._tables[name]
        use_full_scan = (
            sum(layer.size for layer in table.layers) < key_count * SCAN_BYTES_PER_KEY
        )
        filter_keys_df = None if use_full_scan else keys_df
        return self._search(
            table, table.layers, filter_keys_df, [*keys_df.columns, *columns]
        )

    def _current_rows(
        self, table: _Table, layers: list[Layer], keys_df: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest row per key. The large base layer is filtered, not deduplicated."""
        columns = StructType.fromDDL(table.schema).fieldNames()

        def scan(subset: list[Layer], *extra_columns: str) -> DataFrame:
            return self._search(table, subset, keys_df, [*columns, *extra_columns])

        base, deltas = layers[:1], layers[1:]
        if not deltas or not table.key:
            return scan(layers)
        # Layer names begin with their version, so the highest path is the newest write.
        deltas_df = scan(deltas, "_metadata.file_path AS _path")
        latest_df = (
            deltas_df
            if len(deltas) == 1
            else last_per_key(deltas_df, table.key, "_path")
        )
        unchanged_df = scan(base).join(deltas_df, table.key, "left_anti")
        return unchanged_df.selectExpr(*columns).union(latest_df.selectExpr(*columns))

    def _search(
        self,
        table: _Table,
        layers: list[Layer],
        keys_df: DataFrame | None,
        columns: list[str],
    ) -> DataFrame:
        """Return all row versions in the layers, or at least those matching ``keys_df``."""

        def scan(subset: list[Layer]) -> DataFrame:
            # Only the first layer can be partitioned, in which case it must be read separately.
            groups = [subset[:1], subset[1:]] if subset[1:] else [subset]
            return union_all(
                self._scan(table, group).selectExpr(*columns) for group in groups
            )

        if keys_df is None or sum(layer.size for layer in layers) <= SMALL_TABLE_BYTES:
            return scan(layers)
        large_layers = [layer for layer in layers if layer.size > SMALL_TABLE_BYTES]
        key = keys_df.columns[0]
        range_filter = build_key_range_filter(keys_df) if large_layers else None
        if range_filter is None:
            df = scan(layers)
        else:
            copy_dirs = (
                self._copies_of(layer) / _compute_digest(key, *columns)
                for layer in large_layers
            )
            sorted_dfs = (
                get_or_create_sorted_copy(scan([layer]), key, copy_dir)
                for layer, copy_dir in zip(large_layers, copy_dirs)
            )
            small_layers_df = scan(
                [layer for layer in layers if layer not in large_layers]
            )
            df = union_all(sorted_dfs).where(range_filter).union(small_layers_df)
        return df.join(keys_df.distinct(), keys_df.columns, "left_semi").select(
            df.columns
        )

    def _copies_of(self, layer: Layer) -> Location:
        return (
            self._root
            / _SORTED_COPIES_DIR
            / _compute_digest(self._resolve(layer), str(layer.size))
        )

    def _scan(self, table: _Table, layers: list[Layer]) -> DataFrame:
        df = self.spark.read.schema(table.schema).parquet(*map(self._resolve, layers))
        return df if layers else df.limit(0)

    def _resolve(self, layer: Layer) -> str:
        return layer.path if ":" in layer.path else (self._root / layer.path).path


class Transaction(Snapshot):
    """Writes staged on top of a snapshot, visible to readers only after ``commit``.

    Different tables may be written from different threads. ``state`` is saved with the commit.
    """

    def __init__(self, root: Location, commit_file: Location | None):
        super().__init__(root, commit_file)
        self._write_numbers = count()

    def create(self, name: str, schema: str, unique: Sequence[str] = ()) -> None:
        """Create an empty table if it does not exist. Parquet does not enforce ``unique``."""
        self._tables.setdefault(name, _Table(schema))

    def link(self, name: str, path: str) -> None:
        """Point a table at external Parquet files without copying them."""
        location = Location(self.spark, path)
        self._tables[name].layers = [
            Layer(location.qualified(), location.size(), settled=True)
        ]

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows to a table and return them as written, for reuse without recomputation."""
        table = self._table_for(name, df)
        layer = self._write_layer(name, df)
        table.layers.append(layer)
        self._fold_small_layers(name)
        return self._scan(table, [layer])

    def upsert(
        self, name: str, df: DataFrame, key: Sequence[str], constant: Sequence[str] = ()
    ) -> DataFrame:
        """Like ``append``, but each row replaces the existing row with the same non-null ``key``.

        ``constant`` columns already match their stored values, so a database can skip updating them.
        """
        self._table_for(name, df).key = list(key)
        return self.append(name, df)

    def replace(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite a table with ``df`` and return the rows as written.

        ``partition_by`` partitions the output by a column, with evenly sized files. An existing
        table keeps its schema, which does not have to include the partition column.
        """
        table = self._table_for(name, df)
        output_df = df.hint("rebalance", partition_by) if partition_by else df
        layer = self._write_layer(name, output_df, partition_by)
        table.layers = [layer._replace(settled=True)]
        written_df = self.spark.read.schema(df.schema).parquet(self._resolve(layer))
        return written_df.select(df.columns) if partition_by else written_df

    def replace_each(
        self, names: Sequence[str], df: DataFrame, table_name_col: Column
    ) -> None:
        """Overwrite several existing tables in one write, routing rows by ``table_name_col``."""
        staging_layer = self._write_layer(
            names[0], df.withColumn("destination", table_name_col), "destination"
        )
        staging_dir = self._root / staging_layer.path
        for name in names:
            partition_dir = staging_dir / f"destination={name}"
            path = self._next_layer_path(name)
            partition_dir.make_folder()
            (self._root / name).make_folder()
            partition_dir.move_to(self._root / path)
            self._tables[name].layers = [
                Layer(path, (self._root / path).size(), settled=True)
            ]
        staging_dir.remove()

    def commit(self) -> None:
        """Publish all writes atomically by renaming the commit file into place."""
        version = self.version + 1
        tables = {name: asdict(table) for name, table in self._tables.items()}
        temp_file = self._root / "_commits" / f"draft-{uuid4().hex}"
        temp_file.write_text(
            json.dumps({"version": version, "state": self.state, "tables": tables})
        )
        try:
            temp_file.move_to(_get_commit_path(self._root, version))
        except FileExistsError as exc:
            temp_file.remove()
            raise ConcurrentCommitError(
                f"version {version} of {self._root.path} exists"
            ) from exc
        self.version = version

    def _table_for(self, name: str, df: DataFrame) -> _Table:
        if name not in self:
            self.create(
                name, ", ".join(f"{column} {dtype}" for column, dtype in df.dtypes)
            )
        return self._tables[name]

    def _next_layer_path(self, name: str) -> str:
        return f"{name}/{self.version + 1:012d}-{next(self._write_numbers):05d}-{uuid4().hex[:12]}"

    def _write_layer(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> Layer:
        path = self._next_layer_path(name)
        layer_dir = self._root / path
        options = COMPRESSED_TEXT_WRITE_OPTIONS if "payload" in df.columns else {}
        create_writer(df).options(**options).parquet(
            layer_dir.path, partitionBy=partition_by
        )
        size = layer_dir.size()
        return Layer(path, size, settled=size >= COMPACTION_MAX_LAYER_BYTES)

    def _fold_small_layers(self, name: str) -> None:
        """Compact the longest suffix of layers whose first is no larger than the rest combined."""
        table = self._tables[name]
        for start in range(len(table.layers) - COMPACTION_LAYER_THRESHOLD + 1):
            candidates = table.layers[start:]
            can_compact = not any(layer.settled for layer in candidates)
            if can_compact and candidates[0].size <= sum(
                layer.size for layer in candidates[1:]
            ):
                compacted_df = self._current_rows(table, candidates).hint("rebalance")
                table.layers[start:] = [self._write_layer(name, compacted_df)]
                return


class Warehouse:
    """A directory of tables, created on the first commit."""

    def __init__(self, spark: SparkSession, root_dir: str):
        self.spark = spark
        self.root = Location(spark, root_dir)
        self._latest_seen: Location | None = None

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at ``version``, defaulting to the latest commit."""
        commit_file = (
            self._latest_commit()
            if version is None
            else _get_commit_path(self.root, version)
        )
        return Snapshot(self.root, commit_file)

    def begin(self) -> Transaction:
        return Transaction(self.root, self._latest_commit())

    def create_tables(self, schemas: dict[str, str]) -> None:
        """Create any missing tables in a single commit."""
        transaction = self.begin()
        if not all(name in transaction for name in schemas):
            for name, schema in schemas.items():
                transaction.create(name, schema)
            transaction.commit()

    def unused_folders(self, versions_kept: int = 1) -> list[str]:
        """List directories that no retained commit references, for a retention policy to remove."""
        latest = self.snapshot()
        versions = range(latest.version - versions_kept + 1, latest.version)
        commit_files = (_get_commit_path(self.root, version) for version in versions)
        retained = [
            latest,
            *(Snapshot(self.root, file) for file in commit_files if file.exists()),
        ]
        referenced = {
            path
            for snapshot in retained
            for name in snapshot
            for path in snapshot.folders(name)
        }
        referenced |= {
            path for snapshot in retained for path in snapshot.sorted_copies()
        }
        layer_dirs = [
            layer_dir
            for name in latest
            for layer_dir in (self.root / name).children("[0-9]*")
            if int(layer_dir.name.partition("-")[0]) <= latest.version
        ]
        copy_dirs = (self.root / _SORTED_COPIES_DIR).children()
        return [
            folder.path
            for folder in layer_dirs + copy_dirs
            if folder.path not in referenced
        ]

    def old_commits(self, versions_kept: int = 1) -> list[str]:
        """List commit files older than the retained versions, for a retention policy to remove."""
        commit_files = (self.root / "_commits").children("*.json")
        return [file.path for file in commit_files[: -max(versions_kept, 1)]]

    def _latest_commit(self) -> Location | None:
        """Find the latest commit file by listing commits once, then probing for newer versions."""
        if self._latest_seen is None or not self._latest_seen.exists():
            self._latest_seen = (self.root / "_commits").last_child("*.json")
        while self._latest_seen:
            next_commit = _get_commit_path(
                self.root, int(self._latest_seen.name.removesuffix(".json")) + 1
            )
            if not next_commit.exists():
                break
            self._latest_seen = next_commit
        return self._latest_seen


def get_output_warehouse(spark: SparkSession, output: str | None) -> Warehouse:
    """Return a job's output warehouse at ``output``, defaulting to a new working directory."""
    return Warehouse(spark, output or new_work_dir(spark, "output"))


def save_table(
    df: DataFrame, name: str, output: str | None, partition_by: str | None = None
) -> DataFrame:
    """Overwrite the output table ``name`` with ``df``, commit, and return the rows as written."""
    transaction = get_output_warehouse(df.sparkSession, output).begin()
    written_df = transaction.replace(name, df, partition_by)
    transaction.commit()
    return written_df


def _get_commit_path(root: Location, version: int) -> Location:
    return root / "_commits" / f"{version:012d}.json"


def _compute_digest(*parts: str) -> str:
    return sha256(json.dumps(parts).encode()).hexdigest()[:24]
