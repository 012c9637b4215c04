"""A partitioned Parquet table with one row per key and support for upserts."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trackpulse.functions.arrays import all_of
from trackpulse.operators.ranking import first_per_group
from trackpulse.session import configure, materialize
from trackpulse.sources.files import Folder
from trackpulse.sources.tables import cluster_by

SHARD_COLUMN = "shard"

_LAYOUT_FILE = "layout.json"
_READY = "_READY"
_APPLIED = "_APPLIED"


@dataclass(frozen=True)
class TableLayout:
    """A table's schema, primary key, and the SQL expression that maps a key to a shard number.

    Shards are the table's partitions. They should correspond to time ranges, so that a batch of
    recent rows touches only a few of them.
    """

    schema: str
    key: Sequence[str]
    shard_by: str = "0"


def _list_shards(folder: Folder) -> list[int]:
    prefix = f"{SHARD_COLUMN}="
    return [
        int(name.removeprefix(prefix))
        for name in folder.names()
        if name.startswith(prefix)
    ]


def _shard_folder_name(shard: int) -> str:
    return f"{SHARD_COLUMN}={shard}"


class KeyedTable:
    """A table with one row per key, stored as plain Parquet in ``<location>/rows``.

    An upsert appends files to shards where all incoming keys are new, and rewrites only shards that
    already contain an incoming key. Parquet has no atomic multi-partition commit, so files are
    staged in a journal and then moved into place. If a run is interrupted during the move, ``read``
    includes the journal and the next writer completes the move, which makes upserts atomic. The
    previous version of a rewritten shard is kept in ``<location>/replaced``.

    Concurrent writers are not supported, and DataFrames must be re-read after a write.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = configure(spark)
        folder = Folder(spark, location)
        if not folder.has(_LAYOUT_FILE):
            raise FileNotFoundError(f"there is no table at {location}")
        self.layout = TableLayout(**json.loads(folder.read_text(_LAYOUT_FILE)))
        self._key = list(self.layout.key)
        self._rows = folder.child("rows")
        self._journals = folder.child("journal")
        self._replaced = folder.child("replaced")

    @classmethod
    def for_writing(cls, spark: SparkSession, location: str) -> "KeyedTable":
        """Open an existing table for writing, first completing any interrupted upsert."""
        table = cls(spark, location)
        table._finish_journals()
        return table

    @classmethod
    def create(
        cls, spark: SparkSession, location: str, layout: TableLayout
    ) -> "KeyedTable":
        """Create an empty table for writing. An existing table keeps its rows and layout."""
        folder = Folder(spark, location)
        folder.child("rows").make()
        if not folder.has(_LAYOUT_FILE):
            folder.add_file(_LAYOUT_FILE, json.dumps(asdict(layout), indent=2))
        return cls.for_writing(spark, location)

    @property
    def shard(self) -> Column:
        """The column expression that computes a row's shard number."""
        return F.expr(self.layout.shard_by).cast("bigint")

    def shards(self) -> list[int]:
        """Return the non-empty shards in ascending order."""
        return sorted({shard for shard, _ in self._shard_folders()})

    def shards_of(self, rows: DataFrame) -> list[int]:
        """Return the shards that the rows map to. Raise ValueError if any key column is null."""
        has_key = all_of(F.col(name).isNotNull() for name in self._key)
        shards = [
            shard
            for (shard,) in rows.select(F.when(has_key, self.shard))
            .distinct()
            .collect()
        ]
        if None in shards:
            raise ValueError(f"a row has no value for its key {', '.join(self._key)}")
        return sorted(shards)

    def read(self, shards: Sequence[int] | None = None) -> DataFrame:
        """Read the whole table, or only the given shards without listing other shards' files."""
        folders = self._shard_folders()
        selected_shards = (
            {shard for shard, _ in folders} if shards is None else set(shards)
        )
        reader = self.spark.read.schema(self.layout.schema)
        return reader.parquet(
            *[location for shard, location in folders if shard in selected_shards]
        )

    def append(self, rows: DataFrame) -> None:
        """Append rows without rewriting any files. Keys must be unique and not already stored."""
        self._finish_journals()
        self._writer(rows).mode("append").parquet(self._rows.location)

    def insert_new(self, rows: DataFrame) -> None:
        """Insert rows with new keys, leaving existing rows unchanged. Input keys must be unique."""
        rows = materialize(rows)
        self._finish_journals()
        if shards := self.shards_of(rows):
            self.append(rows.join(self.read(shards), self._key, "left_anti"))

    def upsert(
        self,
        rows: DataFrame,
        version: str | None = None,
        materialized: bool = False,
        deleted: str | None = None,
        holds_key: Mapping[int, bool | None] | None = None,
    ) -> list[int]:
        """Insert new keys, overwrite all columns of existing ones, and return the affected shards.

        With a ``version`` column, the row with the highest version is kept for each key, whether
        stored or incoming. Without one, ``rows`` must have unique keys and always replace stored
        rows; ``deleted`` may then name a boolean tombstone column that marks keys to delete. The
        input is read several times, so it is materialized first unless ``materialized`` is true.

        ``holds_key`` skips scans whose result the caller already knows. It maps every shard in
        ``rows`` to whether that shard already contains an incoming key, or to None to look it up.
        A false positive only costs a rewrite, but a false negative creates duplicate keys.
        """
        rows = rows if materialized else materialize(rows)
        self._finish_journals()
        if holds_key is None:
            holds_key = dict.fromkeys(self.shards_of(rows))
        shards = sorted(holds_key)
        if not shards:
            return shards
        shards_to_check = [shard for shard in shards if holds_key[shard] is None]
        shards_to_rewrite = [shard for shard in shards if holds_key[shard]]
        shards_to_rewrite += self._shards_that_hold(rows, shards_to_check)
        existing_df = self.read(shards_to_rewrite)
        incoming_df = (rows.filter(~F.col(deleted)) if deleted else rows).select(
            existing_df.columns
        )
        if version:
            merged_df = first_per_group(
                existing_df.union(incoming_df), self._key, [F.desc(version)]
            )
        else:
            merged_df = existing_df.join(rows, self._key, "left_anti").unionByName(
                incoming_df
            )
        with self._journals.work_folder() as journal:
            self._writer(merged_df).parquet(journal.location)
            with journal.marked(_READY, json.dumps(shards_to_rewrite)):
                self._move_into_place(journal)
        return shards

    def load(self, rows: DataFrame) -> None:
        """Upsert rows with unique keys, or append them directly if the table is empty.

        An interrupted initial load may leave partial data; rerunning it completes the load.
        """
        if self.shards():
            self.upsert(rows)
        else:
            self.append(rows)

    def clear(self) -> None:
        """Truncate the table, keeping its layout."""
        self._finish_journals()
        writer = self._writer(self.read(shards=[])).option(
            "partitionOverwriteMode", "static"
        )
        writer.mode("overwrite").parquet(self._rows.location)

    def _shards_that_hold(self, rows: DataFrame, shards: Sequence[int]) -> list[int]:
        """Return the given shards that contain a key from ``rows``, reading only key columns."""
        existing_shards = sorted(set(shards) & set(self.shards()))
        return existing_shards and self.shards_of(
            self.read(existing_shards).join(rows, self._key, "left_semi")
        )

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        schema = StructType.fromDDL(self.layout.schema)
        conformed_df = rows.selectExpr(*[f"`{name}`" for name in schema.names]).to(
            schema
        )
        has_key = all_of(F.col(name).isNotNull() for name in self._key)
        shard = F.when(has_key, self.shard).otherwise(
            F.raise_error("a row has no value for its key")
        )
        sharded_df = cluster_by(
            conformed_df.withColumn(SHARD_COLUMN, shard), SHARD_COLUMN, self._key
        )
        return sharded_df.sortWithinPartitions(
            SHARD_COLUMN, *self._key
        ).write.partitionBy(SHARD_COLUMN)

    def _shard_folders(self) -> list[tuple[int, str]]:
        """Return a (shard, path) pair for each directory that contains current rows."""
        journals = self._unfinished_journals()
        stale_shards = {
            shard for journal in journals for shard in self._outdated_shards(journal)
        }
        return [
            (shard, f"{folder.location}/{_shard_folder_name(shard)}")
            for folder in (self._rows, *journals)
            for shard in _list_shards(folder)
            if folder is not self._rows or shard not in stale_shards
        ]

    def _outdated_shards(self, journal: Folder) -> set[int]:
        """Return the shards a journal rewrites that have not been moved to ``replaced`` yet."""
        backed_up_shards = _list_shards(self._replaced.child(journal.name))
        return set(json.loads(journal.read_text(_READY))) - set(backed_up_shards)

    def _move_into_place(self, journal: Folder) -> None:
        backup_dir = self._replaced.child(journal.name)
        for name in map(_shard_folder_name, sorted(self._outdated_shards(journal))):
            self._rows.child(name).make()
            self._rows.move(name, backup_dir)
        for name in map(_shard_folder_name, _list_shards(journal)):
            staging_dir = journal.child(name)
            target_dir = self._rows.child(name)
            for file in staging_dir.names():
                staging_dir.move(file, target_dir)

    def _unfinished_journals(self) -> list[Folder]:
        journals = [self._journals.child(name) for name in self._journals.names()]
        return [
            journal
            for journal in journals
            if journal.has(_READY) and not journal.has(_APPLIED)
        ]

    def _finish_journals(self) -> None:
        for journal in self._unfinished_journals():
            self._move_into_place(journal)
            journal.add_file(_APPLIED)
