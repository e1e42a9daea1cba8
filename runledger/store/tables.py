"""A common interface for reading a deployment's tables from a live store or plain Parquet."""

from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from runledger import schema
from runledger.filesystem import Location
from runledger.plans.parallel import spread
from runledger.plans.scratch import create_scratch_folder
from runledger.store.dataset import (
    STORE_TABLES,
    Store,
    is_in_snapshot,
    validate_snapshot_version,
)

Reader = Callable[[], DataFrame]


def read_plain(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read Parquet data using the named table's schema."""
    return spark.read.schema(schema.SCHEMAS[name]).parquet(path)


class Tables:
    """Read access to the tables in a folder, each stored as `<name>.parquet`.

    If the folder is a store, its tables are read instead, all pinned to the same commit. Reports therefore run
    unchanged on an export or on a store that a consumer is writing to. A store table that was never written reads
    as empty. `fallback_readers` supplies other tables that are missing from the folder, such as a live topic.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        fallback_readers: Mapping[str, Reader] | None = None,
    ):
        self._spark = spark
        self._elsewhere = fallback_readers or {}
        self._store = Store(spark, folder).pinned()
        self._is_store = self._store.state().number > 0

    def read(self, name: str, versions: range | None = None) -> DataFrame:
        """Read all rows ever written to a table. `versions` is a pruning hint, not an exact filter."""
        is_plain = bool(self.plain_paths([name]))
        if name in STORE_TABLES and (self._is_store or not is_plain):
            return self._store.read_around(name, versions)
        if name in self._elsewhere and not is_plain:
            return self._elsewhere[name]()
        return read_plain(self._spark, name, self._path(name))

    def lineage_around(self, run_id: str) -> DataFrame:
        """Read a run's lineage. May include other runs."""
        return self._store.lineage_around(run_id) if self._is_store else self.lineage

    def plain_paths(self, table_names: Sequence[str] = STORE_TABLES) -> dict[str, str]:
        """Return the paths of the given tables that exist as plain Parquet."""
        return {
            name: self._path(name)
            for name in table_names
            if Location(self._spark, self._path(name)).exists()
        }

    def snapshot(self, version: int | None = None) -> DataFrame:
        """Return the dataset as of a version, by default the current one."""
        if self._is_store:
            return self._store.snapshot(version)
        if version is not None:
            validate_snapshot_version(
                version, self.history.agg(F.max("delta_version")).first()[0]
            )
        return self._plain_snapshot(version)

    def _plain_snapshot(self, version: int | None) -> DataFrame:
        return self.read(schema.RECORDS).filter(
            is_in_snapshot(version, withdrawn_in=lit(None))
        )

    def snapshot_before(self, timestamp: datetime) -> DataFrame:
        """Return the last snapshot committed before `timestamp`, or an empty DataFrame if there is none."""
        if timestamp > datetime.now(UTC):
            raise ValueError(
                f"{timestamp} is still to come, so the dataset may yet change before it"
            )
        version = (
            self.history.filter(col("committed_at") < timestamp)
            .agg(F.max("delta_version"))
            .first()[0]
        )
        if version is None:
            return self.records.limit(0)
        return (
            self._store.snapshot(version)
            if self._is_store
            else self._plain_snapshot(version)
        )

    def trial_store(self, *table_names: str, shared_table: str = "") -> Store:
        """Create a scratch store seeded with the given tables, so a job can run without modifying the originals."""
        store = Store(
            self._spark, create_scratch_folder(self._spark, "store").path, shared_table
        )
        if table_names and self._is_store:
            store.branch_from(self._store, table_names)
        elif table_names:
            store.adopt(self.plain_paths(table_names))
        return store

    @property
    def records(self) -> DataFrame:
        return self.snapshot()

    @property
    def appended(self) -> DataFrame:
        """Every record ever appended, with `withdrawn_in` set to the version that soft-deleted it, if any."""
        return self.read(schema.RECORDS).withColumn(
            "withdrawn_in", self._store.withdrawn_in()
        )

    @property
    def history(self) -> DataFrame:
        """The history, with one row per version."""
        return self.read(schema.HISTORY).filter(col("delta_version").isNotNull())

    @property
    def dead_letters(self) -> DataFrame:
        return self.read(schema.DEAD_LETTERS)

    @property
    def lineage(self) -> DataFrame:
        return self.read(schema.LINEAGE)

    @property
    def offsets(self) -> DataFrame:
        return self.read(schema.OFFSETS)

    @property
    def messages(self) -> DataFrame:
        return self.read(schema.MESSAGES)

    @property
    def messages_to_parse(self) -> DataFrame:
        """The messages, partitioned across all cores even if the input is a single small file."""
        return spread(self.messages, schema.POSITION)

    @property
    def landed_files(self) -> DataFrame:
        return self.read(schema.LANDED_FILES)

    @property
    def spec_limits(self) -> DataFrame:
        return self.read(schema.SPEC_LIMITS)

    @property
    def code_commits(self) -> DataFrame:
        return self.read(schema.CODE_COMMITS)

    def _path(self, name: str) -> str:
        return f"{self._store.root.path}/{name}.parquet"


# A report's input: the path to a store or a folder of tables, or an existing `Tables` instance.
Source = str | Tables


def resolve_tables(spark: SparkSession, source: Source) -> Tables:
    return source if isinstance(source, Tables) else Tables(spark, str(source))
