"""A copy of the current dataset that any job can read with `spark.read.parquet`, without this library."""

import uuid

from pyspark.sql import Column, SparkSession

from runledger.filesystem import Location
from runledger.schema import RECORDS
from runledger.store.commits import TableSet

# Changes to these commit metadata keys affect existing rows, so they require a full rebuild.
_REBUILD_TRIGGER_KEYS = ("withdrawals", "added_fields")
_RETIRED_PREFIX = "_retired-"


class SharedTable:
    """A Parquet copy synced after each commit. Partition `edition=E/commit=N/` holds new rows up to commit N.

    Each partition is published by an atomic rename, so readers never see uncommitted or duplicate rows. Compacting
    the store does not affect the copy. A soft delete or an added field triggers a full rebuild into a new edition
    that replaces the old one; a job reading during the swap fails and must be retried.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.root = Location(spark, path)

    def catch_up(self, store: TableSet, is_current: Column) -> None:
        """Incrementally sync from a pinned store, including any commits missed because of a crash."""
        commit_number = store.state().number
        editions = _list_partition_values(self.root, "edition")
        if not editions:
            return self.renew(store, is_current)
        edition = self.root / f"edition={editions[-1]}"
        last_synced, *pending = (
            store.log_file(n).read_json()
            for n in range(
                _list_partition_values(edition, "commit")[-1], commit_number + 1
            )
        )
        if any(
            last_synced["marks"].get(key) != store.state().marks.get(key)
            for key in _REBUILD_TRIGGER_KEYS
        ):
            return self.renew(store, is_current)
        if folders := [
            name for entry in pending for name in entry["new_rows"].get(RECORDS, [])
        ]:
            (edition / f"commit={commit_number}").create_folder(
                store.read(RECORDS, folders).filter(is_current).write.parquet
            )

    def renew(self, store: TableSet, is_current: Column) -> None:
        """Rebuild the full dataset as a new edition, which also compacts the small files left by many commits."""
        commit_number = store.state().number

        def write_edition(staging_path: str) -> None:
            store.read(RECORDS).filter(is_current).write.parquet(
                f"{staging_path}/commit={commit_number}"
            )
            for old_edition in _list_partition_values(self.root, "edition"):
                (self.root / f"edition={old_edition}").rename(
                    self.root / f"{_RETIRED_PREFIX}{uuid.uuid4().hex}"
                )

        (self.root / f"edition={commit_number}").create_folder(write_edition)

    def unused_folders(self) -> list[str]:
        """List superseded editions. Readers ignore them because their names start with an underscore."""
        return [
            f"{self.root.path}/{name}"
            for name in self.root.children()
            if name.startswith(_RETIRED_PREFIX)
        ]


def _list_partition_values(folder: Location, key: str) -> list[int]:
    return sorted(
        int(name.removeprefix(f"{key}="))
        for name in folder.children()
        if name.startswith(f"{key}=")
    )
