"""A table with one current row per key and exactly-once micro-batch upserts."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from runledger.store.commits import MicroBatch, TableSet

_ROWS_TABLE = "rows"
_MAX_PENDING = 16
REWRITE_BYTES = 256 * 1024


class KeyedTable:
    """An upsert table. `merge_fn` reduces each key's rows to one and must be commutative and associative.

    Tables up to `rewrite_bytes` use copy-on-write. Rewriting a larger table would cost far more than the batch,
    so it uses merge-on-read: batches are stored as deltas and compacted into the base once they total half its
    size. The amortized cost per batch therefore scales with the batch size, not the table size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        merge_fn: Callable[[DataFrame], DataFrame],
        rewrite_bytes: int = REWRITE_BYTES,
    ):
        self.tables = TableSet(spark, path, {_ROWS_TABLE: schema})
        self.rewrite_bytes = rewrite_bytes
        self._merge = merge_fn

    def exists(self) -> bool:
        return self.tables.state().number > 0

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        snapshot = self.tables.pinned()
        df = snapshot.read(_ROWS_TABLE)
        return self._merge(df) if len(snapshot.folders(_ROWS_TABLE)) > 1 else df

    def upsert(self, df: DataFrame, batch: MicroBatch | None = None) -> None:
        """Merge rows into the table. Replaying the last committed micro-batch is a no-op."""
        txn = self.tables.begin()
        if batch and txn.before.state().has_batch(batch):
            return
        to_compact = self._folders_to_absorb(txn.before)
        txn.replace(
            _ROWS_TABLE,
            self._merge(txn.before.read(_ROWS_TABLE, to_compact).unionByName(df)),
            to_compact,
        )
        txn.commit(batch)

    def _folders_to_absorb(self, tables: TableSet) -> list[str]:
        usage = tables.usage(_ROWS_TABLE)
        base_bytes, *delta_sizes = [folder.bytes for folder in usage.values()] or [0]
        if base_bytes <= max(self.rewrite_bytes, 2 * sum(delta_sizes)):
            return list(usage)
        return list(usage)[1:] if len(delta_sizes) >= _MAX_PENDING else []
