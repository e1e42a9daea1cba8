"""Replay an archived table through a streaming job, to reprocess it or to test the job on known data."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, percentile_approx, when

from runledger.plans.scratch import create_scratch_folder
from runledger.sources.files import file_stream_reader
from runledger.streaming.jobs import StreamingJob

NUM_REPLAY_BATCHES = 3

# A row group cannot be split across tasks. Small row groups keep all cores busy when a batch has only a few files.
_PARQUET_WRITE_OPTIONS = {
    "parquet.block.size": 1024**2,
    "parquet.enable.dictionary": False,
}


class Replay:
    """Delivers every row of a table to `stream`, in batches ordered by the integer column `order_col`.

    Use as a context manager: the replayed copy and the `checkpoint` are scratch data and are deleted on exit.
    """

    def __init__(
        self, rows: DataFrame, order_col: Column, num_batches: int = NUM_REPLAY_BATCHES
    ):
        self._rows = rows
        self._order = order_col
        self._instalments = num_batches
        self._scratch = create_scratch_folder(rows.sparkSession, "replay")
        self._delivered = self._scratch.new_folder("delivered")
        self.checkpoint = self._scratch.new_folder("checkpoint").path
        self.stream = (
            file_stream_reader(rows.sparkSession)
            .schema(rows.schema)
            .parquet(self._delivered.path)
        )

    def __enter__(self) -> Replay:
        return self

    def __exit__(self, *error: object) -> None:
        self._scratch.remove()

    def deliveries(self) -> Iterator[int]:
        """Stage all batches in one pass, then deliver one per iteration and yield its index."""
        quantiles = lit(
            [index / self._instalments for index in range(1, self._instalments + 1)]
        )
        bounds = (
            self._rows.agg(percentile_approx(self._order, quantiles, 100)).first()[0]
            or []
        )
        batch_col = sum(
            (
                when(self._order > bound, 1).otherwise(0)
                for bound in sorted(set(bounds))[:-1]
            ),
            lit(0),
        )
        staging_dir = self._scratch / "waiting"
        batched_df = self._rows.withColumn("instalment", batch_col)
        batched_df.write.options(**_PARQUET_WRITE_OPTIONS).partitionBy(
            "instalment"
        ).parquet(staging_dir.path)
        for index in range(max(len(set(bounds)), 1)):
            if (batch_dir := staging_dir / f"instalment={index}").exists():
                batch_dir.rename(self._delivered / str(index))
            yield index

    def run(self, job: StreamingJob, stream: DataFrame | None = None) -> None:
        """Run `job` on each batch. The job stops between batches and resumes from its checkpoint."""
        for _ in self.deliveries():
            job.catch_up(self.stream if stream is None else stream, self.checkpoint)


def replay(job: StreamingJob, rows: DataFrame, order_col: Column | None = None) -> None:
    """Replay a full table through `job`, ordered by message offset by default."""
    with Replay(rows, col("msg_offset") if order_col is None else order_col) as feed:
        feed.run(job)
