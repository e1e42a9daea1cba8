"""Jobs configured from the deployment's settings. Each public method is a CLI command."""

import inspect
import json
import typing
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from runledger.filesystem import Location
from runledger.functions.times import parse_time
from runledger.ingest.backfill import backfill
from runledger.ingest.export import export_json_lines
from runledger.ingest.parsing import parse_messages
from runledger.ingest.validation import Rule, rule_impact, sql_rules, standard_rules
from runledger.lineage import history, lookups
from runledger.maintenance.compaction import compact, count_data_files
from runledger.maintenance.dedupe import deduplicate_records
from runledger.maintenance.lineage_upkeep import repair_lineage, sync_lineage
from runledger.maintenance.redrive import redrive
from runledger.maintenance.retraction import affected_runs, retract_release
from runledger.models import predictors
from runledger.models.effects import EffectsModel
from runledger.reports import reports
from runledger.schema import (
    CODE_COMMITS,
    LANDED_FILES,
    LINEAGE,
    LINEAGE_LOG,
    MESSAGES,
    RECORDS,
    SPEC_LIMITS,
)
from runledger.settings import Settings
from runledger.sources.files import read_folder, watch_folder
from runledger.sources.topics import open_topic
from runledger.store.commits import TableSet
from runledger.store.dataset import Store
from runledger.store.spans import single_version_range
from runledger.store.tables import Tables, read_plain
from runledger.streaming import filters, summaries
from runledger.streaming.consumer import Consumer, FileConsumer, get_resume_point
from runledger.streaming.jobs import StreamingJob, get_or_init_checkpoint_value
from runledger.streaming.late_records import LateRecordRouter
from runledger.streaming.publisher import Publisher

_MONITORS = {
    "reject-rates": summaries.RejectRates,
    "metric-windows": summaries.MetricWindows,
    "run-sessions": summaries.RunSessions,
    "latest-results": summaries.LatestResults,
    "cell-summary": summaries.CellSummary,
    "late-records": LateRecordRouter,
    "spec-alerts": filters.SpecAlerts,
    "drop-resends": filters.DeduplicationFilter,
}
_SCORERS = {
    "reject_risk_model": predictors.score_reject_risk,
    "metric_surrogate_model": predictors.predict_results,
}
# Checkpoint metadata key that stores a monitor's output path.
_OUTPUT_NOTE = "output"


class NotFound(Exception):
    """Raised when a lookup returns no rows."""


class Commands:
    """CLI commands. A method's parameters become the command's arguments, and its docstring the help text."""

    def __init__(self, spark: SparkSession, settings: Settings):
        self.spark = spark
        self.settings = settings
        self.store = Store(spark, settings.store, settings.shared_table)

    def publish(self, once: bool = False) -> None:
        """Stamp the files that land in the watched folder and send their records to the topic.

        Runs until stopped, or with --once until it has caught up.
        """
        settings = self.settings
        topic = open_topic(settings.topic)
        job = Publisher(
            self.spark,
            topic,
            settings.bad_lines,
            settings.git_sha,
            settings.run_id_digits,
        )
        checkpoint = settings.checkpoint(
            "publish", settings.watch_folder, settings.topic
        )
        self._run(
            job, watch_folder(self.spark, settings.watch_folder), checkpoint, once
        )

    def consume(self, once: bool = False, resume: bool = False) -> None:
        """Validate the topic's messages and store them with their lineage.

        Runs until stopped, or with --once until all available data is processed. A new checkpoint starts at the
        earliest offset, or with --resume at the offsets saved in the store.
        """
        checkpoint = self.settings.checkpoint(
            "consume", self.settings.topic, self.settings.store
        )
        should_resume = get_or_init_checkpoint_value(
            self.spark, checkpoint, "takes_over", resume
        )
        offsets, already_stored = (
            get_resume_point(self.store, checkpoint) if should_resume else (None, None)
        )
        messages = open_topic(self.settings.topic).stream(self.spark, offsets)
        self._run(self._consumer(already_stored), messages, checkpoint, once)

    def ingest(self, once: bool = False) -> None:
        """Stamp, validate and store the files that land in the watched folder, without a topic.

        Runs until stopped, or with --once until it has caught up.
        """
        settings = self.settings
        job = FileConsumer(self._consumer(), settings.git_sha, settings.run_id_digits)
        checkpoint = settings.checkpoint(
            "ingest", settings.watch_folder, settings.store
        )
        self._run(
            job, watch_folder(self.spark, settings.watch_folder), checkpoint, once
        )

    def backfill(self, messages: str | None = None) -> None:
        """Load all messages retained in the topic, or an archived table of --messages, in one batch job."""
        if messages:
            messages_df = read_plain(self.spark, MESSAGES, messages)
        else:
            messages_df = open_topic(self.settings.topic).read(self.spark)
        backfill(self.store, messages_df, self._rules(), self.settings.trigger_seconds)
        self._print_version()

    def monitor(
        self, name: str, output: str, set: Sequence[str] = (), once: bool = False
    ) -> None:
        """Continuously update a monitor's table at OUTPUT. With --once, process available data and show the table.

        NAME is reject-rates, metric-windows, run-sessions, latest-results, late-records, spec-alerts or
        drop-resends, which stream from the topic, or cell-summary, which streams from the store. Parameters, such
        as the window duration, are given as --set NAME=VALUE.
        """
        monitor_cls = _resolve_choice(_MONITORS, name, "monitor")
        limits = (
            [self._tables().spec_limits] if monitor_cls is filters.SpecAlerts else []
        )
        monitor = monitor_cls(
            self.spark, output, *limits, **_parse_job_parameters(monitor_cls, set)
        )
        if monitor_cls is summaries.LatestResults:
            monitor.load(self.store.snapshot())
        if monitor_cls is summaries.CellSummary:
            source = self.settings.store
            stream = self.store.follow(RECORDS)
            job = summaries.StoreFollower(self.store, monitor)
        else:
            source = self.settings.topic
            stream = open_topic(self.settings.topic).stream(self.spark)
            job = monitor
        checkpoint = self.settings.checkpoint(name, source, output)
        get_or_init_checkpoint_value(
            self.spark,
            checkpoint,
            _OUTPUT_NOTE,
            Location(self.spark, output).qualified(),
        )
        self._run(job, stream, checkpoint, once)
        monitor.read().show()

    def check(self) -> None:
        """Show the dataset's size, current version, sample rows and recent commits."""
        tables = self._tables()
        history.dataset_check(tables.records, tables.history).show(
            truncate=False, vertical=True
        )
        history.dataset_sample(tables.records).show(truncate=40)
        history.list_commits(tables.history).show(truncate=False)

    def run(self, run_id: str) -> None:
        """Print, as JSON lines, the dataset versions that a run contributed to."""
        _print_lookup_result(
            lookups.lookup_by_run(self._tables().lineage_around(run_id), run_id),
            f"run {run_id!r}",
        )

    def version(self, delta_version: int) -> None:
        """Print, as JSON lines, the runs that contributed to a dataset version."""
        lineage = self._tables().read(LINEAGE, single_version_range(delta_version))
        _print_lookup_result(
            lookups.lookup_by_version(lineage, delta_version),
            f"version {delta_version}",
        )

    def latest(self, limit: int = lookups.LATEST_ROWS) -> None:
        """Print, as JSON lines, the most recently recorded lineage rows."""
        _print_lookup_result(lookups.latest(self._tables().lineage, limit), "any run")

    def export(
        self,
        output: str,
        version: int | None = None,
        before: str | None = None,
        format: str = "messages",
    ) -> None:
        """Write a dataset snapshot to a new folder: the latest, at a --version, or from --before a time.

        The default format is JSON lines that a consumer can read. Any Spark output format is also accepted.
        """
        tables = self._tables()
        records = (
            tables.snapshot_before(parse_time(before))
            if before
            else tables.snapshot(version)
        )
        if format == "messages":
            export_json_lines(records, output)
        else:
            records.write.format(format).save(output)

    def reports(self) -> None:
        """List the reports with their parameters."""
        for name, report in reports().items():
            parameters = " ".join(
                f"{key}={value.default}" for key, value in _parameters(report).items()
            )
            print(f"{name} {parameters}".rstrip() + f"\n    {inspect.getdoc(report)}")

    def report(
        self, name: str, set: Sequence[str] = (), output: str | None = None
    ) -> None:
        """Run a report without modifying the store. Shows the first rows, or writes all rows to --output.

        Parameters are given as --set NAME=VALUE. The store may also be a folder of plain Parquet tables.
        """
        report = _resolve_choice(reports(), name, "report")
        _write_or_show(
            report(self.spark, self._tables(), **_parse_job_parameters(report, set)),
            output,
        )

    def score(self, name: str, model_dir: str, output: str | None = None) -> None:
        """Score the topic's messages with a saved model.

        NAME is the report that saved it to MODEL_DIR: reject_risk_model or metric_surrogate_model.
        """
        scorer = _resolve_choice(_SCORERS, name, "model")
        _write_or_show(
            scorer(EffectsModel.load(self.spark, model_dir), self._tables().messages),
            output,
        )

    def try_rules(self) -> None:
        """Dry-run validation on the topic: show what each rule would reject with the given bounds and --rules."""
        rules = self._rules()
        rule_impact(parse_messages(self._tables().messages), rules).show(
            len(rules), truncate=False
        )

    def redrive(self, output: str | None = None) -> None:
        """Revalidate the dead letters with the given bounds and --rules, and store those that now pass."""
        _write_or_print_changes(redrive(self.store, self._rules()), output)

    def retract(self, tool: str, tool_version: str, output: str | None = None) -> None:
        """Retract a tool release's results in a new dataset version, and report the affected runs."""
        _write_or_print_changes(
            affected_runs(self.store, retract_release(self.store, tool, tool_version)),
            output,
        )

    def dedupe(self, output: str) -> None:
        """Deduplicate replayed and resent records and write the resulting dataset to a new folder."""
        deduplicate_records(self._tables().records).write.parquet(output)

    def repair_lineage(self, output: str | None = None) -> None:
        """Reconcile lineage with the dataset, and report the changes."""
        _write_or_print_changes(repair_lineage(self.store), output)

    def sync_lineage(self, log: str, output: str | None = None) -> None:
        """Merge an external lineage log, a Parquet table, into the store's lineage."""
        _write_or_print_changes(
            sync_lineage(self.store, read_plain(self.spark, LINEAGE_LOG, log)), output
        )

    def compact(self) -> None:
        """Compact the store's small files. A running consumer does this automatically."""
        files_before = count_data_files(self.store)
        compact(self.store)
        print(
            f"{files_before} record files before, {count_data_files(self.store)} after"
        )

    def share(self) -> None:
        """Rebuild the --shared-table as a few large files. Later commits keep it up to date."""
        if not self.store.shared_table:
            raise ValueError("name the table's folder with --shared-table")
        store = self.store.pinned()
        store.shared_table.renew(store, store.withdrawn_in().isNull())

    def unused(self) -> None:
        """List the folders that the store, the publisher and the monitors no longer need. Nothing is deleted."""
        checkpoints = Location(self.spark, self.settings.checkpoints)
        metadata_files = (
            checkpoints / f"{name}/{_OUTPUT_NOTE}.json"
            for name in checkpoints.children()
        )
        outputs = {
            self.settings.bad_lines,
            *(file.read_json() for file in metadata_files if file.exists()),
        }
        stores = [
            self.store,
            self.store.shared_table,
            *(TableSet(self.spark, path, {}) for path in sorted(outputs)),
        ]
        for store in filter(None, stores):
            for path in store.unused_folders():
                print(path)

    def adopt(self, folder: str) -> None:
        """Initialize an empty store from the Parquet tables in a folder, without copying them."""
        paths = Tables(self.spark, folder).plain_paths()
        if not paths:
            raise ValueError(f"there are no tables in {folder}")
        self.store.adopt(paths)
        self._print_version()

    def add_field(self, name: str, kind: str) -> None:
        """Add the message key NAME to the schema for future writes. KIND is text, number or boolean."""
        self.store.add_fields({name: kind})

    def _tables(self) -> Tables:
        spark, settings = self.spark, self.settings
        external_readers = {
            MESSAGES: partial(open_topic(settings.topic).read, spark),
            LANDED_FILES: partial(read_folder, spark, settings.watch_folder),
            SPEC_LIMITS: partial(read_plain, spark, SPEC_LIMITS, settings.spec_limits),
            CODE_COMMITS: partial(
                read_plain, spark, CODE_COMMITS, settings.code_commits
            ),
        }
        return Tables(spark, settings.store, external_readers)

    def _rules(self) -> list[Rule]:
        custom_rules = (
            Location(self.spark, self.settings.rules).read_json()
            if self.settings.rules
            else {}
        )
        return standard_rules(
            self.settings.lower_bound, self.settings.upper_bound
        ) + sql_rules(custom_rules)

    def _consumer(self, already_stored: DataFrame | None = None) -> Consumer:
        dlq_topic = (
            open_topic(self.settings.dead_letter_topic)
            if self.settings.dead_letter_topic
            else None
        )
        return Consumer(
            self.store,
            self._rules(),
            dlq_topic,
            already_stored,
            self.settings.compact_every,
        )

    def _run(
        self, job: StreamingJob, stream: DataFrame, checkpoint: str, once: bool
    ) -> None:
        job.run(stream, checkpoint, None if once else self.settings.trigger_seconds)

    def _print_version(self) -> None:
        print(f"latest version: {self.store.latest_version()}")


def _resolve_choice(choices: dict, name: str, label: str) -> typing.Any:
    if name not in choices:
        raise ValueError(
            f"there is no {label} {name!r}; choose from: {', '.join(choices) or 'none'}"
        )
    return choices[name]


def _parameters(job: Callable) -> dict[str, inspect.Parameter]:
    """Return the user-configurable parameters of a report or monitor: those with a default."""
    parameters = inspect.signature(job).parameters.values()
    return {
        parameter.name: parameter
        for parameter in parameters
        if parameter.default is not parameter.empty
    }


def _parse_job_parameters(
    job: Callable, assignments: Sequence[str]
) -> dict[str, typing.Any]:
    """Parse NAME=VALUE strings into keyword arguments of the types that the job declares."""
    kwargs = {}
    for name, _, raw_value in (assignment.partition("=") for assignment in assignments):
        kwargs[name] = value_type(_resolve_choice(_parameters(job), name, "parameter"))(
            raw_value
        )
    return kwargs


def value_type(parameter: inspect.Parameter) -> type:
    """Return a parameter's value or element type: int for `int | None`, str for `Sequence[str]`."""
    return (typing.get_args(parameter.annotation) or [parameter.annotation])[0]


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=40)


def _write_or_print_changes(changes: DataFrame, output: str | None) -> None:
    """Write or print a job's changes in full, because rerunning the job would not report them again."""
    if output:
        changes.write.parquet(output)
    else:
        for row in changes.toLocalIterator():
            print(json.dumps(row.asDict()))


def _print_lookup_result(result: DataFrame, subject: str) -> None:
    """Print a lookup's rows incrementally to avoid collecting a large result on the driver."""
    row = None
    for row in result.toLocalIterator():
        print(json.dumps(row.asDict()))
    if row is None:
        raise NotFound(f"no lineage for {subject}")
