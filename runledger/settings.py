"""Deployment settings. Each can be set through an environment variable, such as RUNLEDGER_STORE."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Mapping
from dataclasses import dataclass, field, fields
from typing import Any

from runledger.ingest.batching import TRIGGER_SECONDS
from runledger.ingest.stamping import RUN_ID_DIGITS
from runledger.ingest.validation import LOWER_BOUND, UPPER_BOUND
from runledger.schema import UNKNOWN_CODE_VERSION

ENVIRONMENT_PREFIX = "RUNLEDGER_"


def _setting(default: Any, description: str) -> Any:
    return field(default=default, metadata={"meaning": description})


@dataclass(frozen=True)
class Settings:
    """Relative paths resolve against Spark's default file system. On a cluster, all paths must be on shared storage."""

    watch_folder: str = _setting(
        "data/incoming", "folder in which simulation files land"
    )
    topic: str = _setting(
        "data/topic", "message topic: a folder, or kafka://host:port/name?partitions=N"
    )
    dead_letter_topic: str = _setting("", "topic that also gets the rejected messages")
    bad_lines: str = _setting(
        "data/bad_lines",
        "where the publisher lists its files and keeps their unusable lines",
    )
    store: str = _setting(
        "data/store", "folder of the dataset with its history, lineage and dead letters"
    )
    shared_table: str = _setting(
        "", "plain Parquet copy of the dataset that every commit keeps current"
    )
    checkpoints: str = _setting(
        "data/checkpoints", "folder in which streaming jobs keep their progress"
    )
    spec_limits: str = _setting(
        "data/spec_limits.parquet", "table of pass limits, for yield reports and alerts"
    )
    code_commits: str = _setting(
        "data/code_commits.parquet", "table of the publishing code's history"
    )
    git_sha: str = _setting(UNKNOWN_CODE_VERSION, "code version to stamp on records")
    run_id_digits: int = _setting(RUN_ID_DIGITS, "hex digits in a run id")
    trigger_seconds: int = _setting(TRIGGER_SECONDS, "time between micro-batches")
    lower_bound: float = _setting(LOWER_BOUND, "a valid value lies above this")
    upper_bound: float = _setting(UPPER_BOUND, "a valid value lies below this")
    rules: str = _setting(
        "",
        "JSON file of further rules, each an error and the SQL condition that causes it",
    )
    compact_every: int = _setting(
        240, "micro-batches after which the consumer merges small files; 0 for never"
    )
    master: str = _setting("", "Spark master, unless spark-submit names one")

    @classmethod
    def from_environment(cls, environment: Mapping[str, str] = os.environ) -> Settings:
        overrides = {
            setting: environment.get(ENVIRONMENT_PREFIX + setting.name.upper())
            for setting in fields(cls)
        }
        return cls(
            **{
                setting.name: type(setting.default)(value)
                for setting, value in overrides.items()
                if value
            }
        )

    def checkpoint(self, job: str, source: str, destination: str) -> str:
        """Return a job's checkpoint path. A new source or destination gets a new path and starts from the beginning."""
        digest = hashlib.sha256(
            f"{source.rstrip('/')}\n{destination.rstrip('/')}".encode()
        ).hexdigest()
        return f"{self.checkpoints}/{job}-{digest[:12]}"
