"""Version ranges encoded in folder names, so readers can prune folders without listing their files."""

import re
from collections.abc import Iterable

_VERSION_RANGE_PATTERN = re.compile(r"/v(\d+)-v(\d+)-(?:\w+-)?[0-9a-f]{32}$")


def single_version_range(version: int | None) -> range | None:
    """Return a range containing only `version`, or None (all versions) if `version` is None."""
    return None if version is None else range(version, version + 1)


def format_version_range_label(min_version: int, max_version: int) -> str:
    return f"v{min_version}-v{max_version}-"


def merge_version_range_labels(folders: Iterable[str]) -> str:
    """Return a label covering the version ranges of all the folders, or an empty string if any is unknown."""
    bounds = [_parse_version_range(folder) for folder in folders]
    if not bounds or None in bounds:
        return ""
    return format_version_range_label(
        min(first for first, _ in bounds), max(last for _, last in bounds)
    )


def may_contain_versions(folder: str, versions: range) -> bool:
    bounds = _parse_version_range(folder)
    return bounds is None or (bounds[0] < versions.stop and bounds[1] >= versions.start)


def _parse_version_range(folder: str) -> tuple[int, int] | None:
    match = _VERSION_RANGE_PATTERN.search(folder)
    return (int(match[1]), int(match[2])) if match else None
