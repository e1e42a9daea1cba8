"""Tests for package layering and report documentation."""

import re
from pathlib import Path

import pytest

import runledger
from runledger.reports import reports

PACKAGE = Path(runledger.__file__).parent

# Each layer may import only from itself and the layers listed before it.
LAYERS = [
    *(
        "schema",
        "session",
        "filesystem",
        "sql_files",
        "functions",
        "plans",
        "operators",
        "store",
        "sources",
    ),
    *(
        "ingest",
        "lineage",
        "quality",
        "analytics",
        "models",
        "maintenance",
        "streaming",
    ),
    *("reports", "settings", "commands", "cli"),
]


@pytest.mark.parametrize("layer", LAYERS)
def test_layer_does_not_import_higher_layers(layer):
    modules = [*PACKAGE.glob(f"{layer}.py"), *PACKAGE.glob(f"{layer}/*.py")]
    imported_layers = {
        name
        for module in modules
        for name in re.findall(r"from runledger\.(\w+)", module.read_text())
    }
    assert modules and imported_layers <= set(LAYERS[: LAYERS.index(layer) + 1])


def test_every_report_has_docstring_and_readme_entry():
    readme = (PACKAGE.parent / "README.md").read_text(encoding="utf-8")
    assert [
        name
        for name, report in reports().items()
        if not report.__doc__ or f"`{name}`" not in readme
    ] == []
