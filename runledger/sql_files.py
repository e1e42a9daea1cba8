"""Plain SQL, in DuckDB's dialect, that states what the queries return. The tests compare the two.

Each package keeps its statements in its `sql` folder. `${name}` stands for the shared step of that name in
`runledger/sql`, such as the parsed topic.
"""

from importlib.resources import files
from importlib.resources.abc import Traversable
from string import Template


def load_sql_statements(package: str) -> dict[str, str]:
    """A package's statements by name, each complete in itself."""
    entries = (files(package) / "sql").iterdir()
    return {
        entry.name.removesuffix(".sql"): _expand_template(entry)
        for entry in entries
        if entry.is_file()
    }


def _expand_template(file: Traversable) -> str:
    template = Template(file.read_text(encoding="utf-8"))
    steps = files("runledger") / "sql"
    used = {
        name: _expand_template(steps / f"{name}.sql")
        for name in template.get_identifiers()
    }
    return template.safe_substitute(
        {name: f"(\n{step})" for name, step in used.items()}
    )
