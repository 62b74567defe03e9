"""DuckDB statements that state what some jobs return, over the input tables registered as
views under their names. Tests run them next to the Spark jobs and compare the rows."""

from __future__ import annotations

from importlib import resources


def statements() -> dict[str, str]:
    """Statement text by job name, one ``<name>.sql`` file each."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text()
    return dict(sorted(out.items()))
