"""Reference SQL for the jobs whose results plain SQL can state.

Each ``sql/<job>.sql`` file computes what the job of the same name returns,
written for DuckDB over the same tables registered as views under their names.
The tests compare every job with its file.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    folder = resources.files("sourcehealth") / "sql"
    out = {}
    for entry in sorted(folder.iterdir(), key=lambda p: p.name):
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return out
