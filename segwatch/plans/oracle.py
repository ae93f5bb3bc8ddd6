"""DuckDB statements of what the jobs return, kept beside the jobs as .sql files.

Each file ``sql/<job>.sql`` states the job's result over the archived tables
(registered as views ``radar_messages``, ``result_messages``, ``fine_bands``)
in plain SQL, so the Spark plans can be checked against an independent engine.
"""

from __future__ import annotations

from importlib import resources


def oracle_statements() -> dict[str, str]:
    folder = resources.files("segwatch.plans") / "sql"
    out = {}
    for item in sorted(folder.iterdir(), key=lambda p: p.name):
        if item.name.endswith(".sql") and not item.name.startswith("_"):
            out[item.name[: -len(".sql")]] = item.read_text(encoding="utf-8")
    return out
