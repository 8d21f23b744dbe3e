"""Reference SQL for the jobs whose result SQL can state, one file per job.

Each file is DuckDB SQL over the tables registered as views under their own
names (``subscribers``, ``subscriber_updates``, ``churn_scores``). Tests run a
job and its file over the same small tables and compare the rows.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name to SQL text, for every ``.sql`` file in this package."""
    out = {}
    for item in sorted(resources.files(__name__).iterdir(), key=lambda p: p.name):
        if item.name.endswith(".sql"):
            out[item.name[:-4]] = item.read_text()
    return out
