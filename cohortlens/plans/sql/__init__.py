"""Reference SQL for the reports, in the direct (unoptimised) formulation.

Each ``<report>.sql`` states what a report returns in plain SQL over the raw
tables registered as views under their own names, with the default
parameters. The test suite runs them in DuckDB to check the Spark plans, which
are restructured for scale and so benefit from an independent statement.
"""

from __future__ import annotations

import re
from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL text of a report; ``{other}`` in it stands for the statement of another one."""
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text()
    return re.sub(r"\{([a-z_]{4,})\}", lambda other: reference_sql(other[1]), text)


def available() -> list[str]:
    """Names of the reports that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))


# Reports whose result another reference statement states: the batch merges and the
# streams maintain exactly what the one-shot statement computes over the whole table.
SHARED = {
    "upsert_post_latest_metrics": "post_latest_metrics",
    "stream_post_latest_metrics": "post_latest_metrics",
    "upsert_account_latest": "account_latest",
    "stream_daily_active_users": "daily_active_users",
    "refresh_daily_activity": "user_daily_activity",
    "refresh_rolling_active_users": "rolling_active_users",
    "stream_user_daily_activity": "user_daily_activity",
    "stream_first_response": "first_response",
    "stream_app_events_to_table": "ingest_app_events",
}


def checked_reports() -> dict[str, str]:
    """Report name -> name of the reference statement that states its result."""
    names = set(available())
    direct = {name: name for name in names if name not in set(SHARED.values())
              or name in {"user_daily_activity", "first_response", "ingest_app_events",
                                                 "rolling_active_users"}}
    return {**direct, **{r: s for r, s in SHARED.items() if s in names}}
