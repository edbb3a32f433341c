"""Reference SQL of the jobs, to check them against an independent SQL engine.

Each ``sql/<name>.sql`` states, in plain SQL over views named like the
warehouse tables, what the job ``name`` returns.  The statements avoid
engine-specific extensions beyond common list and JSON functions.
"""

from __future__ import annotations

from importlib import resources

# Jobs whose result another job's statement already states.
SAME_AS = {
    "upsert_institution_day": "institution_detail_day",
    "sink_jdbc_upsert": "institution_detail_day",
}


def names() -> list[str]:
    folder = resources.files("classpulse.plans").joinpath("sql")
    own = sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
    return sorted(own + list(SAME_AS))


def reference_sql(name: str) -> str:
    """The statement stating what job ``name`` returns."""
    file = SAME_AS.get(name, name) + ".sql"
    return resources.files("classpulse.plans").joinpath("sql", file).read_text(encoding="utf-8")
