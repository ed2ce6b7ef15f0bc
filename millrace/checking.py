"""Unoptimised reference SQL that defines each job's expected output. The tests run it in DuckDB as an oracle."""

from __future__ import annotations

import inspect
from pathlib import Path
from string import Template

from millrace.registry import Job

_SUFFIX = ".duckdb.sql"


def load_oracle_sql(job: Job) -> str | None:
    """Load the reference query for a job with its default arguments, or return None for an approximate job.

    The query is read from `sql/<job name>.duckdb.sql` next to the job's module. Each `$name` placeholder expands to
    the library query of that name.
    """
    path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}{_SUFFIX}"
    return _render_sql_template(path) if path.exists() else None


def _render_sql_template(path: Path) -> str:
    template = Template(path.read_text(encoding="utf-8"))
    package_dir = Path(__file__).parent
    sql_paths = {
        name: next(package_dir.glob(f"*/sql/{name}{_SUFFIX}"))
        for name in template.get_identifiers()
    }
    return template.substitute(
        {
            name: f"({_render_sql_template(sql_path)})"
            for name, sql_path in sql_paths.items()
        }
    )
