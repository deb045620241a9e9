"""Reference DuckDB SQL that specifies each job's expected output, stored in the `sql` folders next to the jobs.

The SQL favors clarity over performance and shares no code with the operators. Tests compare the results of the
two. A file can declare dependencies on other files with a first line of the form `-- uses: a, b`.
"""

import re
from importlib.resources import files

_SQL_FOLDERS = (files("txlake.plans") / "sql", files("txlake.streaming") / "sql")


def has_specification(name: str) -> bool:
    """Return whether the job `name` has a SQL specification."""
    return any((folder / f"{name}.sql").is_file() for folder in _SQL_FOLDERS)


def _read_sql(name: str) -> str:
    for folder in _SQL_FOLDERS:
        if (folder / f"{name}.sql").is_file():
            return (folder / f"{name}.sql").read_text(encoding="utf-8")
    raise KeyError(f"No SQL specifies {name}.")


def _resolve_dependencies(name: str) -> list[str]:
    uses_match = re.match(r"-- uses: (.*)", _read_sql(name))
    dependencies = [
        dep
        for direct_dep in (uses_match[1].split(", ") if uses_match else [])
        for dep in _resolve_dependencies(direct_dep)
    ]
    return list(dict.fromkeys([*dependencies, name]))


def build_specification_sql(name: str) -> str:
    """Build a self-contained query over the lab's tables that returns the expected output of the job `name`."""
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{_read_sql(cte_name)})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
