"""Expressions shared by all operators. String arguments are SQL expressions."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, expr


def sql_text(text: str) -> str:
    """Quote `text` as a SQL string literal, also escaping Spark's `${variable}` substitution."""
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{") + "'"
    )


def sql_list(values: Iterable[str]) -> str:
    """Format strings as comma-separated SQL literals, for `IN (...)` or `array(...)`."""
    return ", ".join(map(sql_text, values))


def named(**expressions: str | Column) -> list[Column]:
    """Alias each expression with its keyword, for use in `select` or `agg`."""
    return [
        expr(f"{value} AS `{name}`") if isinstance(value, str) else value.alias(name)
        for name, value in expressions.items()
    ]


def evaluate_once(column: Column) -> Column:
    """Prevent the optimizer from inlining `column` into downstream filters and lambdas, which would recompute it."""
    return explode(array(column))


def share_pct(part: str, total: str) -> Column:
    """Return `part` as a percentage of `total`, or null if `total` is zero or null."""
    return expr(f"try_divide(100D * ({part}), {total})")


def recode(value: str, mapping: Mapping[str, str]) -> Column:
    """Look up `value` in `mapping`, returning null if there is no match."""
    cases = " ".join(
        f"WHEN {sql_text(key)} THEN {sql_text(replacement)}"
        for key, replacement in mapping.items()
    )
    return expr(f"CASE {value} {cases} END")


def base_name(path: str = "path") -> Column:
    """Return the part of the path after the last slash."""
    return expr(f"substring_index({path}, '/', -1)")


def file_path(template: str, *names: str) -> Column:
    """Build a relative path by substituting a name for each `%s`. Slashes are escaped, so names can't add directories."""
    escaped = ", ".join(
        f"replace(replace({name}, '%2', '%252'), '/', '%2F')" for name in names
    )
    return expr(f"format_string({sql_text(template)}, {escaped})")
