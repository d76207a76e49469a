"""Building blocks for writing expressions as SQL text."""

import re
from collections.abc import Collection, Iterable, Mapping
from datetime import date
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import expr

Value = str | int | float | Decimal | date | None


def named_columns(**expressions: str) -> list[Column]:
    """One column per keyword, for `select` and `agg`."""
    return [expr(f"{sql} AS {identifier(name)}") for name, sql in expressions.items()]


def identifier(name: str) -> str:
    """A column or table name, quoted so that it may hold any character."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: Value) -> str:
    """A constant. Text may come from data: it is escaped, also against `${...}` substitution."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + re.sub(r"([\\'{])", r"\\\1", value) + "'"
    if isinstance(value, float):
        return f"double('{float(value)}')"
    if isinstance(value, Decimal):
        return f"{value:f}BD"
    if isinstance(value, date):
        return f"DATE'{value.isoformat()}'"
    return str(value)


def sql_literals(values: Iterable[Value]) -> str:
    """Constants separated by commas."""
    return ", ".join(map(literal, values))


def is_in(column: str, values: Iterable[Value]) -> str:
    """Whether the column equals one of the values."""
    listed = sql_literals(values)
    return f"{column} IN ({listed})" if listed else "false"


def is_in_null_safe(column: str, values: Collection[Value]) -> str:
    """Like `one_of`, but null matches a None among the values."""
    or_null = f" OR {column} IS NULL" * (None in values)
    return f"({is_in(column, sorted(set(values) - {None}))}{or_null})"


def lookup(table: Mapping[str, Value], key: str, default: Value = None) -> str:
    """The value that a constant table holds for `key`. Earlier entries are found sooner."""
    if not table:
        return literal(default)
    entries = sql_literals(item for entry in table.items() for item in entry)
    return f"coalesce(try_element_at(map({entries}), {key}), {literal(default)})"


def record(**fields: str) -> str:
    """A struct with one field per keyword."""
    return "named_struct({})".format(
        ", ".join(f"'{name}', {sql}" for name, sql in fields.items())
    )


def violates_rule(rule: str) -> str:
    """True unless the rule holds. A rule that meets a null doesn't hold."""
    return f"(({rule}) IS NOT TRUE)"


def violated_rules(rules: Mapping[str, str]) -> str:
    """The names of the rules that don't hold, in order. Names must not contain commas."""
    names = ", ".join(
        f"if({rule}, NULL, {literal(name)})" for name, rule in rules.items()
    )
    # Unlike array_compact, these functions stay inside whole-stage code generation.
    return f"array_remove(split(concat_ws(',', {names}), ','), '')"


def all_not_null(columns: Iterable[str]) -> str:
    """Whether every one of the columns has a value."""
    return "(" + " AND ".join(f"{column} IS NOT NULL" for column in columns) + ")"


def null_count(columns: Iterable[str]) -> str:
    """How many of the columns are null in a row."""
    return "(" + " + ".join(f"int({column} IS NULL)" for column in columns) + ")"


def evaluate_once(expression: str) -> str:
    """Evaluate a costly expression once per row. Allowed once per `select`, at the top level.

    The optimizer copies an ordinary column's expression into every filter on that column. It can't
    do so with the output of a generator.
    """
    return f"explode(array({expression}))"
