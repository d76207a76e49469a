"""Expressions for splitting raw CSV lines and parsing their cells into typed values.

A field either contains no quotes or is fully quoted, with embedded quotes doubled. Spark's CSV
reader silently repairs malformed quoting, and its casts accept values such as 1e3 or 2025-1-2.
These expressions reject both, so that malformed lines and cells can be reported.
"""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegralType,
    StringType,
    TimestampType,
)

from wardlens.functions.columns import literal

# Cell values that are treated as null.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "None",
    "#N/A",
    "<NA>",
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_UNQUOTED_TEXT = r'[^",]*+'
_FIELD = f'(?>"{_QUOTED_TEXT}"|{_UNQUOTED_TEXT})'
_LINE = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_TEXT_BEFORE_COMMA = f'"?+((?<="){_QUOTED_TEXT}|{_UNQUOTED_TEXT})"?+,'

_NUMBER = r"\A *+[+-]?[0-9]++(?:\.[0-9]++)? *+\z"
_WHOLE_NUMBER = r"\A *+[+-]?[0-9]++(?:\.0++)? *+\z"
_INTEGER = r"\A *+[+-]?[0-9]++ *+\z"
_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_DOUBLE = r"\A *+[+-]?[0-9]++(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)? *+\z"
_LOCAL_TIME = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]++)?"
)
_TIME = rf"{_LOCAL_TIME}(?:Z| UTC|[+-][0-9]{{2}}(?::?[0-9]{{2}})?)?\z"


def has_valid_quoting(line: str) -> str:
    """Check whether the line follows the CSV quoting rules."""
    return f"""(NOT contains({line}, '"') OR {line} RLIKE {literal(_LINE)})"""


def split_fields(line: str) -> str:
    """Split a well-formed line into fields, stripping outer quotes. Inner quotes stay escaped."""
    regex_split = (
        f"regexp_extract_all(concat({line}, ','), {literal(_TEXT_BEFORE_COMMA)}, 1)"
    )
    return f"""if(contains({line}, '"'), {regex_split}, split({line}, ','))"""


def unescape(field: str) -> str:
    """Unescape the doubled quotes in a field."""
    return f"""replace({field}, '""', '"')"""


def null_if_missing(cell: str) -> str:
    """Return the cell's text, or null if it is one of `NULL_MARKERS`."""
    return (
        f"if(find_in_set({cell}, {literal(','.join(NULL_MARKERS))}) > 0, NULL, {cell})"
    )


def parse_as(cell: str, data_type: DataType) -> str:
    """Parse the cell as `data_type`, returning null if parsing fails.

    Integers may be written as 3.0. Decimals are rounded to their scale, ties away from zero, and
    must then fit their precision. Dates must be valid yyyy-MM-dd calendar dates. Timestamps follow
    ISO 8601 and default to UTC if they have no offset. Only doubles may have an exponent.
    """
    if isinstance(data_type, StringType):
        return cell
    if isinstance(data_type, DateType):
        pattern, text = _DATE, cell
    elif isinstance(data_type, IntegralType):
        pattern = _WHOLE_NUMBER
        text = f"substring_index({cell}, '.', 1)"
    elif isinstance(data_type, DecimalType):
        pattern, text = _NUMBER, cell
    elif isinstance(data_type, DoubleType):
        pattern, text = _DOUBLE, cell
    elif isinstance(data_type, TimestampType):
        pattern = _TIME
        text = f"regexp_replace({cell}, {literal(_LOCAL_TIME + '$')}, '$0Z')"
    else:
        raise TypeError(
            f"There is no rule for reading {data_type.simpleString()} from CSV"
        )
    return f"if({cell} RLIKE {literal(pattern)}, try_cast({text} AS {data_type.simpleString()}), NULL)"


def parse_plain_number(cell: str) -> str:
    """Parse a number without an exponent as a double, returning null for anything else."""
    return f"if({cell} RLIKE {literal(_NUMBER)}, try_cast({cell} AS DOUBLE), NULL)"


def type_inference_counts(cell: str) -> dict[str, str]:
    """Build aggregates that count a column's non-null, numeric and 64-bit integer cells."""
    parsed_integer = (
        f"try_cast(if({cell} RLIKE {literal(_INTEGER)}, {cell}, NULL) AS BIGINT)"
    )
    return {
        "present": f"count({cell})",
        "numbers": f"count_if({cell} RLIKE {literal(_NUMBER)})",
        "integers": f"count({parsed_integer})",
    }


def inferred_type(rows: str, present: str, numbers: str, integers: str) -> str:
    """Infer a column's narrowest type (bigint, double or string) from its `type_inference_counts`.

    An integer column with missing values is inferred as double, as in tools without nullable ints.
    """
    return (
        f"CASE WHEN {rows} = 0 OR {numbers} < {present} THEN 'string' "
        f"WHEN {integers} = {rows} THEN 'bigint' ELSE 'double' END"
    )
