"""Strict parsing of untrusted JSON with `from_json`.

On its own, `from_json` ignores trailing content after the first value, and a field read as a string
doesn't distinguish 5 from "5". The variant type does, but it rejects duplicate keys. So `document`
prefixes every JSON string, including keys, with a marker. Each value is then represented as a
*token*: the prefixed content of a string, or the JSON text of any other value.
"""

from collections.abc import Iterable

from wardlens.functions.columns import literal
from wardlens.functions.csv_text import parse_plain_number

_STRING_MARKER = "_"
_STRING = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


def document(text: str) -> str:
    """Parse the text into a token, returning null unless it is exactly one valid JSON value.

    The text is parsed as the first of two array elements. The second is a sentinel string without
    the marker, which the input cannot forge. It is only in that position if the input has no
    trailing content.
    """
    marked = f"""regexp_replace({text}, {literal(_STRING)}, '"{_STRING_MARKER}$1')"""
    parsed = f"""from_json(concat('[', {marked}, ',"end"]'), 'array<string>', {_STRICT_JSON_OPTIONS})"""
    return f"transform(array({parsed}), pair -> if(get(pair, 1) = 'end', pair[0], NULL))[0]"


def is_object(token: str) -> str:
    """Check whether the token is a JSON object."""
    return f"startswith({token}, '{{')"


def elements(token: str) -> str:
    """Parse a JSON array into its element tokens, returning null for non-arrays."""
    return f"from_json(if(startswith({token}, '['), {token}, NULL), 'array<string>', {_STRICT_JSON_OPTIONS})"


def parse_entries(token: str, keys: Iterable[str]) -> str:
    """Parse the given keys of a JSON object into a struct of tokens for `get_entry`.

    Return null for non-objects. Keys must match exactly, and duplicate keys use the last value.
    """
    schema = ", ".join(f"{_STRING_MARKER}{key} string" for key in keys)
    return f"from_json(if({is_object(token)}, {token}, NULL), '{schema}', {_STRICT_JSON_OPTIONS})"


def get_entry(parsed_entries: str, key: str) -> str:
    """Return the token for `key` from the result of `parse_entries`."""
    return f"{parsed_entries}.{_STRING_MARKER}{key}"


def as_text(token: str) -> str:
    """Return the content of a JSON string, or null for any other token."""
    return f"if(startswith({token}, '{_STRING_MARKER}'), substr({token}, 2), NULL)"


def as_number(token: str) -> str:
    """Convert a JSON number, plain numeric string or boolean (1 or 0) to a double; else null."""
    return (
        f"CASE WHEN startswith({token}, '{_STRING_MARKER}') THEN {parse_plain_number(f'substr({token}, 2)')} "
        f"WHEN {token} = 'true' THEN 1D WHEN {token} = 'false' THEN 0D "
        f"ELSE try_cast({token} AS DOUBLE) END"
    )
