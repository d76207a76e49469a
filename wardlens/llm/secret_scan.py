"""Finding and redacting credentials, with a trigram index and built-in functions only.

Each rule's pattern becomes a Boolean query of trigrams. The index tells which documents satisfy it,
and the pattern runs on those alone. A rule without a mandatory trigram runs on every document.
The candidates travel to the texts as bitmaps of bounded size, so no text is ever shuffled.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_join,
    broadcast,
    coalesce,
    col,
    concat,
    element_at,
    expr,
    floor,
    get,
    greatest,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    zip_with,
)

from wardlens.functions.columns import identifier, named_columns
from wardlens.llm.array_columns import let, prefix_scan
from wardlens.llm.rows import with_row_struct
from wardlens.llm.tasks import materialize, spread, select_texts
from wardlens.llm.trigram_index import (
    DOCUMENT_BIT,
    SEGMENT,
    build_index,
    find_candidates,
)
from wardlens.llm.trigram_queries import ALWAYS, trigram_query

_EMPTY_SPANS = (
    "cast(array() AS array<struct<start: int, rule: int, end: int, kind: string>>)"
)
_PAGE_CHARS = 1024

# Segments this far apart share a bitmap. Past 16 million ids, that adds some false candidates.
_BITMAPS = 2**18


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret: the pattern's leftmost matches that don't overlap one another.

    A match is dropped if its `group` has fewer than `min_length` characters.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


# Assignments to telling names, cloud access key ids, and long hexadecimal keys.
BASE_RULES = (
    SecretRule(
        "assign",
        r"(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# The publicly documented shapes of further credentials.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
        r"(?:[A-Za-z0-9+/=\s]*-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    SecretRule("forge_token", r"(?<!\w)gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("chat_token", r"(?<!\w)xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("payment_key", r"(?<!\w)[sr]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("bearer", r"(?<!\w)Bearer [A-Za-z0-9._~+/=-]{20,}"),
    SecretRule("url_login", r"://[^\s/:@]+:[^\s/:@]+@"),
)

RULES = BASE_RULES + FORMAT_RULES


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """For every row: `doc_id` and its `spans` (`kind`, `start`, `end`).

    Places count code points from 0, and the end is exclusive. Spans are in order of start, then of
    rule; those of different rules may overlap. `index` is a stored `build_index` of the same rows.
    A null text has no spans. Each row is searched alone, whatever its id or other columns.
    """
    return _with_spans(select_texts(docs), rules, index).selectExpr(
        "row.doc_id",
        "transform(spans, span -> struct(span.kind, span.start, span.end)) AS spans",
    )


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    index: DataFrame | None = None,
    marker: str = "[REDACTED]",
) -> DataFrame:
    """All rows and columns, with each span, or run of overlapping spans, replaced by the marker."""
    text = col("row.text").cast("string")
    spans = col("spans")
    redacted = when(size(spans) > 0, _redact(text, spans, marker)).otherwise(text)
    columns = [
        redacted.alias(name) if name == "text" else col(f"row.{identifier(name)}")
        for name in docs.columns
    ]
    return _with_spans(docs, rules, index).select(*columns)


def _with_spans(
    docs: DataFrame, rules: Sequence[SecretRule], index: DataFrame | None
) -> DataFrame:
    """Each `row` beside its sorted `spans`."""
    queries = {
        f"rule_{number}": trigram_query(rule.pattern)
        for number, rule in enumerate(rules)
    }
    indexed = {name: query for name, query in queries.items() if query != ALWAYS}
    rows = with_row_struct(spread(docs)).selectExpr(
        "row", f"pmod({SEGMENT}, {_BITMAPS}) AS bitmap", f"{DOCUMENT_BIT} AS bit"
    )
    if indexed:
        candidates = find_candidates(
            build_index(docs) if index is None else index, indexed
        )
        bitmaps = candidates.groupBy(
            *named_columns(bitmap=f"pmod(segment, {_BITMAPS})")
        ).agg(*named_columns(**{name: f"bit_or({name})" for name in indexed}))
        rows = rows.join(broadcast(materialize(bitmaps)), "bitmap", "left")
    found = [expr(_EMPTY_SPANS)]
    for number, (name, rule) in enumerate(zip(queries, rules)):
        is_candidate = expr(f"({name} & bit) != 0" if name in indexed else "true")
        text = col("row.text").cast("string")
        matches = when(
            is_candidate,
            when(text.rlike(rule.pattern), _find_rule_spans(text, rule, number)),
        )
        found.append(coalesce(matches, expr(_EMPTY_SPANS)))
    return rows.select("row", sort_array(concat(*found)).alias("spans"))


def _find_rule_spans(text: Column, rule: SecretRule, number: int) -> Column:
    """A rule's spans. A match ends where the lengths of all matches and gaps so far add up to."""

    def lengths(pieces: Column) -> Column:
        return transform(pieces, lambda piece: F.length(piece))

    def group_lengths(group: int) -> Column:
        return lengths(regexp_extract_all(text, lit(rule.pattern), group))

    def span(end: Column, length: Column) -> Column:
        fields = {"start": end - length, "rule": number, "end": end, "kind": rule.kind}
        return struct(*(lit(value).alias(name) for name, value in fields.items()))

    def place(matched: Column) -> Column:
        gaps = F.slice(lengths(split(text, rule.pattern)), 1, size(matched))
        ends = prefix_scan(
            zip_with(gaps, matched, lambda gap, match: gap + match), operator.add
        )
        return zip_with(ends, matched, span)

    def if_long_enough(found: Column, length: Column) -> Column:
        return when(length >= rule.min_length, found)

    spans = let(group_lengths(0), place)
    if not rule.min_length:
        return spans
    return array_compact(zip_with(spans, group_lengths(rule.group), if_long_enough))


def _redact(text: Column, spans: Column, marker: str) -> Column:
    """Replace the spans. The text is cut into pages, as `substring` counts from its beginning."""

    def between(pages: Column, start: Column, end: Column) -> Column:
        numbers = sequence(
            *(floor(at / _PAGE_CHARS).cast("int") for at in (start, end))
        )
        stretch = array_join(transform(numbers, lambda number: get(pages, number)), "")
        return substring(stretch, start % _PAGE_CHARS + 1, end - start)

    def rewrite(pages: Column, reach: Column) -> Column:
        def up_to(span: Column, at: Column) -> Column:
            done = coalesce(get(reach, at - 1), lit(0))
            return when(span.start >= done, between(pages, done, span.start))

        rest = substr(text, element_at(reach, -1) + 1)
        return array_join(array_append(transform(spans, up_to), rest), marker)

    pages = regexp_extract_all(text, lit(f"(?s).{{1,{_PAGE_CHARS}}}"), 0)
    reach = prefix_scan(spans.getField("end"), greatest)
    return let(pages, lambda pages: let(reach, lambda reach: rewrite(pages, reach)))
