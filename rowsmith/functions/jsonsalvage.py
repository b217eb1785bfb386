"""Pull a JSON list of records out of free text.

A text is accepted if, apart from outer white space, it is exactly one JSON
array under strict RFC 8259; otherwise the span from its first '[' to its
last ']' is tried the same way; otherwise it is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strict_array_length(text: Column) -> Column:
    """Element count when ``text`` is exactly one strict JSON array, else null.

    Wrapping the text in brackets turns trailing content ("[1] junk",
    "[1] [2]") into a syntax error, so only a single value survives.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    outer = F.try_variant_get(wrapped, "$", "array<variant>")
    inner = F.try_variant_get(wrapped, "$[0]", "array<variant>")
    return F.when((F.array_size(outer) == 1) & inner.isNotNull(), F.array_size(inner))


def bracket_span(text: Column) -> Column:
    """Text from the first '[' to the last ']', or null when there is none."""
    span = F.regexp_extract(text, r"(?s)\[.*\]", 0)
    return F.when(span != "", span)


def salvage_records(text: Column) -> Column:
    """struct(status, records, json): the parsed array and how it was found.

    ``status`` is ``parsed`` or ``rejected``; ``records`` is the array length,
    0 when rejected; ``json`` is the accepted array text.
    """
    whole = strict_array_length(text)
    span = bracket_span(text)
    part = strict_array_length(span)
    n = F.coalesce(whole, part)
    accepted = F.when(whole.isNotNull(), text).when(part.isNotNull(), span)
    return F.struct(
        F.when(n.isNotNull(), F.lit("parsed")).otherwise(F.lit("rejected")).alias("status"),
        F.coalesce(n, F.lit(0)).cast("int").alias("records"),
        accepted.alias("json"),
    )
