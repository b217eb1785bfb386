"""Parse one CSV line held in a text column.

A line is comma-separated; a field may be enclosed in double quotes, inside
which commas are data and a doubled quote stands for one quote.  Each field
is an optional quoted part followed by unquoted text up to the next comma, so
malformed quoting never drops characters: such a field keeps its raw text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: One field per match: a comma, then the field text; the line gets a comma in front,
#: so that no match is empty and an empty first field counts.  The
#: quoted part is written as an unrolled loop (runs of non-quotes separated by
#: doubled quotes), which avoids per-character backtracking.
FIELD_PATTERN = r',((?:"[^"]*(?:""[^"]*)*")?[^,]*)'

#: A field that is exactly one quoted string.
QUOTED_PATTERN = r'^"([^"]*(?:""[^"]*)*)"$'


def csv_fields(line: Column) -> Column:
    """The raw fields of a line, quotes still in place; an empty line has one empty field."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)


def unquote(field: Column) -> Column:
    """Strip enclosing quotes and undouble inner quotes; other text is unchanged."""
    inner = F.regexp_extract(field, QUOTED_PATTERN, 1)
    return F.when(field.rlike(QUOTED_PATTERN), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)
