"""Split CSV lines with a variable number of fields.

``from_csv`` requires a fixed schema, drops spaces after a closing quote and unescapes doubled
backslashes, whereas the bronze layer must preserve raw field values.

Upstream sources mix two ways of escaping a quote inside a quoted field. Input is first parsed with
backslash escapes; malformed lines are then reparsed with doubled quotes. Both patterns match one
field with its leading comma and never backtrack, so very long lines are safe.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    transform,
    when,
)

BACKSLASH_QUOTED = r'(?:[^"]++|(?<=\\)")*+'
DOUBLED_QUOTED = r'(?:[^"]++|"")*+'


def split_backslash_quoted(line: Column) -> Column:
    """Split a line that escapes quotes as ``\\"``.

    A field with text after its closing quote is left unchanged.
    """
    quoted_field_pattern = rf'\A"({BACKSLASH_QUOTED})"?\z'

    def unquote(field: Column) -> Column:
        unescaped = replace(
            regexp_extract(field, quoted_field_pattern, 1), lit('\\"'), lit('"')
        )
        return when(field.rlike(quoted_field_pattern), unescaped).otherwise(field)

    return _split(line, BACKSLASH_QUOTED, unquote)


def split_double_quoted(line: Column) -> Column:
    """Split a line that escapes quotes as ``""``.

    Text after a closing quote is appended to the field.
    """
    quoted_field_pattern = rf'(?s)\A"({DOUBLED_QUOTED})"?(.*)'

    def unquote(field: Column) -> Column:
        unescaped = replace(
            regexp_extract(field, quoted_field_pattern, 1), lit('""'), lit('"')
        )
        return concat(unescaped, regexp_extract(field, quoted_field_pattern, 2))

    return _split(line, DOUBLED_QUOTED, unquote)


def has_multiple_records(line: Column) -> Column:
    """Check whether more text follows a line break outside of double-quoted fields."""
    field_pattern = rf',(?:"{DOUBLED_QUOTED})?+[^,\r\n]*+'
    return concat(lit(","), line).rlike(rf"(?s)\A(?:{field_pattern})*+[\r\n]++.")


def _split(
    line: Column, quoted_pattern: str, unquote: Callable[[Column], Column]
) -> Column:
    fields = regexp_extract_all(
        concat(lit(","), line), lit(f',((?:"{quoted_pattern})?+[^,]*+)'), 1
    )
    return transform(
        fields,
        lambda field: when(field.startswith('"'), unquote(field)).otherwise(field),
    )
