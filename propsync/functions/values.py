"""Column expressions that turn source JSON text into typed values.

Records arrive as ``map<string,string>``: strings without quotes, numbers and booleans as
written.  These expressions convert that text to a column's type the way the target
database does, and name the rule a value breaks when it does not fit.  Everything is a
built-in expression, so conversion stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..spec import ColumnSpec

# A JSON number, optionally padded with blanks.
NUMBER_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
# A calendar date.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# An ISO-8601 timestamp: date, 'T' or blank, time with optional seconds and fraction, optional zone.
TIMESTAMP_PATTERN = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)"
    r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$"
)
# The same with seconds and in UTC, as sources mostly send it; Spark's own cast reads it.
UTC_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|\+00:?00)\z"


def parse_instant(text: Column) -> Column:
    """ISO-8601 text to a ``timestamp_ntz`` holding UTC; the offset is applied.

    Independent of the session time zone.  Text without a zone counts as UTC; text that is
    not a valid timestamp gives NULL.
    """
    ok = text.rlike(TIMESTAMP_PATTERN)
    date_part = F.regexp_extract(text, TIMESTAMP_PATTERN, 1)
    time_part = F.regexp_extract(text, TIMESTAMP_PATTERN, 2)
    zone = F.regexp_extract(text, TIMESTAMP_PATTERN, 5)
    local = F.concat_ws(" ", date_part, F.substring(time_part, 1, 15)).try_cast(T.TimestampNTZType())
    digits = F.regexp_replace(zone, "[^0-9]", "")
    hours = F.when(F.length(digits) >= 2, F.substring(digits, 1, 2).cast("int")).otherwise(F.lit(0))
    minutes = F.when(F.length(digits) == 4, F.substring(digits, 3, 2).cast("int")).otherwise(F.lit(0))
    sign = F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    offset_minutes = sign * (hours * 60 + minutes)
    shifted = local - F.make_dt_interval(F.lit(0), F.lit(0), offset_minutes)
    return F.when(text.rlike(UTC_PATTERN), text.try_cast(T.TimestampNTZType())).when(ok, shifted)


def _is_number(text: Column) -> Column:
    return text.rlike(NUMBER_PATTERN)


def typed_value(text: Column, col: ColumnSpec) -> Column:
    """Convert source text to the column's type; NULL when it does not parse or overflows.

    Strings longer than the limit whose excess is only blanks are cut to the limit.  Numbers
    round half away from zero to the column's scale.
    """
    dtype = col.data_type
    if isinstance(dtype, T.StringType):
        if col.max_length is None:
            return text
        n = col.max_length
        cut = (F.char_length(text) > n) & (F.char_length(F.rtrim(text)) <= n)
        return F.when(cut, F.substring(text, 1, n)).otherwise(text)
    if isinstance(dtype, T.IntegerType):
        whole = F.when(_is_number(text), F.trim(text).try_cast(T.DecimalType(38, 0)))
        return whole.try_cast(T.IntegerType())
    if isinstance(dtype, T.DecimalType):
        return F.when(_is_number(text), F.trim(text).try_cast(dtype))
    if isinstance(dtype, T.BooleanType):
        return F.when(text == "true", F.lit(True)).when(text == "false", F.lit(False)).otherwise(
            F.lit(None).cast(T.BooleanType())
        )
    if isinstance(dtype, T.DateType):
        return F.when(text.rlike(DATE_PATTERN), text.try_cast(T.DateType()))
    if isinstance(dtype, T.TimestampNTZType):
        return parse_instant(text)
    raise TypeError(f"no conversion for {dtype}")


def domain_rule(text: Column, col: ColumnSpec) -> Column:
    """The domain rule the text breaks for this column, or NULL when it fits.

    ``too_long``: more code points than the limit once trailing blanks are removed;
    ``unparseable``: not a value of the column's type; ``overflow``: a number that needs
    more digits than the column allows after rounding to its scale.
    """
    dtype = col.data_type
    present = text.isNotNull()
    if isinstance(dtype, T.StringType):
        if col.max_length is None:
            return F.lit(None).cast("string")
        return F.when(present & (F.char_length(F.rtrim(text)) > col.max_length), F.lit("too_long"))
    if isinstance(dtype, (T.IntegerType, T.DecimalType)):
        return (
            F.when(present & ~_is_number(text), F.lit("unparseable"))
            .when(present & typed_value(text, col).isNull(), F.lit("overflow"))
        )
    return F.when(present & typed_value(text, col).isNull(), F.lit("unparseable"))
