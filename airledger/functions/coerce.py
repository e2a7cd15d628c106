"""Lenient-but-exact coercion of text into the readings schema, and coordinate text parsing."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from .. import config
from .geo import float_text
from .timefns import folder_stamp


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


# ISO-8601 instant with seconds (optionally fractional) and a zone: 'Z' or a numeric offset.
_INSTANT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)$"


def parse_instant(text) -> Column:
    """The UTC instant named by ISO-8601 text with a zone, else null.

    Text such as 'soon', a date without time or zone, or an impossible day
    ('2025-02-30T01:00:00Z') gives null.
    """
    t = _c(text)
    with_seconds = F.regexp_replace(t, r"^([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2})(Z|[+-])", "$1:00$2")
    return F.when(t.rlike(_INSTANT), with_seconds.try_cast("timestamp"))


_WHOLE = r"^[+-]?[0-9]+$"
_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def number_of(text) -> Column:
    """Double value of decimal text, else null ('n/a', '', 'NaN', '72d')."""
    t = F.trim(_c(text))
    return F.when(t.rlike(_NUMBER), t.try_cast("double"))


def integral_aqi(text) -> Column:
    """Index value of text holding an integral number ('72', '72.0'), else null.

    Plain digits are read as they are, so no value loses its last digits; numbers beyond 64
    bits give null.
    """
    t, d = F.trim(_c(text)), number_of(text)
    return F.when(t.rlike(_WHOLE), t.try_cast("long")).when((d == F.floor(d)) & (F.abs(d) < F.lit(2.0 ** 63)), d.try_cast("long"))


def fractional_aqi(text) -> Column:
    """True when text holds a number with a fractional part ('72.5'), which the loader rejects."""
    d = number_of(text)
    return F.coalesce((F.abs(d) < F.lit(2.0 ** 53)) & (d != F.floor(d)), F.lit(False))


def archive_object_name(start, lat, lon) -> Column:
    """Archive object name of a request: ``raw_responses/{start, ':' as '-'}/{lat}_{lon}.json``."""
    return F.concat(F.lit(config.ARCHIVE_ROOT), folder_stamp(start), F.lit("/"), float_text(lat), F.lit("_"),
                    float_text(lon), F.lit(".json"))


# Whitespace trimmed from typed coordinate text: ASCII and Unicode spaces, tabs, line breaks.
_SPACE = r"[\s\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000\ufeff]"
# Longest leading decimal number, as a browser's parseFloat reads it.
_LEADING_NUMBER = r"^([+-]?(Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?))"


def leading_number(text) -> Column:
    """Value of the longest leading decimal number of trimmed text ('40.7abc' gives 40.7)."""
    t = F.regexp_replace(_c(text), f"^{_SPACE}+|{_SPACE}+$", "")
    token = F.regexp_extract(t, _LEADING_NUMBER, 1)
    unsigned = F.regexp_replace(token, r"^[+-]", "")
    negative = token.startswith("-")
    infinite = F.when(negative, F.lit(float("-inf"))).otherwise(F.lit(float("inf")))
    return (F.when(token == "", F.lit(None).cast("double"))
            .when(unsigned == "Infinity", infinite)
            .otherwise(token.try_cast("double")))


def coordinate_check(text) -> Column:
    """Struct ``(latitude, longitude, status)`` for coordinate text typed by a user.

    Status is 'wrong_parts' unless the text splits on ',' into exactly two parts, 'invalid'
    when a part has no leading number or a value is out of range, else 'ok'. Null text is
    read as empty. The coordinates are null unless the status is 'ok'.
    """
    parts = F.split(F.coalesce(_c(text), F.lit("")), ",", -1)
    lat = leading_number(F.get(parts, 0))
    lon = leading_number(F.get(parts, 1))
    two = F.size(parts) == 2
    ok = two & lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0)
    ok = F.coalesce(ok, F.lit(False))
    status = F.when(~two, F.lit("wrong_parts")).when(ok, F.lit("ok")).otherwise(F.lit("invalid"))
    return F.struct(F.when(ok, lat).alias("latitude"), F.when(ok, lon).alias("longitude"), status.alias("status"))
