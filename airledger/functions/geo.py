"""Coordinate functions as JVM-side column expressions: exact rounding, geohash, float text."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from .. import config

# Standard geohash base-32 alphabet.
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def round_binary(col, scale: int = config.COORD_DECIMALS) -> Column:
    """Round a double to ``scale`` decimals, judged on its exact binary value.

    Spark's ``bround`` rounds the shortest decimal text of a double. That agrees with
    rounding the exact binary value except when the text is itself a tie, such as
    ``39.099995``: the binary value then lies just above or below the tie, and that side
    decides. The side is the sign of ``|x| * 2 * 10**scale - D`` for the odd integer ``D``
    next to the product, which is exact for the two halves of ``|x|`` (24 and 29 bits).
    Values of at most ``scale`` decimals, as most stored places are, stay as they are.
    """
    c = _c(col)
    ten, unit = float(10**scale), float(2 * 10**scale)
    ax = F.abs(c)
    short = (F.rint(c * ten) / ten == c) & (ax > 0.0) & (ax < 1e9)
    odd = F.rint(ax * unit)
    # The shortest text has at most scale + 1 decimals and ends in 5: a tie for bround.
    tie = (F.bround(c, scale + 1) == c) & (F.rint(odd / 2.0) != odd / 2.0)
    high = ax.cast("float").cast("double")
    side = (high * unit - odd) + (ax - high) * unit
    exact = F.signum(c) * F.rint(odd / 2.0 + F.signum(side) / 2.0) / ten   # half to even on a true tie
    return F.when(short, c).when(tie, exact).otherwise(F.bround(c, scale))


def float_text(col) -> Column:
    """Shortest round-trip text of a double in the form Python's ``repr`` prints it.

    ``40.30125`` stays ``40.30125``, ``-74.0`` keeps one decimal, ``0.0005`` is written in
    full (Java would print ``5.0E-4``), ``1e7`` is ``10000000.0`` and values below ``1e-4``
    use the ``1e-05`` style.
    """
    c = _c(col)
    s = c.cast("string")
    sign = F.when(s.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    body = F.regexp_replace(s, "^-", "")
    mant = F.regexp_extract(body, r"^([0-9.]+)E", 1)
    exp = F.regexp_extract(body, r"E(-?[0-9]+)$", 1).cast("int")
    digits = F.regexp_replace(F.regexp_replace(mant, r"\.", ""), r"(?<=.)0+$", "")
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    width = F.length(digits)
    big = F.when(width <= exp + 1, F.concat(F.rpad(digits, exp + 1, "0"), F.lit(".0"))).otherwise(
        F.concat(F.substring(digits, F.lit(1), exp + 1), F.lit("."), F.substring(digits, exp + 2, width)))
    sci = F.concat(F.regexp_replace(mant, r"\.0$", ""), F.lit("e"),
                   F.when(exp < 0, F.lit("-")).otherwise(F.lit("+")), F.lpad(F.abs(exp).cast("string"), 2, "0"))
    converted = (F.when((exp >= -4) & (exp < 0), small)
                 .when((exp >= 7) & (exp < 16), big)
                 .otherwise(sci))
    return F.when(~body.contains("E"), s).otherwise(F.concat(sign, converted))


def geohash(lat, lon, length: int = config.GEOHASH_LENGTH) -> Column:
    """Standard base-32 geohash of ``length`` characters.

    Longitude takes the first and every other bit. Each axis is cut into ``2**bits`` equal
    cells; a value on a boundary goes to the upper cell, and the upper bound (90 or 180)
    falls in the last cell, as do values beyond it.
    """
    total = 5 * length
    lon_bits = (total + 1) // 2
    lat_bits = total // 2
    x = F.least(F.greatest(F.floor((_c(lon) + 180.0) / 360.0 * float(2**lon_bits)), F.lit(0)),
                F.lit(2**lon_bits - 1)).cast("long")
    y = F.least(F.greatest(F.floor((_c(lat) + 90.0) / 180.0 * float(2**lat_bits)), F.lit(0)),
                F.lit(2**lat_bits - 1)).cast("long")
    xs = F.lpad(F.bin(x), lon_bits, "0")
    ys = F.lpad(F.bin(y), lat_bits, "0")
    # Interleave the bit strings (longitude first), then read them as base 32.
    bits = F.array_join(F.zip_with(F.split(xs, ""), F.split(ys, ""),
                                   lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    base32 = F.lpad(F.conv(bits, 2, 32), length, "0")
    code = F.translate(F.lower(base32), "0123456789abcdefghijklmnopqrstuv", GEOHASH_ALPHABET)
    return F.when(_c(lat).isNull() | _c(lon).isNull(), F.lit(None).cast("string")).otherwise(code)


def _spread_bits(v: Column) -> Column:
    """Move bit i of a 32-bit value to bit 2i (Morton spreading with the usual masks)."""
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F),
                        (2, 0x3333333333333333), (1, 0x5555555555555555)):
        v = F.shiftleft(v, shift).bitwiseOR(v).bitwiseAND(F.lit(mask))
    return v


def with_geohash(df, lat: str = "latitude", lon: str = "longitude", out: str = "geohash",
                 length: int = config.GEOHASH_LENGTH):
    """Add the same geohash as ``geohash()`` with integer arithmetic only.

    The cell numbers, the interleaved code and the characters are computed in successive
    projections, so each is evaluated once per row and the whole chain stays in generated
    code.
    """
    total = 5 * length
    lon_bits, lat_bits = (total + 1) // 2, total // 2
    x = F.least(F.greatest(F.floor((F.col(lon) + 180.0) / 360.0 * float(2**lon_bits)), F.lit(0)),
                F.lit(2**lon_bits - 1)).cast("long")
    y = F.least(F.greatest(F.floor((F.col(lat) + 90.0) / 180.0 * float(2**lat_bits)), F.lit(0)),
                F.lit(2**lat_bits - 1)).cast("long")
    # Longitude bits land on even positions, latitude bits on odd ones (35 bits for 7 chars).
    staged = df.withColumn("_gx", x).withColumn("_gy", y)
    staged = staged.withColumn("_gcode", _spread_bits(F.col("_gx")).bitwiseOR(
        F.shiftleft(_spread_bits(F.col("_gy")), 1)))
    chars = [F.substring(F.lit(GEOHASH_ALPHABET),
                         (F.shiftright(F.col("_gcode"), 5 * (length - 1 - j)).bitwiseAND(31) + 1).cast("int"), 1)
             for j in range(length)]
    code = F.when(F.col(lat).isNull() | F.col(lon).isNull(), F.lit(None).cast("string")).otherwise(F.concat(*chars))
    return staged.withColumn(out, code).drop("_gx", "_gy", "_gcode")
