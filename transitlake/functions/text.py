"""Text formatting of values for the CSV, Markdown, JSON and KML outputs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SIGNIFICANT_DIGITS = 15


def plain_number(x: Column, digits: int = SIGNIFICANT_DIGITS) -> Column:
    """A double as text: at most ``digits`` significant digits, never exponent
    notation, no trailing zeros and no decimal point for whole values.

    The number is rounded to ``digits`` significant digits first, then printed
    with exactly as many decimals as that leaves.
    """
    mag = F.floor(F.log10(F.abs(x))).cast("int")
    decimals = F.greatest(F.lit(digits - 1) - mag, F.lit(0))
    # Whole numbers beyond ``digits`` digits are rounded before printing.
    step = F.pow(F.lit(10.0), mag - F.lit(digits - 1))
    value = F.when(mag > digits - 1, F.round(x / step) * step).otherwise(x)
    pattern = F.concat(F.lit("%."), decimals.cast("string"), F.lit("f"))
    text = F.call_function("format_string", pattern, value)
    stripped = F.when(text.contains("."), F.regexp_replace(text, r"\.?0+$", "")).otherwise(text)
    stripped = F.when(stripped == "-0", F.lit("0")).otherwise(stripped)
    return F.when(x.isNull(), F.lit(None).cast("string")).when(x == 0, F.lit("0")).otherwise(stripped)


def csv_field(text: Column) -> Column:
    """A CSV field: quoted, with inner quotes doubled, when it holds a comma,
    quote or line break; NULL becomes the empty field."""
    needs = text.rlike('[,"\r\n]')
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(needs, quoted).otherwise(text), F.lit(""))


def xml_text(text: Column) -> Column:
    """Text escaped for an XML element or attribute."""
    out = F.replace(text, F.lit("&"), F.lit("&amp;"))
    for raw, ent in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&apos;")):
        out = F.replace(out, F.lit(raw), F.lit(ent))
    return out
