"""Scalar column functions.

Every helper returns a ``Column`` built from Spark's built-in functions, so it
stays inside whole-stage code generation and never leaves the JVM. Spark runs
with ANSI mode on, where a bad cast or a division by zero raises; the helpers
use the ``try_*`` forms so dirty values become NULL instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, VariantType

ColumnOrName = Column | str

# Source dates are month/day/four-digit-year text, leading zeros allowed.
SOURCE_DATE_FORMAT = "M/d/yyyy"
_SOURCE_DATE_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"

# Money is held as exact decimals of this type inside the marts.
MONEY = "decimal(38,2)"
# Integral decimal used for exact ratio arithmetic on cents.
_INTEGRAL = "decimal(38,0)"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: ColumnOrName, fmt: str = SOURCE_DATE_FORMAT) -> Column:
    """Parse date text strictly; anything else gives NULL.

    With the default format the text must be ``M/d/yyyy``: month 1-12, a day
    that exists in that month and year, optional leading zeros, a four-digit
    year and no surrounding spaces. ISO dates, impossible dates such as
    ``2/30/2023``, two-digit years and padded text all give NULL.
    """
    c = _col(c)
    parsed = F.try_to_date(c, fmt)
    if fmt == SOURCE_DATE_FORMAT:
        return F.when(c.rlike(_SOURCE_DATE_SHAPE), parsed)
    return parsed


def calendar_fields(date: ColumnOrName, prefix: str) -> list[Column]:
    """Year, month (1-12) and first day of the month of a date column."""
    d = _col(date)
    return [
        F.year(d).alias(f"{prefix}_year"),
        F.month(d).alias(f"{prefix}_month"),
        F.trunc(d, "month").alias(f"{prefix}_month_start"),
    ]


def parse_currency(c: ColumnOrName) -> Column:
    """Read money text such as ``$70,000`` as a double.

    Every character except digits, ``.`` and ``-`` is removed first, so
    ``($5,000)`` reads as 5000 and ``n/a`` or an empty value as NULL.
    """
    digits = F.regexp_replace(_col(c), r"[^0-9.\-]", "")
    return F.when(digits != "", digits.try_cast("double"))


def full_name(*parts: ColumnOrName) -> Column:
    """Join the non-NULL name parts with single spaces, then title-case.

    Letters at the start or right after a space are upper-cased and all other
    letters lower-cased (``MARY-JO`` gives ``Mary-jo``). All parts NULL gives
    an empty string.
    """
    return F.initcap(F.concat_ws(" ", *[_col(p) for p in parts]))


def mask_email(c: ColumnOrName) -> Column:
    """``***@`` followed by everything after the first ``@``; NULL stays NULL."""
    c = _col(c)
    return F.concat(F.lit("***@"), F.regexp_extract(c, r"(?s)^[^@]*@(.*)$", 1))


def mask_string(c: ColumnOrName, keep: int = 4) -> Column:
    """Replace every character but the last ``keep`` with ``*``.

    Strings of ``keep`` characters or fewer come back unchanged.
    """
    c = _col(c)
    n = F.length(c)
    return F.when(
        n > keep,
        F.concat(F.repeat(F.lit("*"), n - keep), F.substring(c, -keep, keep)),
    ).otherwise(c)


def mask_phone(c: ColumnOrName) -> Column:
    """``***-***-`` plus the last four characters of a phone number, if all are digits.

    Any other ending (a space, an extension, a remark) is fully masked, and
    NULL stays NULL.
    """
    return F.concat(F.lit("***-***-"), F.regexp_extract(_col(c), r"[0-9]{4}\z", 0))


def round_half_up(c: ColumnOrName, digits: int = 2) -> Column:
    """Round half away from zero, Spark's rule for decimals and doubles."""
    return F.round(_col(c), digits)


def _half_up_quotient(p: Column, d: Column) -> Column:
    """``round(p / d)`` half away from zero, exactly, for integral decimals.

    Spark keeps only six fractional digits in a wide decimal quotient, which
    can push a value just below ``k`` up to ``k``. The floor is therefore
    taken on the rounded quotient and corrected with one exact product.
    """
    x = F.abs(p) * 2 + F.abs(d)
    y = F.abs(d) * 2
    q0 = F.floor(F.try_divide(x, y))
    q = F.when(q0 * y > x, q0 - 1).otherwise(q0)
    negative = (p < 0) != (d < 0)
    return F.when(d != 0, F.when(negative, -q).otherwise(q))


def ratio_pct(
    numerator: ColumnOrName, denominator: ColumnOrName, scale: int = 100, digits: int = 2
) -> Column:
    """``round(numerator / denominator * scale, digits)``, half-up, as a double.

    Inputs are integers or money with at most two decimals. The quotient is
    computed exactly on integral decimals, so a value exactly on a half cent
    rounds up and no float error can move it. NULL when the denominator is 0
    or NULL.
    """
    num = (_col(numerator) * 100).cast(_INTEGRAL)
    den = (_col(denominator) * 100).cast(_INTEGRAL)
    q = _half_up_quotient(num * F.lit(scale * 10**digits).cast(_INTEGRAL), den)
    return (q.cast("double") / F.lit(10**digits)).cast("double")


def classify_customer(value: ColumnOrName, orders: ColumnOrName, cutoff: ColumnOrName) -> Column:
    """First match wins: ``High Value``, then ``Repeat`` (2+ orders), else ``Standard``."""
    return (
        F.when(_col(value) >= _col(cutoff), F.lit("High Value"))
        .when(_col(orders) >= 2, F.lit("Repeat"))
        .otherwise(F.lit("Standard"))
    )


# Income band limits, in currency units: below the first is Low, below the
# second is Average, anything else is High.
INCOME_BAND_LIMITS = (50000, 100000)


def income_band(c: ColumnOrName, closed: str = "left") -> Column:
    """Income band of an annual income.

    ``closed='left'``: below 50,000 ``Low``, below 100,000 ``Average``,
    otherwise ``High`` - NULL income lands in ``High``.
    ``closed='right'``: at most 50,000 ``Low``, at most 100,000 ``Average``,
    above that ``High``; NULL income gives NULL, for callers to leave out.
    """
    c = _col(c)
    low, high = INCOME_BAND_LIMITS
    if closed == "left":
        return F.when(c < low, "Low").when(c < high, "Average").otherwise("High")
    if closed == "right":
        return F.when(c <= low, "Low").when(c <= high, "Average").when(c > high, "High")
    raise ValueError(f"closed must be 'left' or 'right', not {closed!r}")


def days_since(date: ColumnOrName, as_of: str | Column) -> Column:
    """Days from ``date`` to ``as_of``; negative when the date is later."""
    as_of_col = F.to_date(F.lit(as_of)) if isinstance(as_of, str) else as_of
    return F.datediff(as_of_col, _col(date))


_INTEGER_VARIANTS = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def unpack_json(c: ColumnOrName, schema: StructType) -> list[Column]:
    """Typed columns read from a JSON object held in a string column.

    Field names match exactly; unknown fields are ignored; white space around
    the object and key order do not matter. A field that is missing, JSON
    ``null`` or of the wrong JSON type (a quoted number for an integer, a
    number for a string) is NULL on its own. Text that is not one complete
    JSON object gives NULL in every field. Supported field types are string
    and the integer types.
    """
    text = _col(c)
    # Parsers stop at the end of the first object; only a complete one stays valid inside both brackets.
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    enclosed = F.json_array_length(F.concat(F.lit('[{"b":'), text, F.lit("}]"))) == 1
    is_object = alone & enclosed & F.json_object_keys(text).isNotNull()
    found = F.from_json(text, StructType([StructField(f.name, VariantType()) for f in schema.fields]))
    out = []
    for field in schema.fields:
        value = found[field.name]
        kind = F.schema_of_variant(value)
        type_name = field.dataType.simpleString()
        if type_name == "string":
            ok = kind == "STRING"
        elif type_name in ("tinyint", "smallint", "int", "bigint"):
            ok = kind.isin(*_INTEGER_VARIANTS) | kind.rlike(r"^DECIMAL\([0-9]+,0\)$")
        else:
            raise ValueError(f"unsupported JSON field type {type_name}")
        typed = F.try_variant_get(value, "$", type_name)
        out.append(F.when(is_object & ok, typed).alias(field.name))
    return out
