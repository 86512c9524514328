"""Scalar rules as ``Column -> Column`` functions.

Every function here builds a Catalyst expression, so it runs inside
whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ColumnOrName = Column | str

# Strftime-style tokens and the Spark datetime pattern letters they stand for.
_STRFTIME_TO_SPARK = {
    "%Y": "yyyy",
    "%m": "MM",
    "%d": "dd",
    "%H": "HH",
    "%M": "mm",
    "%S": "ss",
    "%y": "yy",
}

# A plain decimal number: optional minus sign, digits, optional fraction.
# Exponents, currency signs, decimal commas and digit separators are not plain.
_PLAIN_DECIMAL = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def spark_date_pattern(fmt: str) -> str:
    """Translate a strftime pattern such as ``%d.%m.%Y`` to Spark's ``dd.MM.yyyy``."""
    out = fmt
    for token, letters in _STRFTIME_TO_SPARK.items():
        out = out.replace(token, letters)
    return out


def _digits_regex(spark_pattern: str) -> str:
    """Regex that text must match before a numeric pattern is parsed.

    Spark's parser tolerates a missing digit (``2024011`` for ``yyyyMMdd``);
    requiring the exact width keeps parsing strict.
    """
    widths = {"yyyy": r"[0-9]{4}", "MM": r"[0-9]{2}", "dd": r"[0-9]{2}", "HH": r"[0-9]{2}",
              "mm": r"[0-9]{2}", "ss": r"[0-9]{2}", "yy": r"[0-9]{2}"}
    regex, i = "", 0
    while i < len(spark_pattern):
        for token, rx in widths.items():
            if spark_pattern.startswith(token, i):
                regex += rx
                i += len(token)
                break
        else:
            ch = spark_pattern[i]
            regex += "\\" + ch if not ch.isalnum() else ch
            i += 1
    return "^" + regex + "$"


def parse_date(col: ColumnOrName, format: str = "%Y%m%d", strict: bool = True) -> Column:
    """Parse date text in ``format`` (strftime style).

    NULL stays NULL. Text of the wrong width or an impossible calendar date
    fails the query when ``strict``; otherwise it becomes NULL.
    """
    c = _col(col)
    pattern = spark_date_pattern(format)
    parsed = F.when(c.rlike(_digits_regex(pattern)), F.try_to_date(c, pattern))
    if not strict:
        return parsed
    failure = F.raise_error(F.concat(F.lit(f"date text does not match {format}: "), c))
    return F.when(c.isNull(), F.lit(None).cast("date")).otherwise(F.coalesce(parsed, failure))


def parse_yyyymmdd(col: ColumnOrName) -> Column:
    """Strictly parse compact ``yyyyMMdd`` text; bad text fails the query."""
    return parse_date(col, "%Y%m%d", strict=True)


def safe_decimal(col: ColumnOrName, precision: int = 10, scale: int = 2) -> Column:
    """Read text or a float as ``decimal(precision, scale)``; NULL on junk or overflow.

    Text loses its outer white space and must be a plain decimal number; extra decimals round
    half up. Floats are rounded to ``scale`` places.
    """
    c = _col(col)
    target = f"decimal({precision},{scale})"
    text = F.btrim(c.cast("string"), F.lit(" \t\n\r\f\v"))
    return F.when(text.rlike(_PLAIN_DECIMAL), text.try_cast(target))


def float_to_decimal(col: ColumnOrName, precision: int = 10, scale: int = 2) -> Column:
    """Round a double to ``scale`` places as a decimal; NULL on overflow."""
    return _col(col).try_cast(f"decimal({precision},{scale})")


def strict_cast(col: ColumnOrName, data_type: str | T.DataType) -> Column:
    """Cast that fails the query on a value that does not convert (ANSI cast)."""
    return _col(col).cast(data_type)


def strict_boolean(col: ColumnOrName, name: str = "value") -> Column:
    """Text ``true``/``false`` in any letter case to a boolean; NULL stays NULL.

    Any other text fails the query.
    """
    c = _col(col)
    low = F.lower(c)
    return (
        F.when(c.isNull(), F.lit(None).cast("boolean"))
        .when(low == "true", F.lit(True))
        .when(low == "false", F.lit(False))
        .otherwise(F.raise_error(F.concat(F.lit(f"not a boolean in {name}: "), c)).cast("boolean"))
    )


def json_text(col: ColumnOrName, path: str) -> Column:
    """One JSON field as text; ``path`` omits the ``$.`` prefix.

    A missing key, a JSON null or invalid JSON gives NULL.
    """
    return F.get_json_object(_col(col), "$." + path)


def unpack_json(
    df: DataFrame,
    col: str,
    fields: Mapping[str, tuple[str, str]] | Iterable[tuple[str, str, str]],
    strict: bool = False,
    drop: bool = True,
) -> DataFrame:
    """Unpack several JSON keys of ``col`` into named, typed columns.

    ``fields`` maps output name to ``(json_key, type)``, where type is
    ``string`` or ``boolean`` (or any Spark type name). The JSON text is
    parsed once into an all-string struct, so a quoted ``"true"`` and a
    JSON ``true`` read alike; each field is then converted. ``{}``, a NULL
    column or invalid JSON give NULL fields; with ``strict`` invalid,
    non-NULL JSON fails the query instead.
    """
    items = list(fields.items()) if isinstance(fields, Mapping) else [
        (out, (key, typ)) for out, key, typ in fields
    ]
    keys = list(dict.fromkeys(key for _, (key, _t) in items))
    schema = T.StructType([T.StructField(k, T.StringType()) for k in keys])
    tmp = f"__{col}_parsed"
    # the parser stops at the end of the first value, so that one is put in a list, which more text would break
    listed = F.from_json(F.concat(F.lit("["), F.col(col), F.lit("]")), T.ArrayType(schema), {"allowSingleQuotes": "false"})
    # text that itself ends the list breaks an object around it instead
    closes = F.col(col).rlike(r"[}\]]\s*\]") & F.try_parse_json(F.concat(F.lit('{"v":'), F.col(col), F.lit("}"))).isNull()
    parsed = F.when((F.size(listed) == 1) & ~closes, listed[0])
    if strict:
        bad = F.col(col).isNotNull() & F.try_parse_json(F.col(col)).isNull()
        parsed = F.when(bad, F.raise_error(F.concat(F.lit(f"invalid JSON in {col}: "), F.col(col)))).otherwise(parsed)
    out = df.withColumn(tmp, parsed)
    exprs = []
    for name, (key, typ) in items:
        raw = F.col(f"{tmp}.{key}")
        if typ == "string":
            exprs.append(raw.alias(name))
        elif typ == "boolean":
            exprs.append(strict_boolean(raw, f"{col}.{key}").alias(name))
        else:
            exprs.append(raw.cast(typ).alias(name))
    out = out.select("*", *exprs).drop(tmp)
    return out.drop(col) if drop else out


def cents_to_units(col: ColumnOrName) -> Column:
    """Integer cents to currency units, exactly, as ``decimal(16,2)``."""
    return (_col(col).cast("decimal(20,2)") / F.lit(100)).cast("decimal(16,2)")


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Minute boundaries crossed from ``start`` to ``end`` (not whole minutes elapsed).

    10:00:59 to 10:01:01 gives 1; the reverse gives -1; NULL if either is NULL.
    """
    s = F.date_trunc("minute", _col(start))
    e = F.date_trunc("minute", _col(end))
    return F.timestamp_diff("MINUTE", s, e)


def wall_clock_micros(col: ColumnOrName) -> Column:
    """A zoneless time as microseconds since 1970, in which no day is shortened by a session's daylight saving."""
    c = _col(col)
    seconds = F.datediff(c.cast("date"), F.lit("1970-01-01")).cast("bigint") * 86400 + F.hour(c) * 3600 + F.minute(c) * 60
    return seconds * 1_000_000 + (F.date_part(F.lit("SECOND"), c) * 1_000_000).cast("bigint")


def lowercase(col: ColumnOrName) -> Column:
    """Lower-case text, keeping spaces."""
    return F.lower(_col(col))


def period_start(col: ColumnOrName, grain: str = "month", as_date: bool = False) -> Column:
    """Truncate a date or zoneless timestamp to the start of its period.

    Returns a zoneless timestamp, or a date with ``as_date``.
    """
    truncated = F.date_trunc(grain, _col(col).cast("timestamp_ntz")).cast("timestamp_ntz")
    return truncated.cast("date") if as_date else truncated


def to_local_time(col: ColumnOrName, zone: str = "Europe/Oslo", source: str = "UTC") -> Column:
    """Convert a zoneless wall-clock time from ``source`` to ``zone``."""
    return F.convert_timezone(F.lit(source), F.lit(zone), _col(col).cast("timestamp_ntz"))


def is_present(col: ColumnOrName) -> Column:
    """True when the value is not NULL."""
    return _col(col).isNotNull()


def is_value_in(col: ColumnOrName, values: Iterable[Any], default: bool = False) -> Column:
    """True for a listed value (exact match), else ``default``; never NULL."""
    return F.when(_col(col).isin(list(values)), F.lit(True)).otherwise(F.lit(default))


# Order statuses that count as a successful web-shop order.
SUCCESSFUL_ORDER_STATUSES = ("paid", "shipped", "completed")
# Payment methods that count as a card payment; gift cards are not cards.
CARD_PAYMENT_METHODS = ("credit_card",)


def is_successful_order(status: ColumnOrName) -> Column:
    """True for ``paid``, ``shipped`` or ``completed``; false otherwise, NULL included."""
    return is_value_in(status, SUCCESSFUL_ORDER_STATUSES)


def is_card_payment(method: ColumnOrName) -> Column:
    """True for ``credit_card`` only."""
    return is_value_in(method, CARD_PAYMENT_METHODS)


def sql_function(spark: SparkSession, name: str, params: str, returns: str, body: str) -> None:
    """Define a session SQL function once for use in any query.

    ``params`` is the parameter list, e.g. ``"s STRING"``; ``body`` the
    expression. The function is inlined by the optimizer, so it costs no
    more than writing the expression out.
    """
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS {returns} RETURN {body}")


def register_sql_functions(spark: SparkSession) -> list[str]:
    """Register the project's rules as SQL functions; returns their names."""
    defs = [
        ("parse_yyyymmdd", "s STRING", "DATE",
         "CASE WHEN s IS NULL THEN CAST(NULL AS DATE) "
         "ELSE coalesce(CASE WHEN s RLIKE '^[0-9]{8}$' THEN try_to_date(s, 'yyyyMMdd') END, "
         "raise_error(concat('date text does not match %Y%m%d: ', s))) END"),
        ("json_text", "j STRING, p STRING", "STRING", "get_json_object(j, concat('$.', p))"),
        ("cents_to_units", "c BIGINT", "DECIMAL(16,2)",
         "CAST(CAST(c AS DECIMAL(20,2)) / 100 AS DECIMAL(16,2))"),
        ("is_successful_order", "s STRING", "BOOLEAN",
         "CASE WHEN s IN ('paid', 'shipped', 'completed') THEN true ELSE false END"),
        ("is_card_payment", "m STRING", "BOOLEAN",
         "CASE WHEN m IN ('credit_card') THEN true ELSE false END"),
    ]
    for name, params, returns, body in defs:
        sql_function(spark, name, params, returns, body)
    return [d[0] for d in defs]


def moment(value) -> Column:
    """A date, datetime or ISO text as a timestamp without time zone, whatever the driver's own zone."""
    return F.lit(str(value)).cast("timestamp_ntz")
