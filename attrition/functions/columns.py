"""Column expressions shared by the operators. All are built-in Spark SQL."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A decimal number as the extract loader accepts it: optional sign, digits and
# at most one decimal point; no thousands separator, exponent or other text.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """Remove outer white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


def norm_text(c: str | Column) -> Column:
    """Trimmed, lower-cased text for case- and padding-insensitive matching."""
    return F.lower(strip(c))


def parse_decimal(c: str | Column) -> Column:
    """Text to double when it is a plain decimal number, else NULL."""
    t = strip(col(c).cast("string"))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def nan_to_null(c: str | Column) -> Column:
    x = col(c)
    return F.when(~F.isnan(x), x)


def is_missing(c: str | Column, dtype: T.DataType) -> Column:
    """NULL, or NaN for floating columns."""
    x = col(c)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return x.isNull() | F.isnan(x)
    return x.isNull()


def yes_no_label(c: str | Column) -> Column:
    """Yes -> 1, No -> 0 after trimming and lower-casing; anything else NULL."""
    t = norm_text(c)
    return F.when(t == "yes", F.lit(1)).when(t == "no", F.lit(0)).cast("int")


def canonical(c: str | Column, values: list[str]) -> Column:
    """Map text to its listed spelling ignoring case and padding; else the trimmed text."""
    t = strip(c)
    expr = None
    for v in values:
        cond = F.lower(t) == v.lower()
        expr = F.when(cond, F.lit(v)) if expr is None else expr.when(cond, F.lit(v))
    return expr.otherwise(t)


def code_of(c: str | Column, categories: list[str], default: int = 0) -> Column:
    """Position of the trimmed, case-insensitive value in ``categories``; else ``default``."""
    t = norm_text(c)
    expr = None
    for i, v in enumerate(categories):
        cond = t == v.lower()
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr.otherwise(F.lit(default)).cast("int")


def right_closed_bin(x: Column, edges: list[float], include_lowest: bool) -> Column:
    """Index i of the bin (edge i, edge i+1]; the first bin also takes edge 0 when
    ``include_lowest``. NULL outside the edges."""
    expr = None
    for i in range(len(edges) - 1):
        lo, hi = edges[i], edges[i + 1]
        lower_ok = (x >= F.lit(lo)) if (i == 0 and include_lowest) else (x > F.lit(lo))
        cond = lower_ok & (x <= F.lit(hi))
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return F.when(~F.isnan(x.cast("double")), expr).cast("int")


def any_of(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds, F.lit(False))


def all_of(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, conds, F.lit(True))


def sum_of(cols: list[Column]) -> Column:
    return reduce(lambda a, b: a + b, cols)


def type_name(dtype: T.DataType) -> str:
    """Short type name as used in reports: string, int, long, double, timestamp..."""
    return dtype.simpleString()


def map_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.MapType)]


def distinct_rows(df: DataFrame) -> DataFrame:
    """Distinct rows over all columns, NULL equal to NULL.

    Map columns cannot be compared directly, so they are turned into sorted
    entry arrays for the comparison and restored afterwards.
    """
    maps = map_columns(df)
    if not maps:
        return df.dropDuplicates()
    comparable = df.withColumns({m: F.array_sort(F.map_entries(m)) for m in maps})
    return comparable.dropDuplicates().withColumns({m: F.map_from_entries(m) for m in maps})


def utc_trunc(unit: str, ts: str | Column) -> Column:
    """Truncate a timestamp to the start of its UTC ``unit`` (day, month...), whatever the
    session time zone is."""
    local = col(ts).cast("timestamp_ntz")
    utc_wall = F.convert_timezone(F.current_timezone(), F.lit("UTC"), local)
    start = F.date_trunc(unit, utc_wall).cast("timestamp_ntz")
    return F.convert_timezone(F.lit("UTC"), F.current_timezone(), start).cast("timestamp")


def utc_hour(ts: str | Column) -> Column:
    """Hour of the day in UTC, whatever the session time zone is."""
    return F.hour(F.convert_timezone(F.current_timezone(), F.lit("UTC"), col(ts).cast("timestamp_ntz")))


def day_start(ts: str | Column) -> Column:
    """Start of the UTC calendar day as a timestamp."""
    return utc_trunc("day", ts)


def month_start(ts: str | Column) -> Column:
    """Start of the UTC calendar month as a timestamp."""
    return utc_trunc("month", ts)
