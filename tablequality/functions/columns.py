"""Column expressions shared by the measures.

All helpers return plain ``Column`` expressions built from Spark's built-in
functions, so they stay inside whole-stage code generation. The one exception
is :func:`normalize_text`, a vectorised pandas UDF for Unicode compatibility
normalisation, which Spark has no built-in for; callers apply it after an
aggregation so that it only sees distinct values.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INF = float("inf")


def quoted(name: str) -> Column:
    """Column by literal name; a dot in ``name`` is part of the name."""
    return F.col(f"`{name}`")


def is_fractional(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.FloatType, T.DoubleType))


def in_scope(c: Column, dtype: T.DataType, nan_is_missing: bool = True) -> Column:
    """True when a cell is a unit of a value measure: not null, and not NaN."""
    if nan_is_missing and is_fractional(dtype):
        return c.isNotNull() & ~F.isnan(c)
    return c.isNotNull()


def finite(c: Column) -> Column:
    """True for a number that is neither null, NaN nor infinite (null stays null)."""
    # abs(NaN) is NaN, which Spark orders above every number, so it fails too.
    return F.abs(c) < F.lit(_INF)


def without_nan(c: Column, dtype: T.DataType) -> Column:
    """``c`` with NaN turned into null, for aggregates that must skip NaN."""
    if is_fractional(dtype):
        return F.when(~F.isnan(c), c)
    return c


def interval_check(c: Column, low, high, inclusive: bool = True) -> Column:
    """Boolean: ``low <= c <= high`` (or strictly inside when not inclusive)."""
    lo = low if isinstance(low, Column) else F.lit(low)
    hi = high if isinstance(high, Column) else F.lit(high)
    if inclusive:
        return (c >= lo) & (c <= hi)
    return (c > lo) & (c < hi)


def range_condition(
    c: Column,
    dtype: T.DataType,
    low,
    high,
    inclusive: bool = True,
    nan_is_missing: bool = True,
) -> Column:
    """Per-cell range condition: 1.0 inside, 0.0 outside, null out of scope.

    Infinity is a value, so it lands outside any finite interval. NaN is out of
    scope unless ``nan_is_missing`` is false, in which case it is outside,
    since it fails every comparison bound to a finite number.
    """
    check = interval_check(c, low, high, inclusive)
    if not nan_is_missing and is_fractional(dtype):
        check = check & ~F.isnan(c)
    return F.when(in_scope(c, dtype, nan_is_missing), check.cast("double"))


def is_filled(c: Column, dtype: T.DataType) -> Column:
    """True when a cell holds an item: not null, and not NaN for a number.

    Empty strings, empty lists and structs whose fields are null are filled.
    """
    return in_scope(c, dtype, nan_is_missing=True)


def record_key_expr(c: Column, dtype: T.DataType) -> Column:
    """A grouping key for ``c`` that compares values, usable for every type.

    Maps have no order, so they are turned into their entries sorted by key;
    everything else groups by value, with nulls equal to nulls.
    """
    if isinstance(dtype, T.MapType):
        return F.array_sort(F.map_entries(c))
    if isinstance(dtype, T.VariantType):
        raise TypeError("variant columns cannot be compared for record identity")
    return c


def _hashable(c: Column, dtype: T.DataType) -> tuple[list[Column], list[Column], list[Column]]:
    """Plain values of ``c``, its null flags, and the parts that only compare as they are."""
    if isinstance(dtype, T.StructType):
        parts = [_hashable(c.getField(f.name), f.dataType) for f in dtype.fields]
        values, nulls, typed = ([x for part in parts for x in part[i]] for i in range(3))
        return values, [c.isNull(), *nulls], typed
    if isinstance(dtype, (T.ArrayType, T.MapType, T.VariantType)):
        return [], [], [record_key_expr(c, dtype)]
    return [c], [c.isNull()], []


def row_keys(columns: Sequence[tuple[Column, T.DataType]]) -> list[Column]:
    """Short grouping keys that tell rows apart by the values of ``columns``.

    Long rows shuffle as two 64-bit hashes, so of a trillion different rows, two count as equal with a chance below one
    in 10^14. Hashes skip nulls, so the null flags are hashed too. Lists and maps stay typed keys, since a hash does not
    see where one list ends. A single column is its own key.
    """
    if len(columns) == 1:
        return [record_key_expr(*columns[0])]
    parts = [_hashable(c, dtype) for c, dtype in columns]
    values, nulls, typed = ([x for part in parts for x in part[i]] for i in range(3))
    if not values:
        return [record_key_expr(c, dtype) for c, dtype in columns]
    flags = F.concat(*[F.when(n, "1").otherwise("0") for n in nulls])
    return [F.xxhash64(flags, *values), F.xxhash64(F.lit(1), flags, *values), *typed]


def trim_white_space(c: Column) -> Column:
    """``c`` without leading and trailing white space, the non-breaking space included."""
    return F.regexp_replace(c, r"^[\s\u00A0]+|[\s\u00A0]+$", "")


def _nfkc_key(value: str) -> str:
    # NFKC folds full-width letters and turns the non-breaking space into a
    # plain space; strip() then removes all Unicode white space at both ends.
    return unicodedata.normalize("NFKC", value).strip().lower()


@F.pandas_udf(T.StringType())
def normalize_text(values: pd.Series) -> pd.Series:
    """NFKC-normalise, trim white space (including non-breaking space) and lower-case."""
    return values.map(_nfkc_key, na_action="ignore")


def site_key(c: Column) -> Column:
    """Normalised site name: NFKC, trimmed, lower-cased; null stays null."""
    return normalize_text(c)
