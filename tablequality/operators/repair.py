"""Repair records from their own earlier versions and from the spellings of a trusted table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablequality.functions.columns import normalize_text, quoted
from tablequality.operators.base import join_on_keys, tasks_for
from tablequality.sources.store import materialize

_PLACE = "_place"


def merge_versions(df: DataFrame, key: str, order: Column, usable: Mapping[str, Column], tasks: int | None = None) -> DataFrame:
    """One row ``before, after`` for each ``key``: its newest version, and the newest usable value of every column.

    ``order`` puts the versions in order, greatest newest, and ``usable`` has a condition for every column but ``key``. A
    cell is null in ``after`` where no version is usable. Keys are never null.

    Each row is shuffled once, to one of ``tasks``, and all values of a key are found where its versions meet.
    """
    # Versions are put in order once. Their places then tell which is newer, so no column needs a copy of the whole order.
    placed = df.repartition(tasks or tasks_for(df), quoted(key)).sortWithinPartitions(quoted(key), order).withColumn(_PLACE, F.monotonically_increasing_id())
    newest = F.max_by(F.struct(*[quoted(c) for c in df.columns]), _PLACE).alias("before")
    cells = [F.max_by(quoted(c), F.when(ok, F.col(_PLACE))).alias(f"c{i}") for i, (c, ok) in enumerate(usable.items())]
    merged = placed.groupBy(quoted(key)).agg(newest, *cells)
    found = {c: F.col(f"c{i}") for i, c in enumerate(usable)}
    after = [found.get(c, F.col(f"before.`{c}`")).alias(c) for c in df.columns]
    return merged.select("before", F.struct(*after).alias("after"))


def known_spellings(df: DataFrame, known: DataFrame, columns: Sequence[str]) -> DataFrame:
    """How texts of ``df`` are written among the ``known`` ones of the same column: ``subject, value, spelling``.

    ``known`` has a row ``subject, value`` for each text of a column. Texts match without regard to case, width and
    surrounding white space. Of several matches, the least by code point is taken. Texts that are known as they are, and
    texts without a match, have no row.
    """
    cells = [F.struct(F.lit(c).alias("subject"), quoted(c).alias("value")) for c in columns]
    texts = df.select(F.inline(F.array(*cells))).where("value is not null").distinct()
    spellings = known.groupBy("subject", normalize_text("value").alias("key")).agg(F.min("value").alias("spelling"))
    unknown = texts.join(known, ["subject", "value"], "left_anti").withColumn("key", normalize_text("value"))
    # A plain join would first drop null keys, and for that normalise the text of every row instead of each text once.
    return materialize(join_on_keys(unknown, spellings, ["subject", "key"]).select("subject", "value", "spelling"), "spellings")


def respell(versions: DataFrame, spellings: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``before, after`` with the texts of ``after`` written as ``spellings`` says."""
    for c in columns:
        own = spellings.where(F.col("subject") == c).select("value", "spelling")
        text = F.col(f"after.`{c}`")
        spelled = versions.join(own, text == F.col("value"), "left")
        versions = spelled.select("before", F.col("after").withField(f"`{c}`", F.coalesce("spelling", text)).alias("after"))
    return versions


def with_replaced(versions: DataFrame, columns: Sequence[str], name: str = "replaced") -> DataFrame:
    """The columns of ``after``, and in ``name`` the value in ``before`` of every cell that differs.

    Few cells do, so this takes hardly more room than one version of each row. :func:`before_and_after` undoes it.
    """
    old = {c: F.col(f"before.`{c}`") for c in columns}
    cells = [F.when(~old[c].eqNullSafe(F.col(f"after.`{c}`")), F.struct(old[c].alias("old"))).alias(c) for c in columns]
    return versions.select("after.*", F.struct(*cells).alias(name))


def before_and_after(df: DataFrame, columns: Sequence[str], name: str = "replaced") -> DataFrame:
    """``before, after`` of a table made by :func:`with_replaced`."""
    old = [value_before(c, name) for c in columns]
    return df.select(F.struct(*old).alias("before"), F.struct(*[quoted(c) for c in columns]).alias("after"))


def value_before(column: str, name: str = "replaced") -> Column:
    """The value that ``column`` had in ``before``, in a table made by :func:`with_replaced`."""
    replaced = F.col(f"{name}.`{column}`")
    return F.when(replaced.isNull(), quoted(column)).otherwise(replaced["old"]).alias(column)


def has_replaced(columns: Sequence[str], name: str = "replaced") -> Column:
    """Whether any cell differs in a row made by :func:`with_replaced`."""
    return reduce(or_, [F.col(f"{name}.`{c}`").isNotNull() for c in columns])


def changed_cells(columns: Sequence[str]) -> Column:
    """The cells in which ``after`` differs from ``before``, as texts: a list of ``column_name, old, new``."""
    cells = []
    for c in columns:
        old, new = F.col(f"before.`{c}`"), F.col(f"after.`{c}`")
        change = F.struct(F.lit(c).alias("column_name"), old.cast("string").alias("old"), new.cast("string").alias("new"))
        cells.append(F.when(~old.eqNullSafe(new), change))
    return F.array_compact(F.array(*cells))
