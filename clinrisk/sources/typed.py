"""Typed application tables: rows to be appended are cast to the declared types, and columns they lack get their defaults."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WHOLE = ("tinyint", "smallint", "int", "bigint")


@dataclass(frozen=True)
class TableColumn:
    """A column of an application table; without ``default``, rows that don't supply it hold NULL."""

    name: str
    type: str
    default: Callable[[], Column] | None = None


def fitted(value: Column, to: str) -> Column:
    """``value`` as type ``to``: rounded half away from zero, NULL if it doesn't fit."""
    return (F.round(value) if to in _WHOLE else value).try_cast(to)


def conform(rows: DataFrame, columns: Sequence[TableColumn]) -> DataFrame:
    """``rows`` as rows of the table. A supplied NULL stays NULL; columns that the table doesn't have are left out."""
    def of(column: TableColumn) -> Column:
        if column.name not in rows.columns:
            return (column.default() if column.default else F.lit(None)).cast(column.type)
        plain = rows.schema[column.name].dataType.simpleString() == column.type
        return F.col(column.name) if plain else fitted(F.col(column.name), column.type)
    return rows.select(*[of(column).alias(column.name) for column in columns])
