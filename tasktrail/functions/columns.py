"""How often Spark computes a column, and how it joins a table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def once(value: Column) -> Column:
    """``value``, computed once per row however many expressions read it.

    Spark copies a projected expression into each of its uses, but not a generated one.
    """
    return F.explode(F.array(value))


def shuffled(rows: DataFrame) -> DataFrame:
    """``rows`` for a join that shuffles both sides, whatever size Spark expects them to have.

    It takes every text for 20 bytes and a text split into words for one row, so it would
    send tables of any size through the driver to all executors.
    """
    return rows.hint("merge")
