"""Column functions that render values as text."""

from __future__ import annotations

from pyspark.sql import Column


def double_text(col: Column) -> Column:
    """A number as text that reads back to the same value.

    Spark's cast prints the shortest digits that round-trip for values in
    the range of grid measures (``235.094``, ``99.98``, ``100.0``).
    """
    return col.cast("string")
