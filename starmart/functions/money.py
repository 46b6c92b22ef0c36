"""Money expressions.  Amounts stay decimal end to end; nothing is summed as a double."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def line_amount(price: str = "UnitPrice", quantity: str = "Quantity") -> Column:
    """Exact amount of a sale line, price times quantity: decimal(21,2), null if either is null."""
    return (F.col(price) * F.col(quantity)).cast("decimal(21,2)")
