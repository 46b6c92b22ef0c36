"""Name expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def full_name(first: str = "FirstName", last: str = "LastName") -> Column:
    """First name, one space, last name, exactly as stored; null if either part is null."""
    return F.concat(F.col(first), F.lit(" "), F.col(last))
