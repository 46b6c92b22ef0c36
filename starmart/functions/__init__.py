"""Column expressions shared by the jobs; all are built-in Spark expressions."""

from starmart.functions.calendar import calendar_date, weekday_name, weekday_number
from starmart.functions.money import line_amount
from starmart.functions.names import full_name

__all__ = ["calendar_date", "weekday_name", "weekday_number", "line_amount", "full_name"]
