"""Reusable DataFrame operators: aggregation before joins, ranking, checks, graph walks."""
