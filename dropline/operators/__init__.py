"""Generic DataFrame operators: conforming, row-level changes, history, ranking.

Selections, filters, joins, sorts and plain aggregates are single Spark calls
(``select``, ``where``, ``Column.between``, ``Column.isin``, ``join``,
``orderBy``, ``agg``) and are used directly rather than wrapped.
"""
