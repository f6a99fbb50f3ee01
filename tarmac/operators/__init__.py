"""Generic DataFrame operators: projections, filters, joins, aggregates, ranking and skew handling.

Nothing here knows about airlines; the airline jobs in :mod:`tarmac.plans` compose these.
"""
