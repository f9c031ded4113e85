"""Brute-force reference implementations of every query, using in-memory loops and no shared library code.

Each function takes a ``Tables`` instance and returns the expected rows as tuples, in the query's column order.
"""
