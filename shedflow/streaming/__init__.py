"""Structured Streaming jobs that keep a store up to date.

Each ``start_*`` function takes a store and one or more streaming DataFrames, and returns the running
query. No row is ever too late, so the state cannot expire: it lives in the store's tables rather than
in the state store. A batch appends only what it changes, and the functions that read these tables
back merge the parts.
"""
