"""Batch jobs that read a store, apply operators and write the output.

A job that takes a ``Store`` publishes all of its tables as one new version and returns the store at
that version. Open the store with an ``output`` to leave the input location unchanged.
"""
