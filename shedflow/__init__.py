"""Spark pipelines for the order, lab and pricing data of a reptile genetic-testing shop.

``functions`` builds SQL expressions, ``sources`` handles I/O, ``operators`` contains DataFrame
transformations, ``jobs`` and ``streaming`` publish tables, and ``plans`` holds the named queries.
"""

__version__ = "0.1.0"
