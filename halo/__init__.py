"""halo: neighborhood-centric graph analytics on Spark DataFrames.

A graph is a pair of DataFrames: ``vertices(id, attrs)`` and a directed edge
bag ``edges(src, dst)``.  The library selects center vertices by predicate,
extracts each center's 1-hop neighborhood, weighs, orders and batches the
neighborhoods, runs built-in or user computations on them, and counts
triangles and weak ties.  Every operator is a function from DataFrames to
DataFrames; Spark plans and runs the work.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]


def _pickle_by_value() -> None:
    """Send the library's functions to Python workers by value.

    Python UDFs defined here then work even when the workers cannot import
    this package (for example when it is on the caller's path only).
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_pickle_by_value()
