"""roadlens: fatal road-crash records as Spark DataFrame jobs.

Loads yearly crash archives, conforms drifting columns, decodes era-dependent
codes, builds typed marts, answers trend and ranking questions and forecasts
yearly deaths per state, all as Spark DataFrame operators.
"""

__version__ = "0.1.0"


def ship_code() -> None:
    """Send this package's code to Python workers with each task.

    Functions that run in Python workers (grouped and partition-wise pandas
    functions, stateful stream functions) are pickled together with the parts
    of this package they use, so executors need no installed copy.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
