"""Console output of records, printed by the executor that holds them.

Each record is printed as one JSON line on the executor's standard error, the
stream a container's log collector picks up; rows are serialised in the JVM, so
Python only writes finished lines.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Executors run this module's code; ship it with the task instead of requiring
# the package to be installed on every worker.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _print_partition(rows) -> None:
    out = sys.stderr
    for row in rows:
        out.write(row[0])
        out.write("\n")
    out.flush()


def echo(df: DataFrame) -> None:
    """Print every row of ``df`` as a JSON line."""
    df.select(F.to_json(F.struct(*df.columns))).foreachPartition(_print_partition)
