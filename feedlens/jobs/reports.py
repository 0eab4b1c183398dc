"""Metrics collection for job run reports."""

from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

Report = dict[str, Any]

_MAX_EXAMPLES = 5


class RowCountObserver:
    """Collects total and per-condition row counts during an action, without an extra scan.

    Rows recomputed after an executor is lost are counted again, so use these counts only for
    reporting and never to compute results.
    """

    def __init__(self, rows: DataFrame, **conditions: Column):
        self._source = rows
        self._counts = [F.count("*").alias("rows")]
        self._counts += [
            F.count_if(cond).alias(name) for name, cond in conditions.items()
        ]
        self._observation = Observation()
        self.rows = rows.observe(self._observation, *self._counts)

    def result(self) -> Report:
        """Return the observed counts. Call this only after an action has run on ``rows``."""
        try:
            return self._observation.get
        except Py4JJavaError:
            # Spark prunes a stage that outputs no rows, along with its metrics, so recompute them.
            return self._source.agg(*self._counts).first().asDict()


def count_with_examples(lines: DataFrame) -> Report:
    """Return the number of invalid lines and a few examples."""
    return {
        "count": lines.count(),
        "examples": [row.line for row in lines.take(_MAX_EXAMPLES)],
    }
