"""Performance helpers that reduce evaluation cost without changing results."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so downstream filters and projections do not recompute it.

    The optimizer inlines an expression into every filter that references it, so a line would be
    parsed once per predicate. Generator output is not inlined.
    """
    return F.explode(F.array(expr))


def order_keys_for_sort(keys: Sequence[str]) -> list[str]:
    """Reverse coarse-to-fine keys so the most selective comes first, which speeds up sorting.

    Window functions and string or array aggregations sort by their keys. Spark's sorter caches
    only a prefix of the first key and must fetch full rows whenever prefixes are equal.
    """
    return list(reversed(keys))
