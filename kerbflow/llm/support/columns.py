"""Column expression helpers for per-row array processing."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def nested_literal(value: object, data_type: str) -> Column:
    """Encode nested lists and dicts as one literal, so the query plan doesn't grow with them."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if a lambda references it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array, doubling the stride on each pass.

    Appending to an array inside ``aggregate`` would copy it once for every element.
    """
    passes = F.sequence(
        F.lit(0), F.log2(F.greatest(F.size(values), F.lit(1))).cast("int")
    )
    strides = F.transform(passes, lambda pass_index: F.pow(2, pass_index).cast("int"))

    def apply_pass(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc, lambda x, i: F.coalesce(combine(x, F.get(acc, i - stride)), x)
        )

    return F.aggregate(strides, values, apply_pass)
