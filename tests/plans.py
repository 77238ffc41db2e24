"""Helpers for inspecting Spark physical plans."""

import re

from pyspark.sql import DataFrame


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text, one operator per line, starting with the final operator."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_partition_counts(df: DataFrame, key: str) -> list[int]:
    """Return the partition count of each hash shuffle whose first partitioning column is `key`."""
    return [
        int(n)
        for n in re.findall(
            rf"Exchange hashpartitioning\({key}#.*?, (\d+)\), [A-Z]",
            get_physical_plan(df),
        )
    ]
