"""Helpers for inspecting Spark query plans."""

import io
from contextlib import redirect_stdout

from pyspark.sql import DataFrame


def final_plan(df: DataFrame) -> str:
    """Return the physical plan of ``df``. After a ``collect``, this is the final adaptive (AQE) plan."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().split("\n+- == Initial Plan ==")[0]
