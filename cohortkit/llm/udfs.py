"""Arrow functions whose code the Python workers can import."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from cohortkit.runtime import ship_package


def arrow_function(returns: str) -> Callable:
    """``arrow_udf`` for functions that use this package, which the active session's workers get first."""
    ship_package(SparkSession.active())
    return F.arrow_udf(returns)
