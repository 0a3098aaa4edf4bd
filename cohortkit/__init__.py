"""cohortkit: customer and risk analytics on Spark DataFrames.

Every operator is a function from Spark DataFrames to Spark DataFrames.
Passes over rows run as Spark jobs; only small fitted summaries (bin edges,
model weights, per-partition counts) ever reach the driver.
"""

__version__ = "0.1.0"
