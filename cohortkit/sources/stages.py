"""Written stage outputs with completion marks, for jobs that resume.

Each attempt at a stage writes a new Parquet folder; after Spark commits it, a mark naming that attempt is
created. The mark's name holds the fingerprint of what the output was made from. On a rerun, a stage with a mark
of its present fingerprint is read back; one without, because it never finished or because its arguments or
inputs have changed, is computed again into a fresh folder. Nothing written earlier is ever removed or
overwritten. Reading the written output back also cuts the lineage, so a lost executor never re-runs
earlier stages.
"""

from __future__ import annotations

import hashlib
import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from cohortkit.storage import path_exists, read_marker, write_marker

MARKER = "_COMPLETE"


def fingerprint(*parts) -> str:
    """A digest of operator names, arguments, fingerprints of inputs and states of files."""
    return hashlib.sha256(json.dumps(parts, sort_keys=True, default=str).encode()).hexdigest()[:32]


class StageStore:
    """Stage outputs of one job under ``root`` (a shared folder)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.computed: list[str] = []
        self.reused: list[str] = []

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def marker(self, name: str, made_from: str = "") -> str:
        return f"{self.path(name)}/{MARKER}-{made_from}" if made_from else f"{self.path(name)}/{MARKER}"

    def is_complete(self, name: str, made_from: str = "") -> bool:
        return path_exists(self.spark, self.marker(name, made_from))

    def materialize(self, name: str, compute, made_from: str = "") -> DataFrame:
        """Return the stage's written output for the fingerprint ``made_from``, computing and writing it first unless
        a complete one exists."""
        marker = self.marker(name, made_from)
        if self.is_complete(name, made_from):
            self.reused.append(name)
        else:
            attempt = f"attempt-{uuid.uuid4().hex[:12]}"
            compute().write.parquet(f"{self.path(name)}/{attempt}")
            write_marker(self.spark, marker, attempt)
            self.computed.append(name)
        return self.spark.read.parquet(f"{self.path(name)}/{read_marker(self.spark, marker)}")
