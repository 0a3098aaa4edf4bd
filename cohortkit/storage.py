"""Shared working folders for written stage outputs and checkpoints.

Jobs that must survive lost executors cut lineage by writing to the shared
folder the cluster names in ``spark.checkpoint.dir``. The setting is read from
the session; only a local-mode session without it gets a fresh private folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, configuring one only in local mode."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    root = tempfile.mkdtemp(prefix="cohortkit-")
    spark.conf.set("spark.checkpoint.dir", root)
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable, eager checkpoint into the shared checkpoint folder: later
    stages and recomputations after a lost executor start from it."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def work_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the shared checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table written once under the shared checkpoint root and read back."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when a file or folder exists on the cluster file system."""
    hpath, fs = _fs(spark, path)
    return bool(fs.exists(hpath))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a new small marker file holding ``text``; never replaces one."""
    hpath, fs = _fs(spark, path)
    out = fs.create(hpath, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def read_marker(spark: SparkSession, path: str) -> str:
    """Text of a marker file written by ``write_marker``."""
    hpath, fs = _fs(spark, path)
    stream = fs.open(hpath)
    reader = spark.sparkContext._jvm.java.io.BufferedReader(
        spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
    try:
        line = reader.readLine()
    finally:
        reader.close()
    return line or ""


def switch_folder(spark: SparkSession, new: str, folder: str) -> None:
    """Put the written folder ``new`` in the place of ``folder``.

    What stood there moves to a hidden folder beside it, and back if the switch fails. Nothing is deleted.
    """
    source, fs = _fs(spark, new)
    target, _ = _fs(spark, folder)
    aside, _ = _fs(spark, beside(folder, "replaced"))
    earlier = fs.exists(target)
    if earlier and not fs.rename(target, aside):
        raise OSError(f"can't move the earlier {folder} aside")
    if not fs.rename(source, target):
        if earlier:
            fs.rename(aside, target)
        raise OSError(f"can't move {new} to {folder}")


def beside(folder: str, purpose: str) -> str:
    """A new path next to ``folder`` that Spark's readers skip."""
    parent, _, name = folder.rstrip("/").rpartition("/")
    return f"{parent}/_{name}-{purpose}-{uuid.uuid4().hex[:12]}" if parent else f"_{name}-{purpose}-{uuid.uuid4().hex[:12]}"


def file_state(spark: SparkSession, files: list[str]) -> list[tuple[str, int, int]]:
    """(path, bytes, time of change) of files, with one listing a folder."""
    wanted, out = set(files), []
    for folder in sorted({f.rsplit("/", 1)[0] for f in files}):
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(spark.sparkContext._jvm.java.net.URI(folder))
        for status in path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path):
            name = f"{folder}/{status.getPath().toUri().getRawPath().rsplit('/', 1)[1]}"
            if name in wanted:
                out.append((name, status.getLen(), status.getModificationTime()))
    return sorted(out)
