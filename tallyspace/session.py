"""Session-level helpers: checkpoint folder and lineage cutting.

Iterative jobs (farthest-first traversal, greedy matching, global ranking) cut their lineage with
reliable checkpoints written to the folder the cluster names in ``spark.checkpoint.dir``. A local
session without that setting gets a fresh scratch folder, which is only acceptable on one machine.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's reliable checkpoint folder, creating one only for local sessions."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; iterative jobs need a shared folder to checkpoint to"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyspace-ckpt-"))
    return sc.getCheckpointDir()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to the reliable checkpoint folder and return the checkpointed frame.

    Unlike a local checkpoint, the data survives the loss of the executor that computed it.
    """
    checkpoint_dir(df.sparkSession)
    # Persist first: writing the checkpoint files would otherwise compute the plan a second time.
    cached = df.persist()
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for intermediate tables of one run."""
    import uuid

    root = checkpoint_dir(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex}"


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table in the shared folder and return a frame that reads it.

    Unlike a checkpoint the table has a known size, so Spark can choose how to join it.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors' Python workers.

    Operators that run NumPy kernels in Python workers need the package there. When it is not
    installed on the cluster, a zip of it is added once per application with ``addPyFile``,
    which distributes it like ``--py-files``.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    import tallyspace

    root = os.path.dirname(os.path.abspath(tallyspace.__file__))
    folder = tempfile.mkdtemp(prefix="tallyspace-pyfiles-")
    archive = os.path.join(folder, "tallyspace.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for here, dirs, files in os.walk(root):
            dirs[:] = [d for d in dirs if d != "__pycache__"]
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(here, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    sc.addPyFile(archive)
    _SHIPPED.add(app)
