"""Session helpers: shipping the package to executors and choosing a work folder.

Jobs that write tables (documents, frames, indexes, weights, stream sinks) put them
under the folder the cluster names in ``spark.checkpoint.dir``. That folder is meant
to be shared storage that every executor and the driver can reach, so written tables
and checkpoints survive the loss of an executor. Only a local-mode session with no
such setting gets a private folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

_SHIPPED: set[int] = set()


def _package_dir() -> str:
    return os.path.dirname(os.path.abspath(__file__))


def ship_package(spark: SparkSession) -> None:
    """Make ``tracklens`` importable in Python workers (once per SparkContext).

    Functions handed to ``mapInArrow``/``applyInPandas`` are pickled by reference to
    their module, so executors must be able to import the package.
    """
    sc = spark.sparkContext
    key = id(sc._jsc)
    if key in _SHIPPED:
        return
    out_dir = tempfile.mkdtemp(prefix="tracklens-pkg-")
    archive = os.path.join(out_dir, "tracklens.zip")
    root = _package_dir()
    parent = os.path.dirname(root)
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _dirs, files in os.walk(root):
            if "__pycache__" in folder:
                continue
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, parent))
    sc.addPyFile(archive)
    _SHIPPED.add(key)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local-mode session without the setting gets a fresh private folder, which is
    then also registered as its checkpoint folder. A cluster session without it is
    an error: a machine-local folder would not survive the loss of an executor.
    """
    conf_value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not conf_value:
        conf_value = spark.conf.get("spark.checkpoint.dir", None)
    if conf_value:
        return conf_value.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return os.path.dirname(current.rstrip("/"))
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write tables need a shared folder"
        )
    local = tempfile.mkdtemp(prefix="tracklens-work-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def work_dir(spark: SparkSession, name: str, fresh: bool = True) -> str:
    """A folder for one job's written tables under the checkpoint root.

    With ``fresh`` every call gets a new folder, so separate runs never share state;
    otherwise the same name gives the same folder, for state that must persist.
    """
    base = f"{checkpoint_root(spark)}/tracklens/{name}"
    return f"{base}/{uuid.uuid4().hex}" if fresh else base


def prepare(spark: SparkSession) -> SparkSession:
    """Ship the package and make sure a work folder exists."""
    ship_package(spark)
    checkpoint_root(spark)
    return spark
