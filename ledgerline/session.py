"""Where jobs keep their outputs, checkpoints and intermediate tables.

Jobs write under the folder the cluster names in ``spark.checkpoint.dir``,
which every executor can reach. Nothing here is a machine-local temporary
folder unless the session runs on a local master and names no folder, as in
tests and single-machine runs.
"""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir`` or the context's checkpoint directory.
    When neither is set and the master is local, a fresh folder is created
    and registered; on a cluster an unset folder is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors"
            )
        root = tempfile.mkdtemp(prefix="ledgerline-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


LOG = logging.getLogger("ledgerline")


def work_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the checkpoint root;
    its location is logged at INFO level on the ``ledgerline`` logger."""
    folder = f"{checkpoint_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"
    LOG.info("%s writes to %s", job, folder)
    return folder


def filesystem(spark: SparkSession, path: str):
    """The cluster file system holding ``path``, and ``path`` as its path object."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system the cluster uses."""
    fs, hadoop_path = filesystem(spark, path)
    return bool(fs.exists(hadoop_path))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of folder ``path``, leaving out hidden and
    bookkeeping files (names starting with ``.`` or ``_``); empty when the
    folder does not exist."""
    fs, hadoop_path = filesystem(spark, path)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(n for n in names if not n.startswith((".", "_")))


def read_parquet_in_pieces(spark: SparkSession) -> None:
    """Let this session read Parquet without vectored I/O, unless it says how.

    Vectored reads fetch whole column chunks, and every thread that fetched one
    keeps a buffer of that size outside the Java heap. With columns of long
    texts that comes to hundreds of megabytes in each executor.
    """
    setting = "parquet.hadoop.vectored.io.enabled"
    if spark.conf.get(setting, None) is None:
        spark.conf.set(setting, "false")


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of the session.

    Code that runs Python on executors (``mapInPandas``) refers to functions
    of this package. When the package is not installed on the executors it
    is zipped once per application into a temporary folder of the driver and
    added with ``addPyFile``, which distributes it to every executor.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    import os
    import zipfile

    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = f"{tempfile.mkdtemp(prefix='ledgerline-pyfiles-')}/ledgerline.zip"
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(app)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create the small file ``path`` holding ``text``; an existing file is an error."""
    fs, hadoop_path = filesystem(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """The text of the small file ``path``."""
    fs, hadoop_path = filesystem(spark, path)
    jvm = spark.sparkContext._jvm
    stream = fs.open(hadoop_path)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()
