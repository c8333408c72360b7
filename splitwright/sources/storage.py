"""Where jobs keep what they write, and how they recognise their inputs.

Every executor must reach the folders a job writes, so the default location is the
shared folder the session names in ``spark.checkpoint.dir``.  Nothing here falls back to
a machine-local folder.  File-system calls go through Hadoop's ``FileSystem`` so that
the same code works on local disks, HDFS and object stores; they touch metadata only.
"""

from __future__ import annotations

import hashlib
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; an error if none is configured."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set: name a folder that every executor can reach")
    return d.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` use the shared folder of :func:`shared_dir`."""
    d = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(d)
    return d


def new_run_id() -> str:
    """A sortable, unique name for one run: UTC time, then random hex."""
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared folder for one run of ``purpose``."""
    return f"{shared_dir(spark)}/splitwright/{purpose}/{new_run_id()}"


def filesystem(spark: SparkSession, path: str):
    """Hadoop ``Path`` and ``FileSystem`` for ``path``, as configured for the session."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = filesystem(spark, path)
    return bool(fs.exists(p))


def list_files(spark: SparkSession, root: str, suffix: str = "") -> list[tuple[str, int]]:
    """Every file under ``root`` (recursively) ending in ``suffix``: ``(path, bytes)``."""
    p, fs = filesystem(spark, root)
    if not fs.exists(p):
        return []
    it = fs.listFiles(p, True)
    out = []
    while it.hasNext():
        st = it.next()
        name = st.getPath().toString()
        if name.endswith(suffix):
            out.append((name, int(st.getLen())))
    return out


def list_dirs(spark: SparkSession, root: str) -> list[str]:
    """Names of the folders directly under ``root`` (no recursion; empty if ``root`` is absent)."""
    p, fs = filesystem(spark, root)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory())


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Move a file this run wrote to its final name (parent folders are created)."""
    jvm = spark.sparkContext._jvm
    s, fs = filesystem(spark, src)
    d = jvm.org.apache.hadoop.fs.Path(dst)
    fs.mkdirs(d.getParent())
    if not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")


def remove_dir(spark: SparkSession, path: str) -> None:
    """Remove a folder that this process has written, with all it holds."""
    p, fs = filesystem(spark, path)
    fs.delete(p, True)


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file (fails if it exists)."""
    p, fs = filesystem(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text_file(spark: SparkSession, path: str) -> str:
    """Contents of a small text file such as a manifest or commit record."""
    p, fs = filesystem(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Short digest of the names, sizes and modification times of the files under ``paths``.

    A changed input gives a new fingerprint, so stored results made from the old input
    are not mistaken for current ones.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    file = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")  # contents are not read
    return hashlib.sha256(repr(tuple(files.agg(F.count(F.lit(1)), F.sum(file)).first())).encode()).hexdigest()[:16]
