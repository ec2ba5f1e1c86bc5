"""Spark session helpers and the shared work area for written tables."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "barflow") -> SparkSession:
    """A session for local runs and tests; on a cluster use the cluster's own."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


WORK_DIR_KEY = "barflow.work_dir"


def work_root(spark: SparkSession) -> str:
    """The shared folder where jobs write tables, stream checkpoints and models.

    ``barflow.work_dir`` (a runtime setting, for example a sub-folder of the
    shared area for one run) wins; otherwise the folder named by
    ``spark.checkpoint.dir``. Only when neither is set (local runs and tests)
    is a fresh folder made and recorded under ``barflow.work_dir``.
    """
    root = spark.conf.get(WORK_DIR_KEY, None) or spark.conf.get("spark.checkpoint.dir", None) \
        or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        import tempfile
        root = tempfile.mkdtemp(prefix="barflow-")
        spark.conf.set(WORK_DIR_KEY, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_path(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared work area."""
    return f"{work_root(spark)}/barflow/{job}/{uuid.uuid4().hex}"


# Small driver-side file operations on the shared folder (markers, settings,
# listings) go through Hadoop's FileSystem, so the same code works on local
# disk, HDFS and object stores.

def _filesystem(path: str, spark: SparkSession | None = None):
    spark = spark or SparkSession.getActiveSession()
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def path_exists(path: str, spark: SparkSession | None = None) -> bool:
    fs, p = _filesystem(path, spark)
    return bool(fs.exists(p))


def is_directory(path: str, spark: SparkSession | None = None) -> bool:
    fs, p = _filesystem(path, spark)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def list_names(path: str, spark: SparkSession | None = None) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it is missing)."""
    fs, p = _filesystem(path, spark)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p)]


def make_dirs(path: str, spark: SparkSession | None = None) -> str:
    fs, p = _filesystem(path, spark)
    fs.mkdirs(p)
    return path


def write_text(path: str, text: str, spark: SparkSession | None = None) -> None:
    """Write (or replace) a small text file."""
    write_bytes(path, text.encode("utf-8"), spark)


def write_bytes(path: str, data: bytes, spark: SparkSession | None = None) -> None:
    """Write (or replace) a file that fits into the driver's memory."""
    fs, p = _filesystem(path, spark)
    out = fs.create(p, True)
    try:
        for at in range(0, len(data), 1 << 20):
            out.write(bytearray(data[at:at + (1 << 20)]))
    finally:
        out.close()


def read_text(path: str, spark: SparkSession | None = None) -> str:
    fs, p = _filesystem(path, spark)
    spark = spark or SparkSession.getActiveSession()
    stream = fs.open(p)
    try:
        return str(spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def content_stamp(path: str, spark: SparkSession | None = None) -> str:
    """Total size and latest modification time of a file or folder, to tell
    whether a stored input changed."""
    fs, p = _filesystem(path, spark)
    if not fs.exists(p):
        return "missing"
    return f"{fs.getContentSummary(p).getLength()}-{fs.getFileStatus(p).getModificationTime()}"
