"""Stored tables and exports.

Every job stores its outputs under one workspace folder: Parquet tables under
``tables/`` and headed CSV exports under ``exports/``. Each write of a name goes
to a new numbered folder ``run=<n>``, and readers take the newest that is
complete. So a rerun replaces the earlier output without deleting it, a failed
write leaves the earlier one in use, and a table may be read while it is
replaced. Old runs stay until whoever owns the workspace cleans it.

The workspace is taken from the session: ``staykit.workspace`` if set, else a
``staykit`` folder under ``spark.checkpoint.dir`` (the shared folder a cluster
names for lineage cuts). Outputs of different source folders are kept apart
by a digest of the source path.
"""

from __future__ import annotations

import hashlib
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WORKSPACE_CONF = "staykit.workspace"


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's shared folder: ``spark.checkpoint.dir``, or the one set
    on the context. A session on one machine that names none gets a temporary
    folder; on a cluster there is no such folder that all executors see."""
    context = spark.sparkContext
    value = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not value and re.match(r"local(\[|$)", context.master):
        context.setCheckpointDir(tempfile.mkdtemp(prefix="staykit-"))
        value = context.getCheckpointDir()
    return value


def numbered_folders(spark: SparkSession, root: str, label: str) -> dict[int, bool]:
    """The numbers of the folders ``<label>=<number>`` in ``root``, ascending,
    and whether a write ended there."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return {}
    found = {}
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith(f"{label}="):
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            found[int(name[len(label) + 1 :])] = fs.exists(marker)
    return dict(sorted(found.items()))


def next_folder(spark: SparkSession, root: str, label: str = "run") -> str:
    """A numbered folder in ``root`` that doesn't exist yet."""
    return f"{root}/{label}={max(numbered_folders(spark, root, label), default=-1) + 1}"


def newest_folder(spark: SparkSession, root: str, label: str = "run") -> str | None:
    """The last numbered folder in ``root`` that was written to its end."""
    complete = [number for number, ended in numbered_folders(spark, root, label).items() if ended]
    return f"{root}/{label}={complete[-1]}" if complete else None


class Workspace:
    """A folder of stored tables and exports for one source folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_source(cls, spark: SparkSession, source_dir: str) -> "Workspace":
        base = spark.conf.get(WORKSPACE_CONF, None)
        if not base:
            ckpt = checkpoint_dir(spark)
            if not ckpt:
                raise RuntimeError(
                    f"set {WORKSPACE_CONF} or spark.checkpoint.dir to a shared folder for stored outputs"
                )
            base = ckpt.rstrip("/") + "/staykit"
        digest = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
        return cls(spark, f"{base.rstrip('/')}/{digest}")

    def table_path(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def export_path(self, name: str) -> str:
        return f"{self.root}/exports/{name}"

    def new_model_path(self, name: str) -> str:
        """A folder for a newly fitted model; earlier ones stay."""
        return f"{self.root}/models/{name}-{uuid.uuid4().hex}"

    def state_path(self, name: str) -> str:
        return f"{self.root}/state/{name}"

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as table ``name``, in place of the earlier one, and
        return the stored table read back (lineage starts at the files)."""
        folder = next_folder(self.spark, self.table_path(name))
        df.write.parquet(folder)
        return self.spark.read.parquet(folder)

    def load(self, name: str) -> DataFrame:
        """The newest complete table ``name``."""
        folder = newest_folder(self.spark, self.table_path(name))
        if folder is None:
            raise FileNotFoundError(f"no stored table {name!r} in {self.root}")
        return self.spark.read.parquet(folder)

    def exists(self, name: str) -> bool:
        return newest_folder(self.spark, self.table_path(name)) is not None

    def exported(self, name: str) -> bool:
        return newest_folder(self.spark, self.export_path(name)) is not None

    def export_csv(self, df: DataFrame, name: str, single_file: bool = False, folder: str | None = None) -> int:
        """Export a headed CSV (NULL as an empty field) and return its row
        count. ``single_file`` is for bounded summaries only. A ``folder``
        outside the workspace must not exist yet."""
        if untyped := [f.name for f in df.schema if isinstance(f.dataType, T.NullType)]:
            df = df.withColumns({name: F.lit(None).cast("string") for name in untyped})
        written = Observation()
        counted = df.observe(written, F.count(F.lit(1)).alias("n"))
        out = counted.coalesce(1) if single_file else counted
        (
            out.write.option("header", True)
            .option("escape", '"')
            .option("nullValue", "")
            .option("emptyValue", "")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(folder or next_folder(self.spark, self.export_path(name)))
        )
        return written.get.get("n", 0)


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the session's checkpoint folder (shared
    storage on a cluster), cutting its lineage. The folder comes from
    ``spark.checkpoint.dir`` when the context has none yet."""
    spark = df.sparkSession
    folder = checkpoint_dir(spark)
    if not folder:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return df.checkpoint(eager=True)
