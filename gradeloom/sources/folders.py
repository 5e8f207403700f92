"""Path and checkpoint helpers for the cluster's shared file system."""

import hashlib
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64

from gradeloom.session import unless_set

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# A step's shuffle files are not needed once its table is written, but Spark would keep them until garbage collection.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

Stage = Callable[[DataFrame], DataFrame]


def escape_glob(path: str) -> str:
    """Escape Hadoop glob metacharacters so that the path matches literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path, using the session's configuration."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
        hadoop_path,
    )


def list_matching_paths(spark: SparkSession, glob: str) -> list[str]:
    """Return the paths that match a glob."""
    file_system, pattern = _get_filesystem_and_path(spark, glob)
    return [
        status.getPath().toString() for status in file_system.globStatus(pattern) or []
    ]


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so that equivalent paths compare equal."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def fingerprint_files(spark: SparkSession, path: str) -> str:
    """Return a short digest that changes when a file under the path is added, removed or rewritten."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(escape_glob(path))
    )
    file_stats = files_df.agg(
        F.count("*"), bit_xor(xxhash64("path", "length", "modificationTime"))
    ).first()
    return digest(*file_stats)


def digest(*parts: object) -> str:
    """Hash the values into a short hex string that is safe to use in a commit label."""
    return hashlib.sha256(repr(parts).encode()).hexdigest()[:16]


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder for intermediate data, which must be accessible to every executor.

    On a cluster, configure it with ``spark.checkpoint.dir``. Only a local session may leave that unset,
    in which case it gets a temporary folder that is deleted when the application exits.
    """
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if not folder:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        file_system, temp_path = _get_filesystem_and_path(
            spark, "file:" + tempfile.mkdtemp(prefix="gradeloom-")
        )
        file_system.deleteOnExit(temp_path)
        context.setCheckpointDir(temp_path.toString())
        folder = context.getCheckpointDir()
    return folder.rstrip("/")


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir``, or a unique path under the shared folder if it is not set, as in a trial run."""
    return (
        str(out_dir)
        if out_dir
        else f"{get_shared_folder(spark)}/gradeloom-{uuid.uuid4().hex}"
    )


def truncate_lineage(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared folder, so that it survives executor loss."""
    spark = rows.sparkSession
    checkpoint_dir = qualify_path(spark, get_shared_folder(spark))
    # Spark reads the setting only at startup, so a value set later must be applied explicitly.
    if not f"{spark.sparkContext.getCheckpointDir()}/".startswith(f"{checkpoint_dir}/"):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return rows.checkpoint()


def staged(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame as Parquet in a new folder that is deleted when the application exits.

    Unlike ``truncate_lineage``, this gives Spark accurate size statistics before it plans the next join,
    so it can broadcast a small result without first shuffling the other side.
    """
    spark = rows.sparkSession
    folder = resolve_output_folder(spark, None)
    staged_df = _materialize_to_parquet(rows, folder)
    file_system, staging_path = _get_filesystem_and_path(spark, folder)
    file_system.deleteOnExit(staging_path)
    return staged_df


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function like ``staged`` whose tables are deleted when the context exits.

    A multi-step job therefore uses disk space for its own steps only. Its final result must be
    materialized with ``staged`` to outlive the context.
    """
    folder = resolve_output_folder(spark, None)
    step_counter = count()
    try:
        with unless_set(spark, _SHUFFLE_CLEANUP_SETTINGS):
            yield lambda rows: _materialize_to_parquet(
                rows, f"{folder}/step-{next(step_counter)}"
            )
    finally:
        file_system, scratch_path = _get_filesystem_and_path(spark, folder)
        file_system.delete(scratch_path, True)


def _materialize_to_parquet(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(folder))
