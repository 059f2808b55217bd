"""Path utilities built on the same Hadoop FileSystem API that Spark uses."""

import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def fail_if_exists(spark: SparkSession, path: str) -> None:
    """Raise if the output path exists. Use this to fail fast before a long computation."""
    if exists(spark, path):
        raise FileExistsError(f"{path} already exists")


@contextmanager
def superseding(spark: SparkSession, folder: str, own: str) -> Iterator[str]:
    """Yield an unused output path whose contents end up at ``folder`` on successful exit.

    Existing output stays in place until the new output is complete, then moves to a sibling backup,
    ``_earlier-<name>-<id>``, which Spark's readers ignore. If any entry in ``folder`` does not match
    the glob ``own``, the folder is not considered previous output and ``FileExistsError`` is raised.
    """
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        yield folder
        return
    hadoop = spark._jvm.org.apache.hadoop.fs
    n_matched = len(file_system.listStatus(hadoop_path, hadoop.GlobFilter(own)))
    if n_matched < len(file_system.listStatus(hadoop_path)):
        raise FileExistsError(
            f"{folder} holds more than an earlier result; not replacing it"
        )

    hadoop_path = file_system.makeQualified(hadoop_path)
    parent = hadoop_path.getParent()
    name = f"{hadoop_path.getName()}-{uuid.uuid4().hex}"
    staging_path, backup_path = (
        hadoop.Path(f"{parent}/_{prefix}-{name}") for prefix in ("draft", "earlier")
    )
    try:
        yield str(staging_path)
    except BaseException:
        remove_own_folder(spark, str(staging_path))
        raise
    for source, target in ((hadoop_path, backup_path), (staging_path, hadoop_path)):
        if not file_system.rename(source, target):
            raise OSError(f"could not rename {source} to {target}")
    log.info("kept the earlier result as %s", backup_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder. Use only on folders the caller named and created in this run."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.delete(hadoop_path, True)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a small folder's direct children, or an empty list if it is missing."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    entries = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else []
    )
    return [entry.getPath().getName() for entry in entries]


def list_scanned_files(df: DataFrame) -> DataFrame:
    """Return the ``uri`` of each input file of a scan, without transferring the list to Python."""
    spark, jvm = df.sparkSession, df.sparkSession._jvm
    uris = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(df._jdf.inputFiles())
    dataset = spark._jsparkSession.createDataset(
        uris, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(dataset.toDF(), spark).toDF("uri")


def qualify_uri(spark: SparkSession, path: str) -> str:
    """Resolve a relative or schemeless path to the fully qualified URI that Spark would use."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
