"""Directory operations that DataFrame readers and writers lack, for any Hadoop-compatible file system."""

from uuid import uuid4

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in `folder`, or an empty list if it doesn't exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    return (
        [entry.getPath().getName() for entry in fs.listStatus(hadoop_path)]
        if fs.exists(hadoop_path)
        else []
    )


def create_empty_file(spark: SparkSession, path: str) -> None:
    """Create an empty file and any missing parent directories. Fails if the file exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.create(hadoop_path, False).close()


def create_run_folder(spark: SparkSession, parent_dir: str) -> str:
    """Create a uniquely named directory under `parent_dir` that is deleted when the application exits."""
    run_dir = f"{parent_dir}/basinscope-{uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, run_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return run_dir
