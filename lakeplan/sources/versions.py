"""Which versions of a table were written completely."""

from __future__ import annotations

from pyspark.sql import SparkSession


def committed_folders(spark: SparkSession, root: str, key: str) -> list[str]:
    """Values of the folders ``<key>=<value>`` under ``root`` whose write ended well.

    Spark marks a finished write with ``_SUCCESS``, also one without rows.  No
    folder yet means no values; any other failure to list them is raised.
    """
    marks = spark._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{key}=*/_SUCCESS")
    files = marks.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).globStatus(marks)
    return [f.getPath().getParent().getName().removeprefix(f"{key}=") for f in files or []]


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Numbers of the complete folders ``v=<n>`` under ``root``, in order."""
    return sorted(map(int, committed_folders(spark, root, "v")))
