"""Small file-system steps through Hadoop's API, for any store that Spark reads."""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    return spark._jvm.org.apache.hadoop.fs.Path(path)


def _file_system(spark: SparkSession, path: str):
    return _path(spark, path).getFileSystem(spark._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    return _file_system(spark, path).exists(_path(spark, path))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders directly in ``folder``, hidden ones left out."""
    names = [s.getPath().getName() for s in _file_system(spark, folder).listStatus(_path(spark, folder))]
    return sorted(n for n in names if not n.startswith(("_", ".")))


def read_file(spark: SparkSession, path: str) -> str:
    """Text of a small file."""
    stream = _file_system(spark, path).open(_path(spark, path))
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def create_file(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small file that appears whole, in one step; False if there is one already."""
    fs, target = _file_system(spark, path), _path(spark, path)
    draft = _path(spark, f"{path.rsplit('/', 1)[0]}/.{uuid.uuid4().hex}")
    stream = fs.create(draft, False)
    stream.write(bytearray(text.encode()))
    stream.close()
    if not fs.exists(target) and fs.rename(draft, target):
        return True
    fs.delete(draft, False)
    return False


def partition_value(name: str) -> str:
    """``value`` of a partition folder called ``column=value``."""
    return unquote(name.split("=", 1)[1])


def replace_file(spark: SparkSession, source: str, target: str) -> None:
    """Move one file to ``target``, replacing a file of that name in one step."""
    if _file_system(spark, target).rename(_path(spark, source), _path(spark, target)):
        return  # a store that doesn't replace files this way refuses, and is asked to below
    fs = spark._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(getattr(fs, "Options$Rename"), 1)
    options[0] = getattr(fs, "Options$Rename").OVERWRITE
    context = fs.FileContext.getFileContext(_path(spark, target).toUri(), spark._jsc.hadoopConfiguration())
    context.rename(context.makeQualified(_path(spark, source)), context.makeQualified(_path(spark, target)), options)


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Move a folder to ``target``, where nothing may be yet, in one step."""
    fs = _file_system(spark, target)
    fs.mkdirs(_path(spark, target).getParent())
    if fs.exists(_path(spark, target)) or not fs.rename(_path(spark, source), _path(spark, target)):
        raise FileExistsError(f"{source} can't be moved to {target}")


def set_modified(spark: SparkSession, path: str, millis: int) -> None:
    """Give a file a modification time, in milliseconds since 1970."""
    _file_system(spark, path).setTimes(_path(spark, path), millis, -1)


def is_missing_path(error: AnalysisException) -> bool:
    """Whether a read failed only because nothing is there yet."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")
