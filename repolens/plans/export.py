"""CSV downloads of small reports (the registry, the author summary)."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType


def export_csv(df: DataFrame, folder: str, name: str, run_date: _dt.date | None = None) -> str:
    """Write ``df`` as one UTF-8 CSV file ``<folder>/<name>_<yyyy-MM-dd>.csv`` and return its path.

    Header line, comma separators, fields with a comma, quote or line break
    quoted with doubled quotes, no row numbers. A single file is what users
    download, so the rows are brought to one writer; use this for
    report-sized frames only.
    """
    spark = df.sparkSession
    day = (run_date or _dt.date.today()).isoformat()
    staging = f"{folder.rstrip('/')}/_staging-{name}-{uuid.uuid4().hex[:8]}"
    (
        df.coalesce(1)
        .write.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("lineSep", "\n")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(staging)
    )
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    src_dir = jvm.org.apache.hadoop.fs.Path(staging)
    fs = src_dir.getFileSystem(conf)
    parts = [s.getPath() for s in fs.listStatus(src_dir) if s.getPath().getName().startswith("part-")]
    target = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{name}_{day}.csv")
    fs.rename(parts[0], target)
    fs.delete(src_dir, True)
    return target.toString()


def read_csv_as_text(df_spark, path: str, columns: list[str]) -> DataFrame:
    """Read an exported CSV back with its header, every column as text."""
    schema = StructType([StructField(c, StringType(), True) for c in columns])
    return (
        df_spark.read.option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .schema(schema)
        .csv(path)
    )
