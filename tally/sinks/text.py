"""Writers of the delimited text outputs and of result tables.

Text output escapes nothing, so a NULL field cannot be written faithfully (``concat_ws`` would skip
it silently); the writers raise on NULL instead. Write Parquet for data that must be read back
losslessly.
"""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.exact import fail_unless


def _qualified(spark: SparkSession, path: str) -> str:
    """The full path with its file system, as Spark resolves relative paths and missing schemes."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    file_system = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return file_system.makeQualified(hadoop_path).toString().rstrip("/")


def refuse_own_input(df: DataFrame, path: str) -> None:
    """Raise if ``path`` is, holds or lies inside a file the plan of ``df`` reads.

    Overwriting a folder that the same plan reads would empty it before the read. A checkpointed plan
    no longer names its files: check the job's folders with :func:`refuse_input_folders` as well.
    """
    spark = df.sparkSession
    target = _qualified(spark, path)
    for source in df.inputFiles():
        src = _qualified(spark, unquote(source))
        if src == target or src.startswith(target + "/") or target.startswith(src + "/"):
            raise ValueError(f"refusing to write to {path}: the job reads {source}")


def refuse_input_folders(spark: SparkSession, path: str, folders: Sequence[str]) -> None:
    """Raise if ``path`` is or holds one of the input ``folders``, or lies in a table below one."""
    target = _qualified(spark, path)
    for folder in folders:
        src = _qualified(spark, folder)
        inside = target.removeprefix(src + "/").split("/")[0] if target.startswith(src + "/") else ""
        if src == target or src.startswith(target + "/") or inside.endswith(".parquet"):
            raise ValueError(f"refusing to write to {path}: the job reads {folder}")


def _text_fields(cols: Sequence[str]) -> list[Column]:
    return [F.col(c).cast("string") for c in cols]


def _no_nulls(cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return fail_unless(cond, "text output cannot hold a NULL field")


def key_value_lines(df: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """``k1,k2<TAB>v1,v2`` lines, one per row, in a single ``line`` column. NULL fields raise."""
    line = F.concat(
        F.concat_ws(",", *_text_fields(keys)), F.lit("\t"), F.concat_ws(",", *_text_fields(values))
    )
    return df.where(_no_nulls([*keys, *values])).select(line.alias("line"))


def tuple_lines(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(c1,c2,...)`` lines, one per row, in a single ``line`` column. NULL fields raise."""
    line = F.concat(F.lit("("), F.concat_ws(",", *_text_fields(cols)), F.lit(")"))
    return df.where(_no_nulls(cols)).select(line.alias("line"))


def write_key_values(
    df: DataFrame, keys: Sequence[str], values: Sequence[str], path: str
) -> None:
    """Write ``k1,k2<TAB>v1,v2`` lines as a text folder, replacing earlier output.

    Refuses a folder that the job itself reads.
    """
    refuse_own_input(df, path)
    key_value_lines(df, keys, values).write.mode("overwrite").text(path)


def write_lines(lines: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a one-column ``line`` DataFrame as a text folder (``errorifexists`` to never replace)."""
    if mode == "overwrite":
        refuse_own_input(lines, path)
    lines.write.mode(mode).text(path)


def write_tuples(df: DataFrame, cols: Sequence[str], path: str) -> None:
    """Write ``(c1,c2,...)`` lines as a text folder; fails if the folder already exists."""
    tuple_lines(df, cols).write.mode("errorifexists").text(path)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a result table as Parquet, replacing the previous version."""
    refuse_own_input(df, path)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
