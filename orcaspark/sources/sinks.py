"""Writers: the ledger as CSV, and reports as Brazilian-locale semicolon text.

Report text follows the published format: ';' separator, decimal comma, no thousands mark, the
raw rate rounded to 6 decimals and every other fractional number to 2 (half to even on the
scaled value), trailing zeros trimmed to one decimal, nulls as empty fields. Reports are small
(one row per entity or function), so each is written as one ordered file by a single task.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orcaspark.functions.numbers import report_decimal_text, report_money_text
from orcaspark.session import hadoop_fs

# Columns printed with six decimals in reports; other fractional columns get two.
SIX_DECIMAL_COLUMNS = ("rate",)


def csv_field(col: Column, dtype: T.DataType) -> Column:
    """One CSV field: null as empty, quoted (inner quotes doubled) when holding , " CR or LF."""
    if isinstance(dtype, T.StringType):
        needs_quotes = col.rlike('[,"\r\n]')
        quoted = F.concat(F.lit('"'), F.replace(col, F.lit('"'), F.lit('""')), F.lit('"'))
        text = F.when(needs_quotes, quoted).otherwise(col)
    else:
        text = col.cast("string")
    return F.coalesce(text, F.lit(""))


def csv_lines(df: DataFrame) -> DataFrame:
    """The rows of ``df`` as comma-separated text lines, plus one header line."""
    body = df.select(F.concat_ws(",", *[csv_field(F.col(f.name), f.dataType) for f in df.schema.fields]).alias("text"))
    header = df.sparkSession.createDataFrame([(",".join(df.columns),)], "text string")
    return header.unionByName(body)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a CSV file set with a header per file, readable back with declared types.

    ``path`` must not exist yet.
    """
    (
        df.write.mode("errorifexists")
        .option("header", "true")
        .option("sep", ",")
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("encoding", "UTF-8")
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read back a file set written by ``write_csv``."""
    return (
        spark.read.schema(schema)
        .option("header", "true")
        .option("sep", ",")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", "true")
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def report_field(col: Column, name: str, dtype: T.DataType) -> Column:
    """One report cell as locale text; empty when null."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        text = report_decimal_text(col, 6 if name in SIX_DECIMAL_COLUMNS else 2)
    elif isinstance(dtype, T.DecimalType):
        text = report_money_text(col) if dtype.scale > 0 else col.cast("string")
    else:
        text = col.cast("string")
    return F.coalesce(text, F.lit(""))


def report_lines(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Each row of ``df`` as one ';'-joined locale text line (column ``text``), other columns kept."""
    cols = list(columns or df.columns)
    types = {f.name: f.dataType for f in df.schema.fields}
    text = F.concat_ws(";", *[report_field(F.col(c), c, types[c]) for c in cols])
    return df.withColumn("text", text)


def report_header(columns: Sequence[str]) -> str:
    """The header line of a report: its column names joined by ';'."""
    return ";".join(columns)


def write_single_text_file(lines: DataFrame, order: Sequence[Column], header: str, path: str) -> int:
    """Write ``header`` then the ``text`` of ``lines`` sorted by ``order`` as one UTF-8 file.

    ``order`` holds sort orders over columns of ``lines``, named with ``F.col`` (the lines are
    sorted after a union with the header row). The file is staged next
    to ``path`` and takes its place, so a failed run leaves an older file as it was. Returns the number of data lines. Only for
    bounded reports: one task sorts and writes.
    """
    spark = lines.sparkSession
    fs, target = hadoop_fs(spark, path)
    body = lines.withColumn("_part", F.lit(1))
    head = spark.createDataFrame([(0, header)], "_part int, text string")
    for field in body.schema.fields:
        if field.name not in ("_part", "text"):
            head = head.withColumn(field.name, F.lit(None).cast(field.dataType))
    ordered = (
        head.select(*body.columns)
        .unionByName(body)
        .repartition(1)
        .sortWithinPartitions(F.col("_part"), *order)
        .select("text")
    )
    staging = f"{path}.staging-{uuid.uuid4().hex}"
    ordered.write.mode("errorifexists").text(staging)
    _, staging_path = hadoop_fs(spark, staging)
    parts = [st.getPath() for st in fs.listStatus(staging_path) if st.getPath().getName().startswith("part-")]
    jvm = spark.sparkContext._jvm
    replace = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    replace[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(parts[0].toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    files.rename(parts[0], fs.makeQualified(target), replace)
    fs.delete(staging_path, True)
    return lines.count()
