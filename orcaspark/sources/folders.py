"""Report text as plain files: one UTF-8 file per target folder, written by the tasks that unpack it."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orcaspark.config import DEFAULT_LAYOUT, LakeLayout
from orcaspark.functions.text import strip_prefix, year_of_folder
from orcaspark.session import hadoop_fs

CHUNK_BYTES = 1 << 20


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its scheme, as Spark's file sources write it in their ``path`` column."""
    fs, jpath = hadoop_fs(spark, path)
    return str(fs.makeQualified(jpath).toString()).rstrip("/")


def write_reports(archives: DataFrame, root: str, layout: LakeLayout = DEFAULT_LAYOUT) -> int:
    """Write the report of each row of ``archives(target, content)`` to its target folder; return how many.

    The Latin-1 member is written as UTF-8 with its line ends kept, a piece at a time, to a hidden file
    that then takes the report's place: a failed or repeated task leaves a whole report.
    """
    wanted, name = layout.member_name.lower(), layout.landed_file

    def write(batches: Iterator) -> Iterator:
        import io
        import zipfile

        from pyarrow import fs as arrow_fs

        store, base = arrow_fs.FileSystem.from_uri(root)
        for rows in batches:
            for target, content in zip(rows["target"], rows["content"]):
                folder = f"{base}/{target}"
                store.create_dir(folder, recursive=True)
                staged = f"{folder}/.{name}.{uuid.uuid4().hex}"
                with zipfile.ZipFile(io.BytesIO(content)) as archive, store.open_output_stream(staged) as out:
                    member = next(
                        i for i in archive.infolist() if not i.is_dir() and i.filename.rsplit("/", 1)[-1].lower() == wanted
                    )
                    with archive.open(member) as report:
                        while piece := report.read(CHUNK_BYTES):
                            out.write(piece.decode("latin-1").encode("utf-8"))
                store.move(staged, f"{folder}/{name}")
            yield rows[["target"]]

    return archives.select("target", "content").mapInPandas(write, "target string").count()


def report_files(spark: SparkSession, root: str, layout: LakeLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Every report file under ``root``: target folder, the year it names, size and SHA-256."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", layout.landed_file)
        .load(root)
    )
    target = F.regexp_extract(strip_prefix(F.col("path"), f"{qualified(spark, root)}/"), r"^(.*)/[^/]*$", 1)
    return files.select(
        target.alias("target"),
        year_of_folder(F.regexp_extract(target, r"([^/]*)$", 1)).alias("fiscal_year"),
        F.col("length").alias("bytes"),
        F.sha2("content", 256).alias("sha256"),
    )
