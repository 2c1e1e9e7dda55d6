"""Count the tokens of each document in flat token files that have no index."""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orcaspark.session import hadoop_fs

BLOCK_TOKENS = 1 << 20
URI_MARKS = "/:@"  # Spark gives paths unescaped, Arrow takes them escaped except for these


def token_ranges(files: DataFrame, dtype: str = "uint16", block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """(path, block, first_byte, n_bytes), one row per block of ``files(path, length)``, dealt out evenly.

    Bytes after the last whole token of a file are an error, as its ids would be read from the wrong place.
    """
    width = np.dtype(dtype).itemsize
    size = block_tokens * width
    whole = F.when(F.col("length") % width == 0, F.col("length")).otherwise(
        F.raise_error(F.concat(F.lit(f"not a whole number of {dtype} tokens: "), "path")).cast("long")
    )
    blocks = files.filter("length > 0").select("path", whole.alias("length"))
    blocks = blocks.select("path", "length", F.explode(F.sequence(F.lit(0), F.floor((F.col("length") - 1) / size))).alias("block"))
    first = F.col("block") * size
    ranges = blocks.select("path", "block", first.alias("first_byte"), F.least(F.lit(size), F.col("length") - first).alias("n_bytes"))
    return ranges.repartition("path", "block")


def _block(path: str, block: int, first_token: int, tokens: np.ndarray, separator: int) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "path": pa.array([path], pa.string()),
            "block": pa.array([block], pa.int64()),
            "n_tokens": pa.array([len(tokens)], pa.int64()),
            "ends": pa.array([np.flatnonzero(tokens == separator) + first_token], pa.list_(pa.int64())),
        }
    )


BLOCKS = "path string, block long, n_tokens long, ends array<long>"


def range_blocks(ranges: DataFrame, separator: int, dtype: str = "uint16") -> DataFrame:
    """The rows of ``separator_blocks`` for ``token_ranges``; a task reads only its ranges from the shared file system."""
    width = np.dtype(dtype).itemsize

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, name = arrow_fs.FileSystem.from_uri(quote(row["path"], safe=URI_MARKS))
                with store.open_input_file(name) as file:
                    content = file.read_at(row["n_bytes"], row["first_byte"])
                if len(content) != row["n_bytes"]:
                    raise OSError(f"{row['path']} became shorter while it was read")
                yield _block(row["path"], row["block"], row["first_byte"] // width, np.frombuffer(content, dtype), separator)

    return ranges.mapInArrow(scan, BLOCKS)


def separator_blocks(files: DataFrame, separator: int, dtype: str = "uint16", block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """(path, block, n_tokens, ends) of ``files(path, content)``: where documents end, counted from the file's start."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                tokens = np.frombuffer(content.as_buffer() or b"", dtype)
                for block, at in enumerate(range(0, len(tokens), block_tokens)):
                    yield _block(path.as_py(), block, at, tokens[at : at + block_tokens], separator)

    return files.select("path", "content").mapInArrow(scan, BLOCKS)


def document_tokens(blocks: DataFrame) -> DataFrame:
    """(path, doc_no, first_token, n_tokens, finished), one row per document of ``separator_blocks``.

    The separator is not counted. A running maximum over a file's blocks tells each block where the last
    document before it ended, so a document may span any number of blocks. Tokens after the last
    separator form a document that is not finished. Empty files have no documents.
    """
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(
        "path",
        "ends",
        F.coalesce(F.max(F.array_max("ends")).over(earlier), F.lit(-1)).alias("before"),
        F.coalesce(F.sum(F.size("ends")).over(earlier), F.lit(0)).alias("number"),
        (F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)) + F.col("n_tokens")).alias("length"),
        F.lead("block").over(Window.partitionBy("path").orderBy("block")).isNull().alias("last"),
    )
    rest = F.col("last") & (F.coalesce(F.array_max("ends"), "before") < F.col("length") - 1)
    ends = F.when(rest, F.concat("ends", F.array("length"))).otherwise(F.col("ends"))
    starts = F.concat(F.array(F.col("before") + 1), F.transform("ends", lambda e: e + 1))
    each = blocks.select("path", "number", "length", starts.alias("starts"), F.posexplode(ends).alias("place", "end"))
    first = F.get("starts", F.col("place"))
    return each.select(
        "path",
        (F.col("number") + F.col("place")).alias("doc_no"),
        first.alias("first_token"),
        (F.col("end") - first).alias("n_tokens"),
        (F.col("end") < F.col("length")).alias("finished"),
    )


def read_token_blocks(
    spark: SparkSession, path: str, separator: int, dtype: str = "uint16", block_tokens: int = BLOCK_TOKENS
) -> DataFrame:
    """The ``separator_blocks`` of all files under ``path``, a folder or one file, whatever their names and sizes.

    Names that begin with a dot or an underscore are left out, as everywhere in Spark. Where Arrow cannot
    open the file system, Spark reads each file as one value, which has to be smaller than 2 GB.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    store, place = hadoop_fs(spark, path)
    try:
        arrow_fs.FileSystem.from_uri(quote(store.makeQualified(place).toString(), safe=URI_MARKS))
    except (OSError, pa.ArrowException):
        return separator_blocks(files, separator, dtype, block_tokens)
    return range_blocks(token_ranges(files.select("path", "length"), dtype, block_tokens), separator, dtype)
