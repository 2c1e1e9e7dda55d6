"""Zipped report archives: manifest, member scan and unpacked report lines.

Archives arrive as rows of (path, modification_time, length, content), the shape Spark's
``binaryFile`` source gives for a folder tree (see ``read_archive_folder``). ZIP decoding is
the one step Spark has no native operator for; it runs on executors in ``mapInPandas`` with
Python's ``zipfile``, one archive at a time, and yields lines in bounded Arrow batches, so a
large report never becomes one value. The Latin-1 to UTF-8 transcoding then happens in the JVM
with ``decode``. The manifest (paths and years) is plain column expressions and is filtered
before any ``content`` is touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orcaspark.config import DEFAULT_LAYOUT, LakeLayout
from orcaspark.functions.text import ends_with_ignore_case, parent_folder, strip_prefix, year_of_folder

# Lines per Arrow batch emitted by the unpacking function.
LINES_PER_BATCH = 20_000

PROBLEM_UNREADABLE = "zip_ilegivel"
PROBLEM_NO_MEMBER = "sem_membro"
PROBLEM_MANY_MEMBERS = "varios_membros"


def read_archive_folder(spark: SparkSession, root: str) -> DataFrame:
    """All files under ``root`` as (path, modification_time, length, content).

    A missing folder fails in the reader; an empty one raises here (only paths are listed).
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select("path", F.col("modificationTime").alias("modification_time"), "length", "content")
    )
    if files.select("path").limit(1).count() == 0:
        raise FileNotFoundError(f"no files under {root}")
    return files


def zip_archives(archives: DataFrame) -> DataFrame:
    """Only rows whose path ends in '.zip', ignoring case."""
    return archives.filter(ends_with_ignore_case(F.col("path"), ".zip"))


def archive_manifest(archives: DataFrame, layout: LakeLayout = DEFAULT_LAYOUT) -> DataFrame:
    """One row per archive: target folder, parent folder and the year it names."""
    folder = parent_folder(F.col("path"))
    target = F.regexp_extract(strip_prefix(F.col("path"), layout.archive_prefix()), r"^(.*)/[^/]*$", 1)
    year = year_of_folder(folder)
    return zip_archives(archives).select(
        "path",
        target.alias("target"),
        folder.alias("folder"),
        year.alias("fiscal_year"),
        year.isNotNull().alias("year_ok"),
        "length",
        "modification_time",
    )


def _member_scan_fn(member_name: str):
    wanted = member_name.lower()

    def scan(batches):
        import io
        import zipfile

        import pandas as pd

        for pdf in batches:
            out = {"path": [], "members": [], "member": [], "problem": []}
            for path, content in zip(pdf["path"], pdf["content"]):
                try:
                    with zipfile.ZipFile(io.BytesIO(content)) as zf:
                        names = [i.filename for i in zf.infolist() if not i.is_dir()]
                except Exception:
                    out["path"].append(path)
                    out["members"].append(None)
                    out["member"].append(None)
                    out["problem"].append("zip_ilegivel")
                    continue
                hits = [n for n in names if n.rsplit("/", 1)[-1].lower() == wanted]
                out["path"].append(path)
                out["members"].append(len(hits))
                out["member"].append(hits[0] if len(hits) == 1 else None)
                out["problem"].append(None if len(hits) == 1 else "sem_membro" if not hits else "varios_membros")
            yield pd.DataFrame(out).astype({"members": "Int32"})

    return scan


def archive_member_scan(archives: DataFrame, layout: LakeLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Per archive: how many report members it holds, the member, or why it is unusable."""
    return zip_archives(archives).select("path", "content").mapInPandas(
        _member_scan_fn(layout.member_name), "path string, members int, member string, problem string"
    )


def _summary_fn(member_name: str):
    wanted = member_name.lower()

    def summarize(batches):
        import io
        import zipfile

        import pandas as pd

        for pdf in batches:
            out = {"path": [], "members": [], "lines": [], "header": []}
            for path, content in zip(pdf["path"], pdf["content"]):
                members, lines, header = None, None, None
                try:
                    with zipfile.ZipFile(io.BytesIO(content)) as zf:
                        hits = [i for i in zf.infolist() if not i.is_dir() and i.filename.rsplit("/", 1)[-1].lower() == wanted]
                        members = len(hits)
                        if members == 1:
                            # Stream the member once: counts its lines and verifies its checksum.
                            count = 0
                            with zf.open(hits[0]) as f:
                                for raw in f:
                                    count += 1
                                    if count == 4:
                                        header = raw.rstrip(b"\n").removesuffix(b"\r")
                            lines = count
                except Exception:
                    members, lines, header = None, None, None
                out["path"].append(path)
                out["members"].append(members)
                out["lines"].append(lines)
                out["header"].append(header)
            yield pd.DataFrame(out).astype({"members": "Int32", "lines": "Int64"})

    return summarize


def archive_summary(archives: DataFrame, layout: LakeLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Per archive: report members found, line count of a single readable member and its line 4.

    The member is streamed, never held whole; ``lines`` is null when the ZIP or the member
    cannot be read, and ``header`` is line 4 decoded as Latin-1 without its line end.
    """
    raw = zip_archives(archives).select("path", "content").mapInPandas(
        _summary_fn(layout.member_name), "path string, members int, lines bigint, header binary"
    )
    return raw.select("path", "members", "lines", F.decode(F.col("header"), "ISO-8859-1").alias("header"))


def _unpack_fn(member_name: str, batch_lines: int):
    wanted = member_name.lower()

    def member_lines(content):
        """Lines of the single report member, read from the open archive; nothing if any of it is unreadable."""
        import io
        import zipfile

        try:
            with zipfile.ZipFile(io.BytesIO(content)) as zf:
                hits = [i for i in zf.infolist() if not i.is_dir() and i.filename.rsplit("/", 1)[-1].lower() == wanted]
                if len(hits) != 1:
                    return
                with zf.open(hits[0]) as member:
                    while member.read(1 << 20):
                        pass  # the last read raises if the checksum is wrong
        except Exception:
            return
        with zipfile.ZipFile(io.BytesIO(content)) as zf, zf.open(hits[0]) as member:
            for line in member:
                yield line[:-1].removesuffix(b"\r") if line.endswith(b"\n") else line

    def unpack(batches):
        from itertools import islice

        import pandas as pd

        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                lines, done = member_lines(content), 0
                while raws := list(islice(lines, batch_lines)):
                    numbers = range(done + 1, done + len(raws) + 1)
                    done += len(raws)
                    yield pd.DataFrame({"path": path, "line_no": numbers, "raw": raws}).astype({"line_no": "int32"})

    return unpack


def archive_report_lines(
    archives: DataFrame, layout: LakeLayout = DEFAULT_LAYOUT, batch_lines: int = LINES_PER_BATCH
) -> DataFrame:
    """Numbered UTF-8 lines of each usable archive's report member.

    Lines split at LF, a CR before the LF is dropped, a final empty piece is not a line, and
    every byte decodes as one Latin-1 character, so decoding never fails.
    """
    raw = zip_archives(archives).select("path", "content").mapInPandas(
        _unpack_fn(layout.member_name, batch_lines), "path string, line_no int, raw binary"
    )
    return raw.select("path", "line_no", F.decode(F.col("raw"), "ISO-8859-1").alias("text"))
