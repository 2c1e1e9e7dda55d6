"""Streaming execution totals and streaming archive ingest against their batch results."""

from __future__ import annotations

import os

import reference_model as ref
from compare import assert_same
from pyspark.sql import functions as F

from orcaspark.jobs import streaming as S
from orcaspark.operators import ingest as ing
from orcaspark.schema import LEDGER_SCHEMA
from orcaspark.streaming import archives as sa
from orcaspark.streaming import execution as se
from orcaspark.streaming.sources import read_parquet_stream


def test_stream_totals_equal_batch_table(spark, data_root):
    tables = os.path.join(data_root, "odd")
    assert_same(S.streaming_execution_totals(spark, tables), S.STREAMING_EXECUTION_TOTALS_SQL, tables)


def test_stream_totals_resume_without_double_counting(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.01")
    ledger = spark.read.parquet(os.path.join(tables, "ledger.parquet"))
    parts = ledger.randomSplit([1.0, 1.0, 1.0], seed=7)
    incoming = os.path.join(scratch, "incoming")
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    for i, part in enumerate(parts):
        part.write.parquet(os.path.join(incoming, f"part{i}"))
        # Each arrival is a new file set; a fresh query on the same checkpoint resumes.
        stream = read_parquet_stream(spark, incoming + "/*", LEDGER_SCHEMA, max_files_per_trigger=1)
        se.run_execution_totals(stream, out, ckpt)
    se.run_execution_totals(read_parquet_stream(spark, incoming + "/*", LEDGER_SCHEMA), out, ckpt)
    got = se.read_execution_totals(spark, out)
    assert_same(got, S.STREAMING_EXECUTION_TOTALS_SQL, tables)


def test_stream_ingest_follows_arrival_order(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.01")
    archives = spark.read.parquet(os.path.join(tables, "report_archives.parquet"))
    landed = spark.read.parquet(os.path.join(tables, "landed_lines.parquet"))
    rows = [r.asDict() for r in archives.collect()]
    expected, _ = ref.ingest_statuses(
        rows, [tuple(r) for r in landed.collect()], order_key=lambda r: (r["modification_time"], r["path"])
    )
    got = {r["path"]: tuple(r) for r in S.streaming_archive_ingest(spark, tables).collect()}
    assert got == expected


def test_stream_ingest_in_several_batches_and_restart(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.01")
    archives = spark.read.parquet(os.path.join(tables, "report_archives.parquet"))
    landed = spark.read.parquet(os.path.join(tables, "landed_lines.parquet"))
    incoming = os.path.join(scratch, "incoming")
    store, status, ckpt = (os.path.join(scratch, n) for n in ("landed", "status", "ckpt"))
    ing.import_landed(landed, store)
    times = sorted(r["modification_time"] for r in archives.select("modification_time").collect())
    cut = times[len(times) // 2]
    early, late = archives.filter(F.col("modification_time") < cut), archives.filter(F.col("modification_time") >= cut)
    early.write.parquet(os.path.join(incoming, "a"))
    sa.run_archive_ingest(read_parquet_stream(spark, incoming + "/*", S.ARCHIVE_SCHEMA, 1), store, status, ckpt)
    late.write.parquet(os.path.join(incoming, "b"))
    sa.run_archive_ingest(read_parquet_stream(spark, incoming + "/*", S.ARCHIVE_SCHEMA, 1), store, status, ckpt)
    landed_after = sorted(ing.read_store(spark, store).collect())
    # A rerun over the same checkpoint finds nothing new and lands nothing.
    sa.run_archive_ingest(read_parquet_stream(spark, incoming + "/*", S.ARCHIVE_SCHEMA, 1), store, status, ckpt)
    assert sorted(ing.read_store(spark, store).collect()) == landed_after
    expected, _ = ref.ingest_statuses(
        [r.asDict() for r in archives.collect()],
        [tuple(r) for r in landed.collect()],
        order_key=lambda r: (r["modification_time"], r["path"]),
    )
    got = {r["path"]: tuple(r) for r in sa.read_statuses(spark, status).collect()}
    assert got == expected


def test_archive_folder_stream(spark, scratch):
    import io
    import zipfile

    from orcaspark.streaming.sources import read_archive_stream

    header = ref.HEADER.encode("latin-1")
    # Made-up report text for the test.
    body = b"m\nm\nm\n" + header + b"\nP;1;AA;1;Despesas Pagas;10 - X;id;1,00\n"
    folder = os.path.join(scratch, "zips", "AA", "2024")
    os.makedirs(folder)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("finbra.csv", body)
    with open(os.path.join(folder, "a.zip"), "wb") as fh:
        fh.write(buf.getvalue())
    store = os.path.join(scratch, "landed")
    ing.import_landed(spark.createDataFrame([], "path string, line_no int, text string"), store)
    root = "file:" + os.path.join(scratch, "zips")
    stream = read_archive_stream(spark, root)
    from orcaspark.config import LakeLayout

    layout = LakeLayout(archive_root=root)
    sa.run_archive_ingest(stream, store, os.path.join(scratch, "status"), os.path.join(scratch, "ckpt"), layout)
    statuses = [tuple(r) for r in sa.read_statuses(spark, os.path.join(scratch, "status")).collect()]
    assert statuses == [(root + "/AA/2024/a.zip", "AA/2024", 2024, "extraído")]
    assert ing.read_store(spark, store).count() == 5
