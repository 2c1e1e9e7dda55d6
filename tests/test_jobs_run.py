"""Every job of the package runs over the smallest tables and yields a stable schema."""

from __future__ import annotations

import inspect
import os

import pytest

from orcaspark.jobs import analysis, ingest, ledger, quality, reports, streaming

JOBS = sorted(
    (module.__name__.rsplit(".", 1)[-1], name, fn)
    for module in (analysis, ingest, ledger, quality, reports, streaming)
    for name, fn in inspect.getmembers(module, inspect.isfunction)
    if fn.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(fn).parameters) == ["spark", "tables_dir"]
)


def test_every_job_is_found():
    assert len(JOBS) >= 76


@pytest.mark.parametrize("module,name,fn", JOBS, ids=[f"{m}.{n}" for m, n, _ in JOBS])
def test_job_runs(spark, data_root, module, name, fn):
    df = fn(spark, os.path.join(data_root, "sf0.001"))
    schema = df.schema
    df.write.format("noop").mode("overwrite").save()
    assert df.schema == schema and len(schema.fields) > 0
