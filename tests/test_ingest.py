"""Archive ingest and landed-text parsing against a plain-Python model."""

from __future__ import annotations

import io
import os
import zipfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F
import reference_model as ref
from compare import assert_same

from orcaspark.jobs import ingest as J
from orcaspark.operators import consolidate as co
from orcaspark.operators import ingest as ing
from orcaspark.sources import archives as ar
from orcaspark.schema import FUNCTION_NAMES
from orcaspark.sources import landed as la

FOLDERS = ["sf0.01", "odd"]


def _archive_rows(spark, tables):
    return [r.asDict() for r in spark.read.parquet(os.path.join(tables, "report_archives.parquet")).collect()]


def _landed_rows(spark, tables):
    return [tuple(r) for r in spark.read.parquet(os.path.join(tables, "landed_lines.parquet")).collect()]


@pytest.mark.parametrize("folder", FOLDERS)
def test_manifest_and_header_contract_match_sql(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    assert_same(J.archive_manifest(spark, tables), J.ARCHIVE_MANIFEST_SQL, tables)
    assert_same(J.landed_header_contract(spark, tables), J.LANDED_HEADER_CONTRACT_SQL, tables)


@pytest.mark.parametrize("folder", FOLDERS)
def test_member_scan_and_lines_match_model(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    rows = [r for r in _archive_rows(spark, tables) if r["path"].lower().endswith(".zip")]
    scan = {r["path"]: (r["members"], r["member"], r["problem"]) for r in J.archive_member_scan(spark, tables).collect()}
    assert scan == {r["path"]: ref.member_scan(r["content"]) for r in rows}
    got = sorted(tuple(r) for r in J.archive_report_lines(spark, tables).collect())
    expected = []
    for r in rows:
        lines = ref.report_lines(r["content"])
        expected += [(r["path"], i + 1, t) for i, t in enumerate(lines or [])]
    assert got == sorted(expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_ingest_statuses_and_restart_match_model(spark, data_root, folder, scratch):
    tables = os.path.join(data_root, folder)
    archives_df = spark.read.parquet(os.path.join(tables, "report_archives.parquet"))
    landed_df = spark.read.parquet(os.path.join(tables, "landed_lines.parquet"))
    expected, landed = ref.ingest_statuses(_archive_rows(spark, tables), _landed_rows(spark, tables))

    store = os.path.join(scratch, "landed")
    ing.import_landed(landed_df, store)
    first = {r["path"]: tuple(r) for r in ing.run_ingest(spark, archives_df, store).collect()}
    assert first == expected
    after_first = sorted(tuple(r) for r in ing.read_store(spark, store).collect())
    for target, lines in landed.items():
        path = f"/lake/landed/{target}/finbra.csv"
        assert sorted((p, n, t) for p, n, t in after_first if p == path) == [(path, i + 1, t) for i, t in enumerate(lines)]

    second = {r["path"]: r["status"] for r in ing.run_ingest(spark, archives_df, store).collect()}
    targets_done = {row[1] for row in expected.values() if row[3] != "erro"}
    assert all(second[p] == ("ignorado" if row[1] in targets_done and row[2] else "erro") for p, row in expected.items())
    assert sorted(tuple(r) for r in ing.read_store(spark, store).collect()) == after_first

    counts = {r["status"]: r["archives"] for r in ing.status_counts(spark.createDataFrame(list(first.values()), "path string, target string, fiscal_year int, status string")).collect()}
    assert set(counts) == {"extraído", "atualizado", "ignorado", "erro"}
    assert sum(counts.values()) == len(expected)


def test_interrupted_ingest_finishes_on_rerun(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.01")
    archives_df = spark.read.parquet(os.path.join(tables, "report_archives.parquet"))
    landed_df = spark.read.parquet(os.path.join(tables, "landed_lines.parquet"))
    whole = os.path.join(scratch, "whole")
    ing.import_landed(landed_df, whole)
    ing.run_ingest(spark, archives_df, whole)

    # A first run that stopped after the AA state's archives, then a complete rerun.
    partial = os.path.join(scratch, "partial")
    ing.import_landed(landed_df, partial)
    ing.run_ingest(spark, archives_df.filter(archives_df.path.startswith("/lake/zips/AA/")), partial)
    ing.run_ingest(spark, archives_df, partial)
    assert sorted(ing.read_store(spark, partial).collect()) == sorted(ing.read_store(spark, whole).collect())


@pytest.mark.parametrize("folder", FOLDERS)
def test_landed_rows_and_failures_match_model(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    rows, failures = ref.parse_landed(_landed_rows(spark, tables))
    got_rows = sorted(tuple(r) for r in J.landed_report_rows(spark, tables).collect())
    assert got_rows == sorted(rows)
    got_failures = sorted(tuple(r) for r in J.locale_parse_failures(spark, tables).collect())
    assert got_failures == sorted(failures)


def _zip(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, data in members.items():
            zf.writestr(name, data)
    return buf.getvalue()


def test_hand_made_archives(spark, scratch):
    header = ref.HEADER.encode("latin-1")
    # Invented report text, made up for this test.
    body = b"meta 1\r\nmeta 2\r\nmeta 3\r\n" + header + b"\r\nPrefeitura Municipal de Alfa - AA;0000001;AA;1.000;Despesas Pagas;10 - Sa\xfade;id-1;1.500,50\r\n"
    rows = [
        ("/lake/zips/AA/2024/a.zip", _zip({"sub/FINBRA.CSV": body, "leia.txt": b"x"})),
        ("/lake/zips/AA/2024/b.zip", _zip({"finbra.csv": body})),
        ("/lake/zips/AA/2023/utf8.zip", _zip({"finbra.csv": body.decode("latin-1").encode("utf-8")})),
        ("/lake/zips/AA/2022/short.zip", _zip({"finbra.csv": b"a\nb\nc\n"})),
        ("/lake/zips/AA/24/x.zip", _zip({"finbra.csv": body})),
        ("/lake/zips/AA/2021/broken.zip", _zip({"finbra.csv": body})[:40]),
        ("/lake/zips/AA/2021/notes.txt", b"not an archive"),
    ]
    when = datetime(2025, 1, 1)
    archives = spark.createDataFrame(
        [(p, when, len(c), c) for p, c in rows], "path string, modification_time timestamp, length bigint, content binary"
    )
    store = os.path.join(scratch, "landed")
    ing.import_landed(spark.createDataFrame([], "path string, line_no int, text string"), store)
    status = {r["path"]: r["status"] for r in ing.run_ingest(spark, archives, store).collect()}
    assert status == {
        "/lake/zips/AA/2024/a.zip": "extraído",
        "/lake/zips/AA/2024/b.zip": "ignorado",
        "/lake/zips/AA/2023/utf8.zip": "erro",
        "/lake/zips/AA/2022/short.zip": "erro",
        "/lake/zips/AA/24/x.zip": "erro",
        "/lake/zips/AA/2021/broken.zip": "erro",
    }
    landed = ing.read_store(spark, store).orderBy("line_no").collect()
    assert [r["path"] for r in landed] == ["/lake/landed/AA/2024/finbra.csv"] * 5
    assert landed[4]["text"].endswith("10 - Saúde;id-1;1.500,50")
    # Another order: b before a when archives are ranked by descending path.
    store2 = os.path.join(scratch, "landed2")
    ing.import_landed(spark.createDataFrame([], "path string, line_no int, text string"), store2)
    reordered = {r["path"]: r["status"] for r in ing.run_ingest(spark, archives, store2, order=[("path", False)]).collect()}
    assert reordered["/lake/zips/AA/2024/b.zip"] == "extraído" and reordered["/lake/zips/AA/2024/a.zip"] == "ignorado"
    # Forced: every good archive is written and the last one of a target remains.
    forced = {r["path"]: r["status"] for r in ing.run_ingest(spark, archives, store, force=True).collect()}
    assert forced["/lake/zips/AA/2024/a.zip"] == "extraído" and forced["/lake/zips/AA/2024/b.zip"] == "extraído"
    assert forced["/lake/zips/AA/2023/utf8.zip"] == "erro"


def test_consolidated_ledger_round_trip(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.01")
    landed = spark.read.parquet(os.path.join(tables, "landed_lines.parquet"))
    names = spark.read.parquet(os.path.join(tables, "function_names.parquet"))
    out = os.path.join(scratch, "ledger.parquet")
    result = co.consolidate(landed, names, out)
    written = co.read_written_ledger(spark, out)
    assert written.columns == co.LEDGER_COLUMNS
    rows, failures = ref.parse_landed([tuple(r) for r in landed.collect()])
    assert written.count() == len(rows) - len(failures)
    assert result.invalid_files.count() >= 1
    assert result.quarantined_lines.count() == len(failures)
    assert co.gate_failures(written).count() == 0


def test_gate_blocks_unclassified_labels(spark, scratch):
    header = ref.HEADER
    # Invented report lines, made up for this test.
    lines = [
        ("/lake/landed/AA/2024/finbra.csv", 1, "m"),
        ("/lake/landed/AA/2024/finbra.csv", 2, "m"),
        ("/lake/landed/AA/2024/finbra.csv", 3, "m"),
        ("/lake/landed/AA/2024/finbra.csv", 4, header),
        ("/lake/landed/AA/2024/finbra.csv", 5, "P;1;AA;10;Despesas Pagas;10-Saúde;id;1,00"),
    ]
    landed = spark.createDataFrame(lines, "path string, line_no int, text string")
    names = spark.createDataFrame([("10", "Saúde")], "function_code string, function_name string")
    out = os.path.join(scratch, "ledger.parquet")
    with pytest.raises(co.ClassificationError, match="10-Saúde"):
        co.consolidate(landed, names, out)
    assert [p for p in os.listdir(scratch) if p.startswith("ledger")] == []


def test_gate_failure_lists_every_offending_label(spark):
    # Invented labels, made up for this test.
    labels = {f"10-Saúde {i}" for i in range(co.QUOTED_LABELS + 5)}
    rows = spark.createDataFrame(
        [("não_classificada", label, None) for label in labels],
        "account_type string, account string, function_name string",
    )
    with pytest.raises(co.ClassificationError, match="and more") as failure:
        co.check_gate(rows)
    assert {r["account"] for r in failure.value.labels.collect()} == labels


def test_failed_swap_leaves_the_old_ledger(spark, scratch):
    out = os.path.join(scratch, "ledger.parquet")
    spark.range(3).write.parquet(out)
    with pytest.raises(Exception):
        co._swap_in(spark, os.path.join(scratch, "absent"), out, os.path.join(scratch, "old"))
    assert spark.read.parquet(out).count() == 3


def test_year_upsert_replaces_resubmitted_pairs(spark, data_root, scratch):
    from pyspark.sql import functions as F

    tables = os.path.join(data_root, "odd")
    ledger = spark.read.parquet(os.path.join(tables, "ledger.parquet"))
    store = os.path.join(scratch, "ledger.parquet")
    ledger.write.partitionBy("fiscal_year").parquet(store)
    new_rows = co.classified_rows(
        spark.read.parquet(os.path.join(tables, "landed_lines.parquet")),
        spark.read.parquet(os.path.join(tables, "function_names.parquet")),
    )
    merged = co.upsert_years(spark, store, new_rows)
    pairs = {(r[0], r[1]) for r in new_rows.select("fiscal_year", "entity_id").distinct().collect()}
    old = [tuple(r) for r in ledger.select(*co.LEDGER_COLUMNS).collect()]
    expected = sorted([r for r in old if (r[0], r[2]) not in pairs] + [tuple(r) for r in new_rows.collect()], key=repr)
    assert sorted((tuple(r) for r in merged.collect()), key=repr) == expected
    again = co.upsert_years(spark, store, new_rows)
    assert sorted((tuple(r) for r in again.collect()), key=repr) == expected
    assert merged.filter(F.col("fiscal_year").isNull()).count() == ledger.filter(F.col("fiscal_year").isNull()).count()


def test_folder_readers(spark, scratch):
    root = os.path.join(scratch, "lake")
    os.makedirs(os.path.join(root, "AA", "2024"))
    os.makedirs(os.path.join(root, "AB", "2024"))
    # Made-up landed files: one with CRLF ends and a final LF, one without a final LF.
    with open(os.path.join(root, "AA", "2024", "finbra.csv"), "wb") as fh:
        fh.write("m1\r\nm2\r\nm3\r\nInstituição;x\r\n".encode("utf-8"))
    with open(os.path.join(root, "AB", "2024", "finbra.csv"), "wb") as fh:
        fh.write(b"a\nb\xe7\n\nc")
    got = sorted((p.rsplit("/", 3)[-3], n, t) for p, n, t in la.read_landed_folder(spark, root).collect())
    assert got == [
        ("AA", 1, "m1\r"), ("AA", 2, "m2\r"), ("AA", 3, "m3\r"), ("AA", 4, "Instituição;x\r"),
        ("AB", 1, "a"), ("AB", 2, "b�"), ("AB", 3, ""), ("AB", 4, "c"),
    ]
    zips = os.path.join(scratch, "zips", "AA", "2024")
    os.makedirs(zips)
    with open(os.path.join(zips, "a.zip"), "wb") as fh:
        fh.write(_zip({"finbra.csv": b"x"}))
    assert ar.read_archive_folder(spark, os.path.join(scratch, "zips")).count() == 1
    os.makedirs(os.path.join(scratch, "empty"))
    with pytest.raises(FileNotFoundError):
        ar.read_archive_folder(spark, os.path.join(scratch, "empty"))


@pytest.mark.parametrize("folder", FOLDERS)
def test_consolidated_rows_equal_parsed_and_classified_text(spark, data_root, scratch, folder):
    import duckdb
    import pandas as pd

    from orcaspark.jobs.ledger import CLASSIFY_ACCOUNTS_SQL

    tables = os.path.join(data_root, folder)
    rows, failures = ref.parse_landed(_landed_rows(spark, tables))
    failed = {(p, n) for p, n, _, _ in failures}
    kept = [r for r in rows if (r[0], r[1]) not in failed]
    con = duckdb.connect()
    con.register("ledger", pd.DataFrame({"account": [r[8] for r in kept]}))
    con.execute(f"CREATE VIEW function_names AS SELECT * FROM read_parquet('{tables}/function_names.parquet')")
    classes = {r[0]: r[1:] for r in con.execute(CLASSIFY_ACCOUNTS_SQL).fetchall()}
    expected = sorted(
        (
            (year, inst, ent, st, pop, stage, acct, *classes[acct], acct_id, amount)
            for _, _, year, inst, ent, st, pop, stage, acct, acct_id, amount in kept
        ),
        key=repr,
    )
    out = os.path.join(scratch, "ledger.parquet")
    co.consolidate(
        spark.read.parquet(os.path.join(tables, "landed_lines.parquet")),
        spark.read.parquet(os.path.join(tables, "function_names.parquet")),
        out,
    )
    got = sorted((tuple(r) for r in co.read_written_ledger(spark, out).collect()), key=repr)
    assert got == expected


def test_consolidation_replaces_only_when_asked(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.001")
    landed = spark.read.parquet(os.path.join(tables, "landed_lines.parquet"))
    names = spark.read.parquet(os.path.join(tables, "function_names.parquet"))
    out = os.path.join(scratch, "ledger.parquet")
    first = co.consolidate(landed, names, out).ledger.count()
    with pytest.raises(FileExistsError):
        co.consolidate(landed, names, out)
    assert co.consolidate(landed, names, out, replace=True).ledger.count() == first
    assert co.consolidate(landed, names, None).ledger is None
    assert [p for p in os.listdir(scratch) if "staging" in p] == []
    kept = [p for p in os.listdir(scratch) if "replaced" in p]
    assert [co.read_written_ledger(spark, os.path.join(scratch, p)).count() for p in kept] == [first]


def test_landed_files_on_disk_parse_like_the_table(spark, data_root, scratch):
    from collections import defaultdict

    tables = os.path.join(data_root, "sf0.01")
    files = defaultdict(dict)
    for path, line_no, text in _landed_rows(spark, tables):
        files[path].setdefault(line_no, text)
    root = os.path.join(scratch, "lake", "landed")
    for path, lines in files.items():
        target = os.path.join(root, *path.split("/")[3:])
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "wb") as fh:
            fh.write("".join(lines[n] + "\n" for n in sorted(lines)).encode("utf-8"))
    from_disk = la.read_landed_folder(spark, root)
    prefix = "file:" + root
    relabelled = from_disk.withColumn("path", F.concat(F.lit("/lake/landed"), F.expr(f"substring(path, {len(prefix) + 1})")))
    got = sorted(tuple(r) for r in la.report_rows(relabelled).collect())
    expected = sorted(tuple(r) for r in la.report_rows(spark.read.parquet(os.path.join(tables, "landed_lines.parquet"))).collect())
    assert got == expected


def test_resubmission_changes_name_every_difference(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    new = J._gated_rows(spark, tables)
    changes = J.resubmission_changes(spark, tables)
    ledger = spark.read.parquet(os.path.join(tables, "ledger.parquet"))

    def sums(df):
        total = {}
        for r in df.select("fiscal_year", "entity_id", "stage", "account", "amount").collect():
            total[r[:4]] = total.get(r[:4], 0) + r["amount"]
        return total

    after = sums(new)
    pairs = {k[:2] for k in after}
    before = {k: v for k, v in sums(ledger).items() if k[:2] in pairs}
    expected = {(*k, before.get(k), after.get(k)) for k in before.keys() | after.keys() if before.get(k) != after.get(k)}
    assert {(*r[:4], r["old_amount"], r["new_amount"]) for r in changes.collect()} == expected
    assert co.resubmission_changes(co.merge_years(ledger, new), new).count() == 0


def _report(*data: str) -> bytes:
    return "\n".join(["a", "b", "c", la.HEADER_TEXT, *data, ""]).encode("latin-1")


def test_folder_of_archives_lands_as_files_and_consolidates(spark, data_root, scratch):
    # Made-up reports: São João pays for health; the second archive of the target is the later one by path.
    row = "Prefeitura Municipal de São João;7;SP;10;Despesas Pagas;10 - Saúde;x;{}"
    source, target = os.path.join(scratch, "zips"), os.path.join(scratch, "landed")
    with pytest.raises(FileNotFoundError):
        ing.land_folder(spark, source, target)
    os.makedirs(os.path.join(source, "SP/2023"))
    with open(os.path.join(source, "SP/2023/notes.txt"), "w") as f:
        f.write("no archive")
    with pytest.raises(FileNotFoundError):
        ing.land_folder(spark, source, target)
    for name, content in [
        ("a.zip", _zip({"finbra.csv": _report(row.format("1,00"))})),
        ("b.zip", _zip({"x/FINBRA.csv": _report(row.format("2,00"))})),
        ("c.zip", b"not a ZIP"),
    ]:
        with open(os.path.join(source, "SP/2023", name), "wb") as f:
            f.write(content)

    def run(overwrite):
        return {os.path.basename(r["path"]): (r["target"], r["status"]) for r in ing.land_folder(spark, source, target, overwrite).collect()}

    where = os.path.join(target, "SP/2023/finbra.csv")
    assert run(False) == {"a.zip": ("SP/2023", "extraído"), "b.zip": ("SP/2023", "ignorado"), "c.zip": ("SP/2023", "ignorado")}
    assert open(where, "rb").read().decode("utf-8") == _report(row.format("1,00")).decode("latin-1")
    assert set(run(False).values()) == {("SP/2023", "ignorado")}
    assert run(True)["c.zip"] == ("SP/2023", "erro")
    assert open(where, "rb").read().decode("utf-8") == _report(row.format("2,00")).decode("latin-1")
    assert os.listdir(os.path.dirname(where)) == ["finbra.csv"] or all(
        n == "finbra.csv" or n.startswith(".") for n in os.listdir(os.path.dirname(where))
    )
    names = spark.read.parquet(os.path.join(data_root, "sf0.001", "function_names.parquet"))
    ledger = co.consolidate(la.read_landed_folder(spark, target), names, os.path.join(scratch, "out.parquet")).ledger
    assert [(r["fiscal_year"], str(r["amount"]), r["function_code"]) for r in ledger.collect()] == [(2023, "2.00", "10")]


def test_csv_ledger_keeps_rows_and_reads_missing_words_as_null(spark, data_root, scratch):
    # Made-up report lines with words for missing values.
    data = ["NA;7;SP;null;Despesas Pagas;10 - Saúde;x;NaN", '"n/a";7; NA;5;Despesas Pagas;10 - Saúde;"a,""b""";1,50', "c;7;SP;5;s;10 - Saúde;x;??"]
    lines = [("/lake/landed/SP/2023/finbra.csv", i, t) for i, t in enumerate(["", "", "", la.HEADER_TEXT, *data], 1)]
    landed = spark.createDataFrame(lines, "path string, line_no int, text string")
    names = spark.read.parquet(os.path.join(data_root, "sf0.001", "function_names.parquet"))
    out = os.path.join(scratch, "ledger.CSV")
    result = co.consolidate(landed, names, out, missing=la.MISSING_WORDS)
    got = [(r["institution"], r["state"], r["population"], r["account_id"], r["amount"] and str(r["amount"])) for r in result.ledger.collect()]
    assert sorted(got, key=str) == sorted([(None, "SP", None, "x", None), (None, " NA", 5, 'a,"b"', "1.50")], key=str)
    assert [r["line_no"] for r in result.quarantined_lines.collect()] == [7]
    assert {r["line_no"] for r in la.parse_failures(landed).collect()} == {5, 7}
    with pytest.raises(ValueError):
        co.consolidate(landed, names, os.path.join(scratch, "ledger.txt"))


def test_commands_run_one_after_the_other_on_plain_folders(spark, data_root, scratch):
    from orcaspark.__main__ import main

    # Made-up reports of one town in one year.
    row = "Prefeitura Municipal de São João;7;SP;10;{};10 - Saúde;x;{}"
    zips, landed, ledger, reports = (os.path.join(scratch, n) for n in ("zips", "landed", "out.parquet", "reports"))
    os.makedirs(os.path.join(zips, "SP/2024"))
    with open(os.path.join(zips, "SP/2024/a.zip"), "wb") as f:
        f.write(_zip({"finbra.csv": _report(row.format("Despesas Empenhadas", "4,00"), row.format("Despesas Pagas", "3,00"))}))
    assert main(["ingest", zips, landed]) == 0
    assert main(["consolidate", landed, ledger]) == 0
    assert main(["validate", os.path.join(data_root, "sf0.001"), "--ledger", ledger]) == 1
    assert main(["bundle", ledger, reports]) == 0
    assert len([n for n in os.listdir(reports) if n.endswith(".csv")]) == 5
    names = spark.read.parquet(os.path.join(data_root, "sf0.001", "function_names.parquet"))
    assert FUNCTION_NAMES == {r["function_code"]: r["function_name"] for r in names.collect()}
