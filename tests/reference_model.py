"""Plain-Python models of archive ingest and landed-text parsing, used as test references.

They follow the stated rules line by line on small inputs, with no Spark involved.
"""

from __future__ import annotations

import csv
import io
import re
import zipfile
from decimal import Decimal

HEADER = "Instituição;Cod.IBGE;UF;População;Coluna;Conta;Identificador da Conta;Valor"
ARCHIVE_ROOT = "/lake/zips/"
LANDED_ROOT = "/lake/landed/"


def member_scan(content: bytes):
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as zf:
            names = [i.filename for i in zf.infolist() if not i.is_dir()]
    except Exception:
        return None, None, "zip_ilegivel"
    hits = [n for n in names if n.rsplit("/", 1)[-1].lower() == "finbra.csv"]
    if len(hits) == 1:
        return 1, hits[0], None
    return len(hits), None, "sem_membro" if not hits else "varios_membros"


def report_lines(content: bytes):
    """Decoded lines of the single report member, or None when unusable."""
    members, member, _ = member_scan(content)
    if members != 1:
        return None
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        data = zf.read(member)
    pieces = data.split(b"\n")
    ends = data.endswith(b"\n")
    if ends:
        pieces = pieces[:-1]
    out = []
    for i, p in enumerate(pieces):
        if (ends or i < len(pieces) - 1) and p.endswith(b"\r"):
            p = p[:-1]
        out.append(p.decode("latin-1"))
    return out


def folder_year(path: str):
    folder = path.rsplit("/", 2)[-2] if path.count("/") >= 2 else ""
    return int(folder) if re.fullmatch(r"[0-9]{4}", folder) else None


def landed_files(landed_rows):
    """{path: {line_no: text}} with copies of a line kept once."""
    files: dict[str, dict[int, str]] = {}
    for path, line_no, text in landed_rows:
        files.setdefault(path, {}).setdefault(line_no, text)
    return files


def file_valid(lines_by_no: dict[int, str]) -> bool:
    header = lines_by_no.get(4)
    header = header[:-1] if header is not None and header.endswith("\r") else header
    broken = any("�" in t for t in lines_by_no.values())
    return len(lines_by_no) >= 4 and header == HEADER and not broken


def ingest_statuses(archive_rows, landed_rows, order_key=None):
    """Statuses of '.zip' archives taken per target in order; returns ({path: row}, landed)."""
    files = landed_files(landed_rows)
    state = {}
    for path, lines in files.items():
        target = path[len(LANDED_ROOT):].rsplit("/", 1)[0]
        state[target] = "valid" if file_valid(lines) else "invalid"
    archives = [r for r in archive_rows if r["path"].lower().endswith(".zip")]
    archives.sort(key=order_key or (lambda r: r["path"]))
    result = {}
    landed = {}
    for r in archives:
        path = r["path"]
        target = path[len(ARCHIVE_ROOT):].rsplit("/", 1)[0]
        year = folder_year(path)
        lines = report_lines(r["content"])
        good = lines is not None and len(lines) >= 4 and lines[3].removesuffix("\r") == HEADER
        if year is None:
            status = "erro"
        elif state.get(target) == "valid":
            status = "ignorado"
        elif not good:
            status = "erro"
        elif target in state:
            status = "atualizado"
        else:
            status = "extraído"
        if status in ("extraído", "atualizado"):
            state[target] = "valid"
            landed[target] = lines
        result[path] = (path, target, year, status)
    return result, landed


def _br_number(text: str, whole: bool):
    plain = text.replace(".", "").replace(",", ".")
    pattern = r"-?[0-9]+" if whole else r"-?[0-9]+(\.[0-9]{1,2})?"
    if not re.fullmatch(pattern, plain):
        return None
    if whole:
        value = int(plain)
        return value if -(2**63) <= value < 2**63 else None
    value = Decimal(plain)
    return value if abs(value) < Decimal(10) ** 16 else None


def parse_landed(landed_rows):
    """(rows, failures) following the landed parsing rules."""
    files = landed_files(landed_rows)
    rows, failures = [], []
    for path, lines in files.items():
        if not file_valid(lines):
            continue
        year = folder_year(path)
        for line_no, text in lines.items():
            if line_no <= 4:
                continue
            line = text[:-1] if text.endswith("\r") else text
            if line == "":
                continue
            fields = next(csv.reader([line], delimiter=";", quotechar='"', doublequote=True))
            if len(fields) != 8:
                failures.append((path, line_no, "campos", text))
                continue
            f = [x if x != "" else None for x in fields]
            population = _br_number(f[3], True) if f[3] is not None else None
            amount = _br_number(f[7], False) if f[7] is not None else None
            rows.append((path, line_no, year, f[0], f[1], f[2], population, f[4], f[5], f[6], amount))
            if amount is None:
                failures.append((path, line_no, "valor", text))
            elif f[3] is not None and population is None:
                failures.append((path, line_no, "populacao", text))
    return rows, failures
