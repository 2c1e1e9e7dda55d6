"""Similar entities against a brute-force comparison of all pairs."""

from __future__ import annotations

import os

import numpy as np
import pytest

from orcaspark.jobs import analysis as A
from orcaspark.operators import similar as si


def _exact(ids: list[str], mixes: np.ndarray) -> np.ndarray:
    likeness = mixes @ mixes.T
    np.fill_diagonal(likeness, -np.inf)
    return likeness


def _check(found, ids, mixes, count=10):
    """Positions, similarities and ids are sound; returns the share of rows at least as good as the exact last one."""
    likeness, at = _exact(ids, mixes), {e: i for i, e in enumerate(ids)}
    wanted = min(count, len(ids) - 1)
    last = np.sort(likeness, axis=1)[:, ::-1][:, wanted - 1]
    peers: dict[str, list] = {}
    for r in sorted(found, key=lambda r: (r["entity_id"], r["position"])):
        peers.setdefault(r["entity_id"], []).append(r)
    assert sorted(peers) == sorted(ids)
    good = 0
    for entity, rows in peers.items():
        assert [r["position"] for r in rows] == list(range(1, wanted + 1))
        assert len({r["peer_id"] for r in rows} - {entity}) == wanted
        order = [(-r["similarity"], r["peer_id"]) for r in rows]
        assert order == sorted(order)
        for r in rows:
            assert r["similarity"] == pytest.approx(likeness[at[entity], at[r["peer_id"]]], abs=1e-9)
            good += r["similarity"] >= last[at[entity]] - 1e-9
    return good / len(found)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_peers_of_the_ledger_are_exact(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    rows = si.spending_mixes(A.function_execution(spark, tables)).collect()
    found = A.similar_entities(spark, tables).collect()
    assert _check(found, [r["entity_id"] for r in rows], np.array([r["mix"] for r in rows])) == 1


def test_searched_cells_hold_nearly_all_peers_and_large_cells_are_split(spark):
    rng = np.random.default_rng(3)
    mixes = rng.dirichlet(np.full(28, 0.4), 2000)
    mixes[:600] = mixes[0]  # one mix shared by many entities
    mixes /= np.linalg.norm(mixes, axis=1, keepdims=True)
    ids = [f"e{i:04d}" for i in range(len(mixes))]
    table = spark.createDataFrame(list(zip(ids, mixes.tolist())), "entity_id string, mix array<double>")
    found = si.similar_entities(table, cell_rows=50, block_rows=200).collect()
    assert _check(found, ids, mixes) >= 0.95
