"""Peers of countries compared with a plain comparison of all pairs, on made-up scores."""

from __future__ import annotations

import random
from math import sqrt

import pytest

from panelscore.operators.peers import find_peer_countries

SCORES = "Country_Code string, Indicator_Code string, Year int, ESG_Category string, Normalized_Score double"
ENTITIES = "Country_Code string, Entity_Type string"


def plain_peers(x: dict, n: int) -> set:
    out = set()
    for code, own in x.items():
        found = []
        for peer, other in x.items():
            both = own.keys() & other.keys()
            if peer != code and 2 * len(both) >= len(own):
                found.append((round(sqrt(sum((own[i] - other[i]) ** 2 for i in both) / len(both)), 6), peer, len(both)))
        out |= {(code, rank, peer, distance, shared) for rank, (distance, peer, shared) in enumerate(sorted(found)[:n], 1)}
    return out


@pytest.mark.parametrize("tile", [7, 4096])
def test_peers_equal_a_comparison_of_all_pairs(spark, tile):
    rng = random.Random(5)
    x = {f"C{c:02}": {f"I{i}": float(rng.randrange(0, 101, 20)) for i in range(8) if rng.random() < 0.5} for c in range(60)}
    x["C00"], x["C01"], x["C02"] = {"I0": 40.0}, {"LONELY": 1.0}, dict(x["C03"])
    x = {c: own for c, own in x.items() if own}
    rows = [(c, i, year, "E", v + d) for c, own in x.items() for i, v in own.items() for year, d in ((2020, -4.0), (2025, 4.0))]
    left_out = [("C00", "I1", 2021, "U", 5.0), ("C00", "I2", 2019, "E", 5.0), ("C00", "I3", 2021, "E", None), ("WORLD", "I0", 2021, "E", 40.0), ("NEW", "I0", 2021, "E", 40.0)]
    entities = spark.createDataFrame([(c, "Country") for c in [*x, "SILENT"]] + [("WORLD", "Region")], ENTITIES)
    got = find_peer_countries(spark.createDataFrame(rows + left_out, SCORES), entities, n=5, tile=tile).collect()
    assert len(got) == len({(r.Country_Code, r.peer_code) for r in got})
    assert {tuple(r) for r in got} == plain_peers(x, 5)


def test_no_scores_give_no_peers(spark):
    assert find_peer_countries(spark.createDataFrame([], SCORES), spark.createDataFrame([], ENTITIES)).count() == 0


def test_peers_of_many_countries_are_found_without_comparing_all(spark):
    """Most of the nearest are found, each with its true distance, and equal countries are each other's peers by code."""
    rng = random.Random(7)
    x = {}
    for c in range(1500):
        own = rng.sample(range(12), rng.choice((1, 2, 5, 6, 7, 8)))
        x[f"C{c:04}"] = {f"I{i:02}": rng.randrange(0, 10001) / 100 for i in own}
    x |= {f"D{c:04}": dict(x["C0000"]) for c in range(40)} | {f"A{c:04}": dict(x["C0001"]) for c in range(5)}
    rows = [(c, i, 2021, "E", v) for c, own in x.items() for i, v in own.items()]
    entities = spark.createDataFrame([(c, "Country") for c in x], ENTITIES)
    got = {tuple(r) for r in find_peer_countries(spark.createDataFrame(rows, SCORES), entities, all_pairs=100).collect()}
    peers, true = {(r[0], *r[2:]) for r in got}, {(r[0], *r[2:]) for r in plain_peers(x, 10)}
    assert len(peers & true) >= 0.95 * len(true)
    for code, peer, distance, shared in peers:
        both = x[code].keys() & x[peer].keys()
        assert code != peer and shared == len(both) and 2 * shared >= len(x[code])
        assert distance == pytest.approx(sqrt(sum((x[code][i] - x[peer][i]) ** 2 for i in both) / shared), abs=1e-6)
    assert {r for r in got if r[0] >= "D"} == {r for r in plain_peers(x, 10) if r[0] >= "D"}
