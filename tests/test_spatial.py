"""Competitors, clusters, shared addresses and point look-ups against all pairs."""

import datetime as dt
import math
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from regspark.operators import spatial
from regspark.plans import jobs

SHOP = "opendata_id string, ihk_branch_id int, branch_top_level_id int, latitude double, longitude double"


def made_up_shops():
    """A dense street, a far-off pair, one business on its own, and one across the date line."""
    rows = [(f"s{i:03}", 1 + i % 2, 7, 52.5 + i % 9 * 2e-4, 13.4 + i // 9 * 3e-4) for i in range(60)]
    rows += [(f"t{i:03}", 1, 7, 52.5, 13.4) for i in range(5)]
    rows += [("far1", 3, 7, 10.0, 179.9999), ("far2", 3, 7, -40.0, -179.9999),
             ("east", 4, 8, 10.0, 179.9999), ("west", 4, 8, 10.0, -179.9999),
             ("alone", 5, 9, 0.0, 0.0), ("none", None, None, 52.5, 13.4)]
    return rows


@pytest.fixture(scope="module")
def snapshot(spark, data_root):
    return jobs.month_snapshot(spark, f"{data_root}/sf0.001").cache()


def as_shops(snapshot):
    return [(r.opendata_id, r.ihk_branch_id, r.branch_top_level_id, float(r.latitude),
             float(r.longitude)) for r in snapshot.collect()]


def test_colocation_equals_all_pairs(spark, snapshot):
    addresses = defaultdict(set)
    for s in as_shops(snapshot):
        if s[1] is not None:
            addresses[s[3:]].add(s[1])
    alone = Counter(i for found in addresses.values() for i in found)
    pairs = Counter(p for found in addresses.values() for p in combinations(sorted(found), 2))
    expected = {(a, b): (alone[a], alone[b], n, pytest.approx(n * len(addresses) / alone[a] / alone[b]))
                for (a, b), n in pairs.items()}
    for block in (200, 2):  # small blocks split nearly every shared address
        found = {(r.industry_a, r.industry_b): (r.addresses_a, r.addresses_b, r.together, r.lift)
                 for r in spatial.industry_colocation(snapshot, block).collect()}
        assert found == expected
