import numpy as np
import pytest
import xxhash

from tests.llm.conftest import ROWS
from yearcast.llm import simhash
from yearcast.llm.graph import components


def plain_groups(bits, distance):
    """Smallest member of each value's group by comparing all pairs."""
    group = {b: b for b in bits}
    changed = True
    while changed:
        changed = False
        for a in bits:
            for b in bits:
                if (a ^ b).bit_count() <= distance and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return group


def test_fingerprint_is_the_majority_of_shingle_hashes():
    text = "One two THREE four five two three four"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(6)]
    wanted = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 3)
    assert simhash.fingerprint(text) == wanted
    assert simhash.fingerprint("Two Words") == xxhash.xxh64_intdigest("two words", 42)
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0


@pytest.mark.parametrize("crowded", [64, 2])
def test_close_pairs_equal_all_pairs(spark, monkeypatch, crowded):
    """Also when nearly every block counts as crowded and is cut again."""
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    rng = np.random.default_rng(3)
    seeds = rng.integers(0, 1 << 63, 12)
    near = {int(s) for s in seeds} | {int(s) ^ (1 << int(a)) ^ (1 << int(b)) for s in seeds for a, b in rng.integers(0, 63, (8, 2))} | {0, 1, 7}
    found = simhash.close_pairs(spark.createDataFrame([(b,) for b in near], "bits long"), 2).distinct().collect()
    assert {(r[0], r[1]) for r in found} == {(a, b) for a in near for b in near if a < b and (a ^ b).bit_count() <= 2}


def test_components_of_chains_loops_and_nulls(spark):
    links = [(i, i + 1) for i in range(30)] + [(50, 40), (40, 50), (60, 60), (None, 3)]
    found = {r[0]: r[1] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 31)} | {50: 40}


def test_groups_of_odd_rows(docs, no_docs):
    found = simhash.grouped(docs, 3, 2).collect()
    assert len(found) == len(ROWS)
    groups = {r["doc_id"]: r["component_id"] for r in found}
    assert groups[1] == groups[2] == groups[7] == 1
    assert groups[3] == groups[4] == groups[5] == 3
    assert groups[None] is None and groups[6] == 6
    bits = {int(r["fingerprint"], 16) for r in found}
    group = plain_groups(bits, 2)
    assert len(set(group.values())) == len({r["component_id"] for r in found})
    assert simhash.grouped(no_docs).collect() == []
