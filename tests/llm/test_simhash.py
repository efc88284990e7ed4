import random

import pytest
import xxhash
from tests.conftest import source

from codecensus.llm import jobs
from codecensus.llm.components import connected_components
from codecensus.llm.simhash import close_pairs, near_duplicates, signed, without_near_duplicates


def plain_fingerprint(text, size=4):
    words = [w for w in (text or "").encode().lower().split() if w]
    shingles = [b" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, distance):
    """Smallest reachable node by comparing all pairs; `prints` maps nodes to fingerprints."""
    root = {n: n for n in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if root[b] < root[a] and (prints[a] ^ prints[b]).bit_count() <= distance:
                    root[a], changed = root[b], True
    return root


def test_documents_against_all_pairs(spark):
    texts = {r["doc_id"]: r["text"] for r in jobs.table(spark, source("sf0.001"), "documents").collect()}
    prints = {i: plain_fingerprint(t) for i, t in texts.items()}
    groups = plain_groups(prints, 4)
    rows = jobs.link_near_duplicates(spark, source("sf0.001")).collect()
    assert {(r["doc_id"], r["fingerprint"], r["component_id"]) for r in rows} == {
        (i, f"{prints[i]:016x}", groups[i]) for i in texts}
    assert len(set(groups.values())) < len(groups)


@pytest.mark.parametrize("distance", [0, 1, 4])
def test_no_close_pair_is_missed(spark, distance):
    """Chains and crowds of made-up fingerprints a few bits apart."""
    rng = random.Random(distance)
    bits = {rng.getrandbits(64) for _ in range(30)}
    for base in list(bits):
        for _ in range(12):
            base ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, distance + 1)))
            bits.add(base)
    prints = dict(enumerate(sorted(bits)))
    rows = spark.createDataFrame([(n, signed(b)) for n, b in prints.items()], "node long, bits long")
    found = [tuple(r) for r in close_pairs(rows, distance).collect()]
    assert len(found) == len(set(found))
    assert set(found) == {(a, b) for a in prints for b in prints
                          if a < b and (prints[a] ^ prints[b]).bit_count() <= distance}


def test_components_of_a_long_chain_and_a_hub(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(300, 340)] + [(5, 5), (160, 159)]
    found = {r["node"]: r["component"] for r in
             connected_components(spark.createDataFrame(links, "x long, y long")).collect()}
    assert found == {**dict.fromkeys(range(100, 161), 100), **dict.fromkeys([7, *range(300, 340)], 7)}


def test_odd_rows(odd_documents, no_documents):
    rows = near_duplicates(odd_documents).collect()
    assert len(rows) == odd_documents.count() - 1
    group = {r["doc_id"]: r["component"] for r in rows}
    assert group[0] == group[1] == group[2] == 0 and group[5] == 4 and group[8] == 7
    assert near_duplicates(no_documents).count() == 0


def test_one_row_of_each_group_stays(odd_documents, no_documents):
    kept = without_near_duplicates(odd_documents)
    assert kept.columns == odd_documents.columns
    ids = [r["doc_id"] for r in kept.collect()]
    assert sorted(i for i in ids if i is not None) == [0, 3, 4, 6, 7, 9, 10, 11, 12, 13, 14] and None in ids
    assert without_near_duplicates(no_documents).count() == 0
