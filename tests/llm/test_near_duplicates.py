"""Near-duplicate groups against a comparison of every pair of fingerprints."""

import random

import pytest
import xxhash

from sentinela.llm import near_duplicates as nd
from tests.llm.corpora import no_documents, odd_documents


def plain_fingerprint(text, k=3):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + k]), 42) for i in range(max(1, len(words) - k + 1))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, bits=2):
    """Smallest id reachable from each id over pairs at most ``bits`` apart."""
    root = {n: n for n in prints}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a in prints:
        for b in prints:
            if a < b and (prints[a] ^ prints[b]).bit_count() <= bits:
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {n: find(n) for n in prints}


def test_groups_equal_all_pairs(spark):
    docs = odd_documents(spark)
    prints = {r.doc_id: plain_fingerprint(r.text) for r in docs.collect()}
    groups = plain_groups(prints)
    found = nd.near_duplicates(docs).collect()
    assert len(found) == docs.count()
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in found} == {
        (n, f"{prints[n]:016x}", groups[n]) for n in prints
    }
    assert groups[1] == groups[2] == 0


def test_long_chains_reach_their_smallest_node(spark):
    rng = random.Random(3)
    value, chain = rng.getrandbits(64), []
    for step in range(30):
        chain.append(value)
        value ^= 1 << (2 * step) | 1 << (2 * step + 1)
    prints = dict(enumerate(rng.sample(chain, len(chain)) + [rng.getrandbits(64) for _ in range(50)]))
    signed = [(v - (1 << 64) if v >> 63 else v,) for v in prints.values()]
    roots = nd.components(nd.links(spark.createDataFrame(signed, "fingerprint bigint"), 2)).collect()
    groups = {r.a: r.b for r in roots}
    expected = plain_groups(prints)
    for n, (value,) in enumerate(signed):
        same = {signed[m][0] for m in prints if expected[m] == expected[n]}
        assert groups.get(value, value) == min(same)


def test_odd_distance_is_refused(spark):
    with pytest.raises(ValueError):
        nd.links(spark.createDataFrame([(1,)], "fingerprint bigint"), 3)


def test_no_documents(spark):
    assert nd.near_duplicates(no_documents(spark)).count() == 0
