"""Exact copies, near copies and shared passages against direct comparison of small texts."""

import hashlib

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import functions as F

from matchcast.llm import exact_dedup, simhash
from matchcast.llm.components import connected_components
from tests.llm.helpers import ODD, docs, prose


def test_exact_copies_with_nulls_and_ties(spark):
    got = exact_dedup.exact_duplicates(docs(spark, ODD), "largest").collect()
    assert len(got) == len(ODD)
    by = {(r.doc_id, r.text_sha256): r for r in got}
    empty = hashlib.sha256(b"").hexdigest()
    assert by[1, empty].keep_id == 2 and by[1, empty].group_size == 2 and not by[1, empty].kept
    one = hashlib.sha256(b"one").hexdigest()
    assert by[4, one].group_size == 3 and by[4, one].kept and not by[None, one].kept
    kept = exact_dedup.drop_exact_duplicates(docs(spark, ODD), "largest")
    assert kept.columns == docs(spark, ODD).columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 4, 5, 6, 8, 9]


def test_colliding_hashes_stay_apart(spark):
    rows = docs(spark, [(1, "ab"), (2, "ac"), (3, "ab")])
    weak = lambda text: F.unhex(F.md5(F.substring(text, 1, 1)))
    got = {r.doc_id: r.keep_id for r in exact_dedup.exact_duplicates(rows, digest=weak).collect()}
    assert got == {1: 1, 2: 2, 3: 1}


def test_fingerprint_is_a_majority_of_hash_bits():
    words = "the Cat sat on the mat".lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(4)]
    want = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 2)
    assert simhash.simhash(b"The cat  sat on\nthe mat") % 2**64 == want
    assert simhash.simhash(b" \n") == 0


def _components(prints, distance):
    left, groups = set(prints), []
    while left:
        group, todo = set(), [left.pop()]
        while todo:
            x = todo.pop()
            group.add(x)
            near = {y for y in left if bin((x ^ y) % 2**64).count("1") <= distance}
            left -= near
            todo += near
        groups.append(frozenset(group))
    return set(groups)


def test_near_links_connect_what_pairs_connect(spark):
    """Made-up fingerprints around few centres, so that blocks are large and split into chunks."""
    rng = np.random.default_rng(1)
    centres = rng.integers(-2**63, 2**63 - 1, 6)
    prints = {int(c) ^ (1 << int(a)) ^ (1 << int(b)) for c in centres for a, b in rng.integers(0, 62, (60, 2))}
    table = spark.createDataFrame([(p,) for p in prints], "fp long")
    links = simhash.near_links(table, chunk=8)
    found = {}
    for r in connected_components(links).collect():
        found.setdefault(r.component, set()).add(r.node)
    linked = {x for g in found.values() for x in g}
    assert {frozenset(g) for g in found.values()} | {frozenset([p]) for p in prints - linked} == _components(prints, 3)


def test_thresholds_cover_every_distance():
    for n in (10, 10**6, 10**10):
        plan = simhash.choose_thresholds(n, np.full((64, 64), n / 4) + np.eye(64) * n / 4)
        assert sum(t + 1 for _, t in plan) == 4
        assert len({b for bits, _ in plan for b in bits}) == sum(len(bits) for bits, _ in plan)


def test_near_duplicates_of_odd_rows(spark):
    got = simhash.near_duplicates(docs(spark, ODD)).collect()
    assert len(got) == len(ODD)
    by = {r.doc_id: r for r in got}
    assert by[1].fingerprint == "0" * 16 and by[3].component_id == 1 and by[8].component_id == 7
    assert {r.doc_id for r in simhash.drop_near_duplicates(docs(spark, ODD)).collect()} >= {1, 4, 5, 6, 7, 9}


def test_near_copies_go_row_by_row(spark):
    """Id 4 holds a copy of document 1 and a text of its own; another copy has no id."""
    rows = docs(spark, [(1, prose(1, 60)), (4, prose(1, 60)), (4, prose(2, 60)), (None, prose(1, 60)), (None, prose(3, 60))])
    kept = simhash.drop_near_duplicates(rows)
    assert kept.columns == rows.columns
    assert {(r.doc_id, r.text) for r in kept.collect()} == {(1, prose(1, 60)), (4, prose(2, 60)), (None, prose(3, 60))}
