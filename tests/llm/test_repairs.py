"""Periodic runs, conversation repair and toxic spans against plain versions; all input is made up."""

import heapq
import random

import numpy as np

from matchcast.llm import conversations, periodic_runs, toxic_spans
from tests.llm.helpers import ODD, docs, prose


def plain_runs(words):
    out = set()
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            length = i + q - start
            passage = words[start:start + q]
            if length >= max(6, 4 * q) and not any(passage == passage[:d] * (q // d) for d in range(1, q) if q % d == 0):
                out.add((start, length, q))
            i += 1
    return sorted(out, key=lambda r: (r[0], r[2]))


def test_runs_over_many_tiles(spark, monkeypatch):
    """Short tiles, so that most runs are stitched from fragments."""
    monkeypatch.setattr(periodic_runs, "SHORT_OCTAVES", 1)
    rng, rows = random.Random(4), []
    for i in range(150):
        words = rng.choices("abc"[:rng.randint(1, 3)] + "defgh" * (i % 2), k=rng.randint(0, 150))
        for _ in range(i % 3):
            a, p = rng.randrange(len(words) + 1), rng.randint(1, 12)
            words[a:] = [words[a + j % p] for j in range(len(words) - a)] if a + p <= len(words) else words[a:]
        rows.append((i, "\n ".join(words)))
    table = docs(spark, rows + [(200 + k, *r[1:]) for k, r in enumerate(ODD)]).withColumnRenamed("digest", "runs")
    got = {r.doc_id: r for r in periodic_runs.find_runs(table).collect()}
    assert len(got) == len(rows) + len(ODD)
    for i, text in rows:
        want = plain_runs(text.split())
        assert [tuple(r) for r in got[i].runs] == want, text
        repeated = {j for s, n, q in want for j in range(s + q, s + n)}
        assert got[i].collapsed == " ".join(w for j, w in enumerate(text.split()) if j not in repeated)
    assert got[200].runs == [] and got[200].collapsed == "" and got[210].runs[0].period == 3
    assert periodic_runs.find_runs(table.limit(0)).count() == 0


def cheapest(turns):
    """Edits of (role initial, fault) by best-first search: least cost, then least initials."""
    heap, done = [(0, "", 0, 0)], set()
    while True:
        cost, audit, i, state = heapq.heappop(heap)
        if i == len(turns) and state in (0, 3):
            return cost, audit
        if (i, state) in done:
            continue
        done.add((i, state))
        follows = (2, 2, 3, 2)[state]
        heapq.heappush(heap, (cost + 3, audit + "I", i, follows))
        if i < len(turns):
            role, fault = turns[i]
            heapq.heappush(heap, (cost + 4, audit + "D", i + 1, state))
            if fault not in "bd":
                more = cost + 3 * (fault == "t")
                heapq.heappush(heap, (more + 3, audit + "R", i + 1, follows))
                if role == " ua"[follows - 1]:
                    heapq.heappush(heap, (more, audit + "K", i + 1, follows))
                if role == "s" and state == 0:
                    heapq.heappush(heap, (more, audit + "K", i + 1, 1))


def test_conversation_repair(spark):
    """Many short conversations, and a long one that spreads over the tasks of the sort."""
    rng = random.Random(9)
    faults = {"-": "Fine.", "t": "cut off", "b": " \n"}
    rows, want = [], {}
    for conv in [None, *range(60)]:
        kinds = [(rng.choice("uuaas-"), rng.choice("---tb")) for _ in range(3000 if conv == 7 else rng.randint(1, 12))]
        want[conv] = cheapest(kinds)
        roles = {"u": "user", "a": "assistant", "s": "system", "-": None}
        rows += [(conv, t, roles[r], faults[f] if f == "b" else f"{t} {faults[f]}", 1) for t, (r, f) in enumerate(kinds)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place int").repartition(5)
    edited, summary = conversations.repair(table)
    assert {r.conv_id: (r.cost, r.audit) for r in summary.collect()} == want
    roles = {}
    for r in sorted(edited.where("edit != 'D'").collect(), key=lambda r: (r.place, r.step)):
        roles.setdefault(r.conv_id, []).append(r.role)
    for turns in roles.values():
        pairs = turns[turns[0] == "system":]
        assert pairs == ["user", "assistant"] * (len(pairs) // 2) and pairs
    assert conversations.repair(table.limit(0))[1].count() == 0


def test_conversation_faults(spark):
    rows = [(1, None, "user", "Hi."), (1, 3, "user", "Hi."), (1, 3, "assistant", "Well"), (1, 9, "tool", None)]
    summary = conversations.repair(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))[1].first()
    assert (summary.gaps, summary.blank, summary.duplicate, summary.truncated, summary.illegal) == (5, 1, 1, 1, 1)
    assert (summary.cost, summary.audit) == (11, "KKDD")


def test_marginals_by_enumeration():
    rng = np.random.default_rng(1)
    field = toxic_spans.ToxicField(np.arange(1, 9, dtype=np.uint64))
    field.weights, field.after = rng.normal(0, 2, 8), rng.normal(0, 1, 3)
    opens = np.isin(np.arange(9), (0, 4))
    places = field.places(rng.integers(1, 12, (2, 9)).astype(np.uint64))
    odds, total, toxic = np.bincount(places[0], field.weights[places[1]], 9), 0, np.zeros(9)
    for tags in range(512):
        y = [tags >> t & 1 for t in range(9)]
        weight = np.exp(sum(odds[t] + field.after[0 if opens[t] else 1 + y[t - 1]] for t in range(9) if y[t]))
        total, toxic = total + weight, toxic + weight * np.array(y)
    assert np.allclose(field.marginals(opens, places)[0], toxic / total)


def test_toxic_held_out(spark):
    """Insults made up for the test; two of them come with many endings."""
    rng, rows = random.Random(2), []
    for i in range(400):
        words = prose(i, 60).split()
        if i % 4 == 0:
            for _ in range(3):
                words[rng.randrange(60)] = rng.choice(["Gnarf!", "blorg", "zwackel" + rng.choice(words)])
        rows.append((i, "Été " + " ".join(words)))
    table = docs(spark, rows)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(5, None), (None, 1)], "doc_id long, toxic int")
    field = toxic_spans.train(labels, table)
    for r in toxic_spans.tag_documents(table.where("doc_id >= 300"), field).collect():
        assert r.predicted == int(r.doc_id % 4 == 0)
        found = [r.text[s.start:s.end] for s in r.spans]
        assert bool(found) == (r.doc_id % 4 == 0) and all(w.startswith(("Gnarf", "blorg", "zwackel")) for w in found)
    odd = toxic_spans.tag_documents(docs(spark, ODD), field).collect()
    assert len(odd) == len(ODD) and all(0 <= r.score <= 1 for r in odd)
    none = toxic_spans.train(labels.limit(0), table)
    assert {r.predicted for r in toxic_spans.tag_documents(docs(spark, ODD), none).collect()} == {0}
