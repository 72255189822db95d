"""The similarity join and its components against brute force over all pairs."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from itertools import combinations

from snapshot_ledger.llm.components import components
from snapshot_ledger.llm.jaccard_join import frequent_shingles, near_duplicate_plan, near_duplicates

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingles(text: str | None) -> frozenset:
    words = WORD.findall((text or "").translate(LOWER))
    return frozenset(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words))))


def smallest(ids, links) -> dict:
    """Smallest id reachable from each id, by repeated relabelling."""
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            if label[a] != low or label[b] != low:
                label[a] = label[b] = low
                changed = True
    return label


def brute_force(texts: dict) -> dict:
    """Size of each set and component over all pairs that share a shingle."""
    sets = {d: shingles(t) for d, t in texts.items()}
    by_set = defaultdict(list)
    for d, s in sets.items():
        by_set[s].append(d)
    links = [(ds[0], d) for s, ds in by_set.items() if s for d in ds[1:]]
    holders = defaultdict(list)
    for i, s in enumerate(distinct := list(by_set)):
        for x in s:
            holders[x].append(i)
    for i, j in {p for held in holders.values() for p in combinations(held, 2)}:
        a, b = distinct[i], distinct[j]
        if 100 * len(a & b) >= 80 * len(a | b):
            links.append((by_set[a][0], by_set[b][0]))
    label = smallest(texts, links)
    return {d: (len(sets[d]), label[d]) for d in texts}


def test_equals_brute_force(spark):
    # Made-up words: families of near copies around a base, with common passages.
    rng = random.Random(5)
    words = lambda n: [rng.choice("abcdefghijklmnop") + rng.choice("xyz") * rng.randint(0, 3) for _ in range(n)]
    texts, passage = {}, words(12)
    for family in range(6):
        base = words(rng.choice([30, 90, 150]))
        for i in range(40):
            copy = list(base)
            for _ in range(rng.randint(0, 5)):
                copy[rng.randrange(len(copy))] = f"edit{rng.randrange(4)}"
            if i % 7 == 0:
                copy = passage + words(rng.randint(0, 8))
            texts[family * 1000 + rng.randrange(1000)] = " ".join(copy)
    texts |= {9000: None, 9001: "", 9002: "  ", 9003: "One two", 9004: "one  TWO", 9005: "one", 9006: "É a", 9007: "é a", 9008: "a " * 5000, 9009: "a " * 6}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()} == brute_force(texts)


def test_frequent_shingles_are_the_most_frequent(spark):
    """No more than asked for, rarest first, and all above some count."""
    texts = [" ".join(f"w{j}" for j in range(i, 60)) for i in range(50)] * 2
    docs = spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1)
    every, some = frequent_shingles(docs, 5, 1000), frequent_shingles(docs, 5, 20)
    assert len(every) == 56 and 0 < len(some) <= 20 and every[-len(some) :].tolist() == some.tolist()
    assert not len(frequent_shingles(docs, 5, 3))


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a b"), (3, "a b"), (3, "a b"), (2, "A B")], "doc_id long, text string")
    assert sorted((str(r.doc_id), r.component_id) for r in near_duplicates(docs).collect()) == [("2", 2), ("3", 2), ("3", 2), ("None", None)]
    assert near_duplicates(docs.limit(0)).collect() == []


def test_components_of_random_links(spark):
    rng = random.Random(1)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)] + [(i, i + 1) for i in range(400, 440)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    label = smallest({x for pair in links for x in pair}, links)
    assert found == {x: label[x] for a, b in links if a != b for x in (a, b)}


def test_whole_table(spark, tables):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_plan(spark, tables).collect()} == brute_force(texts)


def test_row_without_id_first(spark):
    text = " ".join(f"word{i}" for i in range(100))
    docs = spark.createDataFrame([(None, text), (1, text), (2, text.replace("word99", "other"))], "doc_id long, text string").coalesce(1)
    assert {r.doc_id: r.component_id for r in near_duplicates(docs).collect()} == {None: None, 1: 1, 2: 1}
