"""Near duplicates and benchmark passages against brute-force rules on made-up texts."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.rows import ODD_TEXTS, documents
from vintner.llm import near_duplicates
from vintner.llm.components import connect
from vintner.llm.contamination import find_passages
from vintner.llm.near_duplicates import confirmed_pairs, count_shingles, group_near_duplicates
from vintner.llm.phrase_index import PhraseIndex
from vintner.session import new_workspace


def sentence(rng: random.Random, n: int, words: int = 400) -> list[str]:
    return [f"w{rng.randrange(words)}" for _ in range(n)]


def shingles(text: str | None, size: int) -> frozenset:
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    size = min(size, len(found)) or 1
    return frozenset(tuple(found[i : i + size]) for i in range(len(found) - size + 1)) if found else frozenset()


@pytest.mark.parametrize("size", [2, 5])
def test_groups_are_those_of_all_pairs(spark, size):
    rng = random.Random(size)
    texts: list[str | None] = list(ODD_TEXTS)
    for _ in range(12):
        base = sentence(rng, rng.randint(60, 120))
        texts += [" ".join(base), " ".join(base).upper()]
        for _ in range(8):  # Copies with a few words changed, near the threshold.
            copy = list(base)
            for _ in range(rng.randint(1, 6)):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    sets = [shingles(t, size) for t in texts]
    root = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            old, new = max(root[a], root[b]), min(root[a], root[b])
            root = [new if r == old else r for r in root]
    got = {r.doc_id: r for r in group_near_duplicates(documents(spark, texts), shingle_words=size).collect()}
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert [got[i].component_id for i in range(len(texts))] == root
    assert all(r.kept == (r.component_id == r.doc_id) for r in got.values())


def test_pairs_are_found_among_many_texts_of_one_form(spark):
    # Any two texts share 300 of 400 words, and the two of a pair 316 of 384.
    form = [f"form{k}" for k in range(300)]
    texts = []
    for pair in range(150):
        both = [f"pair{pair}x{k}" for k in range(16)]
        texts += [" ".join(form + both + [f"own{pair}x{side}x{k}" for k in range(34)]) for side in "ab"]
    got = group_near_duplicates(documents(spark, texts), shingle_words=1).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i - i % 2 for i in range(300)}


def test_no_pair_is_compared_twice(spark, monkeypatch):
    # The first two texts share 86 of 114 words, too few for a link; the last two are linked, which takes another turn.
    common, more = [f"a{k}" for k in range(86)], [f"b{k}" for k in range(99)]
    texts = [" ".join(common + [f"{side}{k}" for k in range(14)]) for side in "xy"] + [" ".join(more + [e]) for e in "uv"]
    compared = []

    def recorded(pairs, *rest):
        compared.extend((r.a, r.b) for r in pairs.collect())
        return confirmed_pairs(pairs, *rest)

    monkeypatch.setattr(near_duplicates, "confirmed_pairs", recorded)
    got = group_near_duplicates(documents(spark, texts), shingle_words=1).collect()
    assert {r.doc_id: r.component_id for r in got} == {0: 0, 1: 1, 2: 2, 3: 2}
    assert sorted(compared) == [(1, 0), (3, 2)]


def test_shingles_of_all_texts_are_counted(spark):
    texts = spark.range(9000).select("id", F.concat_ws(" ", F.lit("all"), F.col("id") % 3).alias("text")).repartition(5)
    counts = count_shingles(texts, 1)
    assert sorted(counts[counts > 0]) == [3000, 3000, 3000, 9000]
    assert not count_shingles(texts.limit(0), 1).any()


def test_an_empty_table_has_no_groups(spark):
    assert group_near_duplicates(documents(spark, [])).count() == 0


def test_long_chains_form_one_component(spark):
    links = [(i + 1, i) for i in range(40)] + [(100, 90), (95, 90), (100, 95), (7, 7)]
    random.Random(1).shuffle(links)
    got = connect(spark.createDataFrame(links, "a long, b long"), new_workspace(spark, "chain")).collect()
    assert {r.id: r.component for r in got} == {i: 0 for i in range(41)} | {90: 90, 95: 90, 100: 90}


def test_the_phrase_index_finds_every_occurrence():
    rng = np.random.default_rng(2)
    text = rng.integers(0, 4, 500)
    text[-1] = 0
    index = PhraseIndex(text)
    for length in (1, 2, 5):
        phrases = rng.integers(1, 6, (60, length))
        low, high = index.search(phrases)
        for phrase, a, b in zip(phrases, low, high):
            want = [i for i in range(500 - length + 1) if (text[i : i + length] == phrase).all()]
            assert sorted(index.locate(np.arange(a, b)).tolist()) == want


@pytest.mark.parametrize("block_bytes", [1 << 20, 300])
def test_passages_are_those_of_a_plain_search(spark, block_bytes):
    rng = random.Random(9)
    items = [" ".join(sentence(rng, n)) for n in (30, 13, 14, 5, 1, 40)] + [None, "", "Ünï-cödé 3x"]
    benchmark = spark.createDataFrame([(i, t) for i, t in enumerate(items)], "item_id long, text string")
    texts: list[str | None] = list(ODD_TEXTS)
    for _ in range(60):
        words = sentence(rng, rng.randint(0, 60), 5000)
        source = (rng.choice(items) or "").split(" ")
        cut = rng.randint(0, len(source))
        words[rng.randint(0, len(words)) : 0] = source[cut : cut + rng.randint(0, 30)]
        texts.append(" ".join(words).upper() if rng.random() < 0.3 else ", ".join(words))

    def split(text: str | None) -> list[str]:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)

    got = {r.doc_id: r for r in find_passages(documents(spark, texts), benchmark, block_bytes=block_bytes).collect()}
    for i, text in enumerate(texts):
        words, hit, found = split(text), set(), set()
        for item, passage in enumerate(items):
            source = split(passage)
            n = min(13, len(source))
            for a in range(len(source) - n + 1) if n else []:
                for b in range(len(words) - n + 1):
                    if words[b : b + n] == source[a : a + n]:
                        hit |= set(range(b, b + n))
                        found.add(item)
        assert (got[i].n_words, got[i].n_hit, got[i].item_ids) == (len(words), len(hit), sorted(found))
        assert {k for s in got[i].hit_spans for k in range(s["first"], s["last"] + 1)} == hit
