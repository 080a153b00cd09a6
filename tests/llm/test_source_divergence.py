"""Divergences of sources against a plain count; every text is made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tests.llm.rows import ODD_TEXTS
from vintner.llm import source_divergence
from vintner.llm.source_divergence import audit_sources


def plain_audit(rows: list[tuple], min_texts: int, top: int) -> list[tuple]:
    counts, texts, sources = {}, {}, {}
    for text, lang, source in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        sources.setdefault(lang or "", set()).add(source or "")
        counts.setdefault((lang or "", source or ""), Counter()).update(terms)
        texts.setdefault(lang or "", Counter()).update(set(terms))
    out = []
    for lang, own in sources.items():
        kept = [t for t, n in texts[lang].items() if n >= min_texts]

        def shares(count: Counter) -> dict:
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 5) // (total + 5 * len(kept)) for t in kept}

        whole = shares(sum((counts[lang, s] for s in own), Counter()))
        by_source = {s: shares(counts[lang, s]) for s in own}
        for s, p in by_source.items():
            pairs = {o: sum(abs(p[t] - q[t]) for t in kept) for o, q in by_source.items() if o != s}
            terms = {t: p[t] - whole[t] for t in kept if counts[lang, s][t] and p[t] > whole[t]}
            for part, found, last in (("pair", pairs, None), ("term", terms, top)):
                ranked = sorted(found.items(), key=lambda f: (-f[1], f[0].encode()))[:last]
                out += [(lang, s, part, item, value, k + 1) for k, (item, value) in enumerate(ranked)]
    return sorted(out)


@pytest.mark.parametrize("block, held", [(64, 200_000), (3, 50)])
def test_divergences_equal_a_plain_count(spark, monkeypatch, block, held):
    monkeypatch.setattr(source_divergence, "SOURCES_PER_BLOCK", block)
    monkeypatch.setattr(source_divergence, "TERMS_PER_BLOCK", 10 * block)
    monkeypatch.setattr(source_divergence, "HELD_TERMS", held)
    monkeypatch.setattr(source_divergence, "PIECE_BYTES", held)
    rng = random.Random(block)
    rows = [(t, "en", "odd") for t in ODD_TEXTS] + [(None, None, None), ("only here", "fr", None), ("", "fr", "b")]
    for k in range(600):
        source = rng.choice([None, "", "a", "b", "c", *(f"s{i}" for i in range(8))])
        words = [f"{rng.choice('xyzÄß')}{'abcdefgh'[int(rng.triangular(0, 8, k % 8))]}" for _ in range(rng.randrange(30))]
        rows.append((rng.choice([" ", ", ", "7"]).join(words).upper(), rng.choice(["en", "de", "de", None]), source))
    table = spark.createDataFrame([(*r, "clash") for r in rows], "text string, lang string, source string, term string")
    got = sorted(tuple(r) for r in audit_sources(table, min_texts=5, top_terms=7).collect())
    assert got == plain_audit(rows, 5, 7)


def test_an_empty_table_has_no_sources(spark):
    table = spark.createDataFrame([], "text string, lang string, source string")
    assert audit_sources(table).count() == 0
