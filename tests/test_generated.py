"""Operators against brute-force Python statements of their rules, on generated inputs.

Each test builds one DataFrame holding a batch of generated cases, so a
Spark job checks many cases at once.
"""

from __future__ import annotations

import hashlib

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from vintner.functions.parsing import number, quality_score
from vintner.operators import registry as R
from vintner.operators import splits as SP

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


def _plain_decimal(t: str) -> float | None:
    """Sign, digits, optional '.digits', optional exponent; spaces around allowed."""
    s = t.strip(" ")
    i = 0
    if i < len(s) and s[i] in "+-":
        i += 1
    start = i
    while i < len(s) and s[i].isascii() and s[i].isdigit():
        i += 1
    if i == start:
        return None
    if i < len(s) and s[i] == ".":
        i += 1
        frac = i
        while i < len(s) and s[i].isascii() and s[i].isdigit():
            i += 1
        if i == frac:
            return None
    if i < len(s) and s[i] in "eE":
        i += 1
        if i < len(s) and s[i] in "+-":
            i += 1
        exp = i
        while i < len(s) and s[i].isascii() and s[i].isdigit():
            i += 1
        if i == exp:
            return None
    return float(s) if i == len(s) else None


texts = st.one_of(
    st.from_regex(r"\A *[+-]?[0-9]{1,4}(\.[0-9]{1,4})?([eE][+-]?[0-9]{1,2})? *\Z"),
    st.from_regex(r"\A[0-9]{1,3}[,.]?[0-9]{0,3}\Z"),
    st.sampled_from(["", " ", "NA", "n/a", "?", "-", "#VALUE!", "nan", "inf", "7.", ".5", "1e", "+", "٣"]),
    st.text(alphabet="0123456789.,eE+- x", max_size=8),
)


@SETTINGS
@given(st.lists(texts, min_size=1, max_size=150))
def test_measurement_parsing(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r[0] for r in df.select(number("t")).collect()]
    assert got == [_plain_decimal(v) for v in values]


def _quality(t: str) -> int | None:
    s = t.strip(" ")
    digits = s[:-2] if s.endswith(".0") else s
    if not digits or not all(c in "0123456789" for c in digits):
        return None
    v = int(digits)
    return v if 3 <= v <= 9 else None


@SETTINGS
@given(st.lists(st.one_of(st.from_regex(r"\A *[0-9]{1,3}(\.0)? *\Z"), st.text(alphabet="0123456789. x", max_size=5)), min_size=1, max_size=150))
def test_quality_parsing(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r[0] for r in df.select(quality_score("t")).collect()]
    assert got == [_quality(v) for v in values]


@SETTINGS
@given(st.lists(st.text(min_size=0, max_size=12), min_size=1, max_size=100, unique=True))
def test_split_hash_is_md5_of_seeded_key(spark, keys):
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = {r["k"]: r["h"] for r in SP.with_split_hash(df, "k", seed=7).collect()}
    assert got == {k: int(hashlib.md5(f"7:{k}".encode()).hexdigest()[:8], 16) for k in keys}


tag_maps = st.one_of(st.none(), st.dictionaries(st.sampled_from(["a", "b", "A", "c", "b "]), st.sampled_from(["1", "2", " 1"]), max_size=4))


@SETTINGS
@given(st.lists(st.tuples(tag_maps, st.dictionaries(st.sampled_from(["a", "b", "c"]), st.sampled_from(["1", "2"]), max_size=3)), min_size=1, max_size=40))
def test_tag_audit_is_exact_map_equality(spark, cases):
    rows = [(f"m{i}", 1, "r", "None", actual) for i, (actual, _) in enumerate(cases)]
    versions = spark.createDataFrame(rows, "model_name string, version int, run_id string, stage string, tags map<string,string>")
    policies = spark.createDataFrame(
        [(f"m{i}", req) for i, (_, req) in enumerate(cases)], "model_name string, required_tags map<string,string>"
    )
    got = {r["model_name"]: r for r in R.audit_candidates(versions, policies).collect()}
    for i, (actual, req) in enumerate(cases):
        a = actual or {}
        row = got[f"m{i}"]
        assert row["passed"] == (a == req)
        assert row["missing_keys"] == sorted(set(req) - set(a))
        assert row["extra_keys"] == sorted(set(a) - set(req))
        assert row["wrong_keys"] == sorted(k for k in set(a) & set(req) if a[k] != req[k])


@SETTINGS
@given(
    st.lists(tag_maps, min_size=1, max_size=6),
    st.lists(st.tuples(st.integers(0, 7), st.sampled_from(["a", "b", "c", "A"]), st.sampled_from(["1", "2", "3 "])), max_size=30),
)
def test_tag_merge_overlays_latest_settings(spark, tags, settings_list):
    versions = spark.createDataFrame(
        [("m", v + 1, "r", "None", t) for v, t in enumerate(tags)],
        "model_name string, version int, run_id string, stage string, tags map<string,string>",
    )
    updates = spark.createDataFrame(
        [("m", version, key, value, i) for i, (version, key, value) in enumerate(settings_list)],
        "model_name string, version int, tag_key string, tag_value string, n int",
    ).select("model_name", "version", "tag_key", "tag_value", F.timestamp_seconds("n").alias("set_at"))
    got = {r["version"]: r["tags"] for r in R.merge_tags(versions, updates).collect()}
    for v, t in enumerate(tags, start=1):
        latest = {}
        for version, key, value in settings_list:  # in set_at order: later wins
            if version == v:
                latest[key] = value
        want = t if not latest else {**(t or {}), **latest}
        assert got[v] == want
