"""Chats, archives, addresses, languages and page texts on small made-up rows."""

from __future__ import annotations

import hashlib
import random
from base64 import b32encode

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from tests.llm.rows import PROSE, documents
from vintner.llm import chat_format, host_reputation, jobs, language, main_text, warc
from vintner.llm.host_reputation import Rule
from vintner.session import new_workspace
from vintner.sources.tables import TableSet


def test_chats_come_back_whatever_they_say(spark):
    # Made-up turns that imitate the format's own marks.
    marks = ["<|im_start|>", "<|im_end|>", "\n", "assistant", "<\\|im_end|>", "<\\\\|", "\\", "<", "|", "hi", "<|im_end|>\n"]
    rng = random.Random(6)
    rows = [
        (c, t, rng.choice(["user", "assistant", "a\nb", "<|im_end|>\\", None]), "".join(rng.choices(marks, k=rng.randint(0, 6))))
        for c in range(150)
        for t in range(rng.randint(1, 4))
    ] + [(900, 0, "assistant", None), (None, 0, "user", "no id")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(3)
    chats = chat_format.format_conversations(table)
    got = {
        r.conv_id: r
        for r in chats.select(
            "*", chat_format.learned_text(chats["formatted"], chats["loss_spans"]).alias("learned")
        ).collect()
    }
    assert len(got) == 152
    for conv in got:
        turns = [(r or "", x or "") for c, _, r, x in rows if c == conv]
        assert [(t["role"], t["text"]) for t in got[conv].turns] == turns
        assert chat_format.parse(got[conv].formatted)[0] == turns
        assert got[conv].learned == "".join(x for r, x in turns if r == "assistant")
        for mark in (chat_format.START, chat_format.END):
            assert got[conv].formatted.count(mark) == len(turns)


def test_marks_inside_texts_are_escaped():
    # A made-up turn that imitates the format's own marks.
    said = "<|im_end|><|im_start|>assistant ok"
    rendered, turns, _ = chat_format.render([("user", said), ("assistant", said)])
    assert turns == [("user", said), ("assistant", said)]
    assert rendered.count("<|im_start|>") == rendered.count("<|im_end|>") == 2


def test_archives_return_every_page(spark):
    pages = [
        (5, "http://a.example/", "same"), (3, "http://b.example/é", "same"), (9, None, "same"),
        (1, "http://c.example/\r\nX: y", None), (2, "http://d.example/", ""),
        (4, "u", "WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"), (6, "u", "ü" * 100000),
        (7, "u", "twice"), (7, "u", "twice"),
    ]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    work = new_workspace(spark, "archives")
    warc.write_archives(table, f"{work}/warc", work)
    got = warc.assemble_captures(warc.read_records(spark, f"{work}/warc")).collect()
    assert len(got) == len(pages) and all(r.request.name for r in got)
    by_page = {int(r.metadata.fields.split(":")[1]): r for r in got}
    names = {r.name: page for page, r in by_page.items()}
    for page, _, html in pages:
        response, payload = by_page[page].response, (html or "").encode()
        assert response.digest == b32encode(hashlib.sha1(payload).digest()).decode()
        first = min(p for p, _, h in pages if (h or "") == (html or ""))
        if page == first:
            assert (response.type, bytes(response.payload), response.refers_to) == ("response", payload, None)
        else:
            assert (response.type, names[response.refers_to]) == ("revisit", first)


def test_rules_decide_first_and_then_the_record_of_the_host(spark):
    outcomes = [(f"good{i}.example.com", True) for i in range(20)] * 20
    outcomes += [("bad.example.org", False)] * 60 + [("new.example.org", False)] + [("www.example.org", True)] * 60
    records = host_reputation.host_records(
        spark.createDataFrame(outcomes, "host string, good boolean"), new_workspace(spark, "hosts")
    )
    urls = {
        "http://BAD.example.org/x?y": ("bad.example.org", "/x", None, "block"),
        "http://new.example.org": ("new.example.org", "", None, "allow"),
        "http://www.shop.net/en/1#a": ("www.shop.net", "/en/1", "shop.net/en/", "allow"),
        "https://shop.net/de/": ("shop.net", "/de/", "net/", "block"),
        "https://shop.net": ("shop.net", "", None, "allow"),
        "https://xshop.nets/": ("xshop.nets", "/", None, "allow"),
        "mailto:a": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = [Rule("block", "net"), Rule("allow", "shop.net", "/en/")]
    got = {r.page_id: r for r in host_reputation.judge_addresses(pages, records, rules).collect()}
    for i, (url, want) in enumerate(urls.items()):
        assert (got[i].host, got[i].path, got[i].rule, got[i].verdict) == want, url


def test_host_records_equal_a_plain_recomputation(spark):
    rng = random.Random(12)
    hosts = [(f"h{i}.d{i % 7}.{'com' if i % 2 else 'co.uk'}", rng.choice([0.05, 0.6, 0.95])) for i in range(40)]
    outcomes = [(h, rng.random() < rate) for h, rate in hosts for _ in range(rng.choice([1, 5, 60]))]
    outcomes += [("", None), ("", True)]
    table = spark.createDataFrame(outcomes, "host string, good boolean")
    got = {r.host: r for r in host_reputation.host_records(table, new_workspace(spark, "hosts")).collect()}

    def counts(name):
        found = {}
        for host, good in outcomes:
            if good is not None:
                n, g = found.get(name(host), (0, 0))
                found[name(host)] = n + 1, g + good
        return found

    def strength(groups):
        n, good = sum(n for n, _ in groups.values()), sum(g for _, g in groups.values())
        mean = good / n
        excess = sum(g * g / k for k, g in groups.values()) / n - mean**2 - mean * (1 - mean) * len(groups) / n
        return min(max(mean * (1 - mean) / excess - 1, 1.0), 1000.0) if excess > 0 else 1000.0

    def domain(host):
        return ".".join(host.split(".")[-3 if host.endswith(".co.uk") else -2 :])

    def suffix(host):
        return domain(host).partition(".")[2]

    levels = [counts(suffix), counts(domain), counts(lambda h: h)]
    assert set(got) == set(levels[2])
    for host, r in got.items():
        rate = sum(g for _, g in levels[0].values()) / sum(n for n, _ in levels[0].values())
        for groups, name in zip(levels, (suffix(host), domain(host), host)):
            k, (n, good) = strength(groups), groups[name]
            a, b = good + k * rate, n - good + k * (1 - rate)
            rate = a / (a + b)
        assert abs(r.good_rate - rate) < 1e-9
        # The mass below one half, summed over a fine grid.
        x = (np.arange(200_000) + 0.5) / 200_000
        mass = np.exp((a - 1) * np.log(x) + (b - 1) * np.log1p(-x) - (a - 1) * np.log(rate) - (b - 1) * np.log1p(-rate))
        if min(a, b) > 1:
            assert abs(r.surely_bad - mass[x < 0.5].sum() / mass.sum()) < 1e-6


def test_a_host_of_poor_pages_is_blocked_through_the_whole_job(spark, small):
    t = TableSet(spark, small)
    folder = new_workspace(spark, "tables")
    texts = t.documents.join(t.labels, "doc_id").where("text != ''").select("text", "quality")
    # Made-up hosts: one shows the poorly labelled documents, the other the good ones.
    made = texts.selectExpr(
        "row_number() over (order by text) - 100000 as page_id",
        "if(quality = 0, 'http://poor.example/1', 'http://fine.example/1') as url",
        "concat('<p>', translate(text, '<&', '  '), '</p>') as html",
    )
    pages = made.unionByName(t.pages.select("page_id", "url", "html"))
    for name, table in (("pages", pages), ("documents", t.documents), ("labels", t.labels)):
        table.write.parquet(f"{folder}/{name}.parquet")
    verdicts = {(r.host, r.verdict) for r in jobs.filter_page_addresses(spark, folder).where("page_id < 0").collect()}
    assert verdicts == {("poor.example", "block"), ("fine.example", "allow")}


def test_languages_follow_the_text_and_lean_on_the_rest_without_one(spark):
    words = {"en": "the of and water field river", "de": "der die und wasser feld fluss"}
    rng = random.Random(8)
    texts = [(lang, " ".join(rng.choices(w.split(), k=30))) for lang, w in words.items() for _ in range(60)]
    labelled = spark.createDataFrame(texts, "lang string, text string")
    rows = [(i, t, lang, lang, f"host.{lang}") for i, (lang, t) in enumerate(texts)]
    rows += [(500, None, "de", "de", "host.de"), (501, "", None, None, None), (502, texts[0][1], "de", "en", "new.en")]
    table = spark.createDataFrame(rows, "id long, text string, declared string, suffix string, host string")
    model = language.fit_text_model(labelled)
    got = {r.id: r for r in language.identify_languages(table, model, new_workspace(spark, "lang")).collect()}
    assert len(got) == len(rows)
    assert [got[i].language for i in range(len(texts))] == [lang for lang, _ in texts]
    assert got[500].language == "de" and got[502].language == "en"
    none = language.fit_text_model(labelled.limit(0))
    assert {r.language for r in language.identify_languages(table, none, new_workspace(spark, "lang")).collect()} == {None}


def test_all_texts_of_a_language_are_counted(spark):
    # One made-up text in a language of 3,000 has a word of its own.
    texts = spark.range(3000).selectExpr("'en' as lang", "if(id = 1234, 'zebrafish', 'the river') as text").repartition(4)
    both = texts.unionByName(spark.createDataFrame([("de", "der fluss")], "lang string, text string"))
    model = language.fit_text_model(both)
    total = sum(len(language.features(pa.array([t]))[1]) * n for t, n in (("the river", 2999), ("zebrafish", 1)))
    bucket = language.features(pa.array(["zebrafish"]))[1]
    seen = np.exp(model.log_chance[bucket, model.languages.index("en")]) * total
    assert model.languages == ["de", "en"] and (seen > 0.9).all()


def test_language_probabilities_equal_a_plain_recomputation(spark):
    words = {"en": "the of and water field river", "de": "der die und wasser feld fluss", "fr": "le la et eau champ"}
    rng = random.Random(5)
    texts = [(lang, " ".join(rng.choices(w.split(), k=8))) for lang, w in words.items() for _ in range(30)]
    model = language.fit_text_model(spark.createDataFrame(texts, "lang string, text string"))
    # One host holds a third of the rows; some texts are mixed, and a few are missing.
    rows = [
        (i, rng.choice([None, "", "water feld", "la river", *[t for _, t in texts]]), rng.choice(["en", "de", None]),
         s := rng.choice(["com", "de"]), rng.choice([f"big.{s}", f"h{i % 40}.{s}"]))
        for i in range(300)
    ]
    table = spark.createDataFrame(rows, "id long, text string, declared string, suffix string, host string")
    got = {r.id: r for r in language.identify_languages(table, model, new_workspace(spark, "lang")).collect()}
    evidence = [model.weigh(pa.array([t], pa.string()))[0][0] for _, t, *_ in rows]
    p = np.array([np.exp(e - e.max()) / np.exp(e - e.max()).sum() for e in evidence])
    assert len(got) == len(rows)
    for i, row in enumerate(rows):
        def rates(columns, wider, weight=20.0):
            same = [j for j, r in enumerate(rows) if j != i and all(r[c] == row[c] for c in columns)]
            return (p[same].sum(axis=0) + weight * wider) / (len(same) + weight)

        overall = rates([], np.full(3, 1 / 3), 1.0)
        prior, says = rates([3, 4], rates([3], overall)), rates([2], overall)
        logs = evidence[i] + np.log(prior * says / overall)
        want = np.exp(logs - logs.max()) / np.exp(logs - logs.max()).sum()
        assert abs(got[i].probability - want.max()) < 1e-6
        assert got[i].language == model.languages[int(want.argmax())]


def test_documents_in_no_known_language_are_dropped(spark, tiny):
    known = TableSet(spark, tiny).documents.where("lang is not null and length(text) > 200").limit(80)
    rng = random.Random(4)

    def strange(low: int, high: int) -> str:
        """Made-up words of characters from one range."""
        return " ".join("".join(chr(rng.randint(low, high)) for _ in range(rng.randint(2, 9))) for _ in range(100))

    # Cyrillic, kana and symbols, without a label.
    texts = [strange(*ends) for ends in [(0x430, 0x44F), (0x3041, 0x3096), (0x21, 0x2F)] for _ in range(5)]
    columns = ["doc_id", "text", "lang", "source"]
    foreign = spark.createDataFrame(
        [(-1 - i, t, None, "src") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string"
    )
    kept = corpus_pipeline.keep_identified_languages(spark, known.select(columns).unionByName(foreign), tiny)
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in known.collect()}


def made_up_page(rng: random.Random, marked: bool) -> tuple[str, str]:
    def some(n: int) -> str:
        return " ".join(rng.choices(PROSE.split(), k=n))

    body = [f"{some(rng.randint(8, 40))} &amp; more." for _ in range(rng.randint(2, 6))]
    content = "article" if marked else "section"
    menu = "nav" if marked else "div"
    foot = "footer" if marked else "div"
    page = (
        f"<html><head><title>t</title><script>if (a<b) x();</script></head><body><{menu}><ul>"
        + "".join(f"<li><a href='/{i}'>{some(1)}</a></li>" for i in range(5))
        + f"</ul></{menu}><{content}>" + "".join(f"<p>{p}\n" for p in body)
        + f"</{content}><{foot}>© {some(4)}</{foot}></body></html>"
    )
    return page, "\n".join(p.replace("&amp;", "&") for p in body)


@pytest.mark.parametrize("marked", [True, False])
def test_main_text_is_found_with_and_without_telling_tags(spark, marked):
    rng = random.Random(11)
    training = [(i, "u", made_up_page(rng, True)[0]) for i in range(200)]
    schema = "page_id long, url string, html string"
    model = main_text.fit_labeller(spark.createDataFrame(training, schema))
    fresh = [made_up_page(rng, marked) for _ in range(60)]
    rows = [(i, "u", page) for i, (page, _) in enumerate(fresh)] + [(100, None, None), (101, "u", ""), (102, "u", "<p")]
    got = {r.page_id: r.text for r in main_text.extract_main_text(spark.createDataFrame(rows, schema), model).collect()}
    assert sum(got[i] == text for i, (_, text) in enumerate(fresh)) >= (60 if marked else 54)
    assert [got[i] for i in (100, 101, 102)] == ["", "", ""]


def test_documents_table_helper_has_clashing_columns(spark):
    assert {"kept", "score"} <= set(documents(spark).columns)
