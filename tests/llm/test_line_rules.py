"""Line rules against a plain per-text count, and their verdicts on made-up lines."""

from __future__ import annotations

import re
from collections import Counter

from tests.llm.rows import ODD_TEXTS, documents
from vintner.llm.line_rules import clean_lines


def expected(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = list(zip(words, words[1:], words[2:]))
    times = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered), failed


def test_measures_agree_with_a_plain_count(spark):
    texts = ODD_TEXTS + ["#a |b\v\f<c>", "p q r s p q r t p q r", "a\nb\na\n\n\na", "q " * 3 + "\n" + "q " * 3]
    got = clean_lines(documents(spark, texts)).collect()
    assert len(got) == len(texts)
    for r in got:
        assert (
            r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed
        ) == expected(texts[r.doc_id]), texts[r.doc_id]


def article(n: int) -> str:
    return "\n".join(" ".join(f"word{i}of{k}" for k in range(9)) + "." for i in range(n))


def test_failing_lines_go_and_documents_that_lose_too_much_are_rejected(spark):
    menu = "Home | News | Sport | Weather | About."
    texts = [
        article(12),
        menu + "\n" + article(12) + "\nAll rights reserved.",
        "\n".join(f"Item{i} | price{i} | stock{i} | colour{i} | size{i}." for i in range(20)),
        " ".join(f"WORD{i}!!" for i in range(80)) + ".",
        " ".join(f"word{i}" for i in range(80)),
    ]
    got = {r.doc_id: r for r in clean_lines(documents(spark, texts)).collect()}
    assert [got[i].kept for i in range(5)] == [True, True, False, False, False]
    assert got[1].clean_text == article(12)
    assert not any(got[i].base_failed for i in range(5))


def test_notices_and_sentence_marks_of_several_languages_are_known(spark):
    notices = ["TOUS DROITS RÉSERVÉS.", "Unsere Datenschutzerklärung.", "Política de cookies.", "All rights reserved."]
    arabic = "\n".join(line.removesuffix(".") + "؟" for line in article(12).split("\n"))
    texts = [article(12) + "\n" + notice for notice in notices] + [arabic]
    got = {r.doc_id: r for r in clean_lines(documents(spark, texts)).collect()}
    assert [got[i].clean_text for i in range(5)] == [article(12)] * 4 + [arabic]


def test_an_empty_table_gives_no_rows(spark):
    assert clean_lines(documents(spark, [])).count() == 0

