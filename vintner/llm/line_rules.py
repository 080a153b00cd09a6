"""Rule-based text cleaning that judges lines first and whole documents second.

Each line is held against three rules: its punctuation (no sentence mark, or
mostly symbols and exclamation marks), navigation (a row of separated labels)
and boilerplate (licence, cookie and copyright notices). Failing lines are
removed. A document is then rejected when too large a share of its text went
with them, or when it is very short or mostly repeats itself.

Everything is built from column functions, so the whole job is one pass over
the text inside the JVM, without a shuffle: a document is judged by itself, and
common lines or large groups of copies cost no more than others.

Defined results: a null or blank text has no words, zero counts, an empty
cleaned text and is not kept. Repeated rows are judged one by one. Columns
other than the id and the text are neither read nor returned.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = r"[ \t-\r]"
SYMBOLS = "[#*$%&|<>]"
WORDS_PER_WINDOW = 3

# A sentence mark that ends a word, quotes and brackets aside.
SENTENCE_END = r"""[.!?…。！？؟۔।։።]["'”’»)\]]*(\s|$)"""
SEPARATORS = "[|»›•·]"
SYMBOLS_AND_SHOUTS = "[#*$%&|<>!]"
# Lines without two of these marks need no counting.
MARKS_TWICE = "[#*$%&|<>!»›•·].*[#*$%&|<>!»›•·]"
# Notices in English, French, German and Spanish.
BOILERPLATE = (
    r"(?iu)all rights reserved|licen[sc]ed under|released under the|terms of (use|service)|privacy policy|"
    r"cookie (policy|settings)|(uses|accept|accept all) cookies|enable javascript|sign up for our newsletter|"
    r"subscribe to our|©|\(c\) (19|20)\d\d|"
    r"tous droits réservés|politique de confidentialité|conditions (générales )?d['’]utilisation|mentions légales|"
    r"(utilise des|accepter les) cookies|abonnez-vous à notre|"
    r"alle rechte vorbehalten|datenschutzerklärung|nutzungsbedingungen|(verwendet|akzeptieren) cookies|"
    r"cookies akzeptieren|abonnieren sie unseren|"
    r"todos los derechos reservados|política de (privacidad|cookies)|condiciones de uso|aviso legal|"
    r"(utiliza|aceptar) cookies|suscríbete a nuestr"
)
# A notice is a line of its own; a longer paragraph that mentions one is text.
LONGEST_NOTICE = 300


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def count_matches(text: Column, pattern: str) -> Column:
    return F.size(F.split(text, pattern)) - 1


def has_word(line: Column) -> Column:
    return line.rlike(r"[^ \t-\r]")


def count_repeated_words(words: Column) -> Column:
    """How many words lie in a three-word window that occurs twice or more.

    Each window becomes one long: its hash, rounded down to a multiple of the
    number of words, plus its position. Sorted, equal windows are neighbours,
    so the work is n log n in the length of the text, however repetitive. A
    text of n words keeps 63 - log2(n) bits of each hash.
    """

    def keyed_windows(w: Column, n: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), n - WORDS_PER_WINDOW),
            lambda i: let(
                F.shiftright(F.xxhash64(*[F.get(w, i + k) for k in range(WORDS_PER_WINDOW)]), 1),
                lambda h: h - F.pmod(h, n) + i,
            ),
        )

    def repeated_positions(keys: Column, n: Column) -> Column:
        def same_window(key: Column, other: Column) -> Column:
            return F.coalesce(key - F.pmod(key, n) == other - F.pmod(other, n), F.lit(False))

        again = F.filter(
            keys, lambda k, i: same_window(k, F.get(keys, i - 1)) | same_window(k, F.get(keys, i + 1))
        )
        return F.sort_array(F.transform(again, lambda k: F.pmod(k, n)))

    def covered(at: Column) -> Column:
        width = F.lit(WORDS_PER_WINDOW).cast("long")
        steps = F.transform(at, lambda p, i: F.least(width, F.coalesce(F.get(at, i + 1) - p, width)))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, x: total + x)

    return F.when(
        F.size(words) >= WORDS_PER_WINDOW,
        let(
            F.size(words),
            lambda n: let(F.sort_array(keyed_windows(words, n)), lambda keys: let(repeated_positions(keys, n), covered)),
        ),
    ).otherwise(F.lit(0).cast("long"))


def failed_rule(line: Column) -> Column:
    """The first rule a line breaks, or null. Lines without a word break none."""
    size = F.char_length(line)
    separators = count_matches(line, SEPARATORS)
    marks = count_matches(line, SYMBOLS_AND_SHOUTS)
    return (
        F.when(~has_word(line), F.lit(None).cast("string"))
        .when(~line.rlike(SENTENCE_END), F.lit("punctuation"))
        .when((size <= LONGEST_NOTICE) & line.rlike(BOILERPLATE), F.lit("boilerplate"))
        .when(~line.rlike(MARKS_TWICE), F.lit(None).cast("string"))
        .when((separators >= 2) & (separators * 40 >= size), F.lit("navigation"))
        .when((marks >= 3) & (marks * 20 > size), F.lit("punctuation"))
    )


def clean_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_words: int = 50,
    max_repeated_percent: int = 50,
    max_lost_percent: int = 50,
) -> DataFrame:
    """Measure, clean and judge each document.

    Returns the id with ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed``, ``kept_chars``,
    ``clean_text`` (the lines that pass, in order) and ``kept``.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    measured = docs.select(
        F.col(id_col),
        let(
            F.split(text, WHITE_SPACE),
            lambda parts: let(
                F.array_remove(parts, ""),
                lambda w: F.struct(
                    F.size(w).cast("long").alias("n"),
                    (F.char_length(text) - F.size(parts) + 1).cast("long").alias("chars"),
                    count_repeated_words(w).alias("repeated"),
                ),
            ),
        ).alias("words"),
        count_matches(text, SYMBOLS).cast("long").alias("n_symbols"),
        let(
            F.split(text, "\n"),
            lambda lines: F.struct(
                let(F.filter(lines, has_word), lambda x: F.size(x) - F.size(F.array_distinct(x)))
                .cast("long")
                .alias("repeated"),
                F.array_join(F.filter(lines, lambda line: failed_rule(line).isNull()), "\n").alias("clean"),
            ),
        ).alias("lines"),
    )
    n, repeated = F.col("words.n"), F.col("words.repeated")
    clean = F.col("lines.clean")
    judged = measured.select(
        id_col,
        n.alias("n_words"),
        F.col("words.chars").alias("word_chars"),
        "n_symbols",
        F.col("lines.repeated").alias("n_dup_lines"),
        repeated.alias("n_repeat_words"),
        ((n < min_words) | (100 * repeated > max_repeated_percent * n)).alias("base_failed"),
        (F.char_length(clean) - count_matches(clean, WHITE_SPACE)).cast("long").alias("kept_chars"),
        clean.alias("clean_text"),
    )
    return judged.withColumn(
        "kept", ~F.col("base_failed") & (100 * F.col("kept_chars") >= (100 - max_lost_percent) * F.col("word_chars"))
    )
