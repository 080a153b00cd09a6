"""The recurrent block labeller against plain loops; every page is made up."""

from __future__ import annotations

import random

import numpy as np
import pytest

from vintner.llm.main_text import HIDDEN, Labeller, PaddedPages, blocks_of, fit_labeller, extract_main_text, main_texts, sigmoid, train

FILLER = "the river town market opened early and people came from every village nearby to buy fresh bread".split()


def prose(rng: random.Random, n: int = 30) -> str:
    return " ".join(rng.choices(FILLER, k=n)).capitalize() + "."


def page(rng: random.Random, telling: bool = True) -> str:
    advert = prose(rng).split()
    advert[15] = "discount"  # Only a word in the middle tells the advert from the article.
    paragraphs = [f"<p>{prose(rng)}</p>" for _ in range(rng.randint(2, 5))]
    inner, outer = ("article", 'div class="ad"') if telling else ("div", "div")
    return f"<{outer}><p>{' '.join(advert)}</p></div><{inner}>{''.join(paragraphs)}</{inner}>"


def test_every_word_of_a_block_counts():
    rng = random.Random(1)
    model = train([page(rng) for _ in range(200)])
    plain = [page(rng, telling=False) for _ in range(50)]
    texts = main_texts(plain, model)
    assert sum("discount" in t for t in texts) <= 2
    assert sum(t == "\n".join(b.text for b in blocks_of(p)[1:]) for p, t in zip(plain, texts)) >= 47


def test_states_and_gradients_equal_plain_ones():
    rng = random.Random(2)
    pages = PaddedPages([blocks_of(page(rng)) for _ in range(3)])
    model = Labeller.fresh(3)
    for name in ("vectors", "output", "bias"):
        setattr(model, name, getattr(model, name).astype(np.float64))
    for name in ("inputs", "recurrent", "gates"):
        setattr(model, name, [w.astype(np.float64) for w in getattr(model, name)])
    chance, _ = model.forward(pages)
    x = pages.inputs(model.vectors)
    for i, row in enumerate(pages.mask):
        n, sides = int(row.sum()), []
        for d in range(2):
            h, c, states = np.zeros(HIDDEN), np.zeros(HIDDEN), {}
            for t in range(n) if d == 0 else reversed(range(n)):
                a, b, o, g = np.split(x[i, t] @ model.inputs[d] + h @ model.recurrent[d] + model.gates[d], 4)
                c = sigmoid(b) * c + sigmoid(a) * np.tanh(g)
                h = states[t] = sigmoid(o) * np.tanh(c)
            sides.append(states)
        want = [sigmoid(np.concatenate([s[t] for s in sides]) @ model.output + model.bias)[0] for t in range(n)]
        assert np.allclose(chance[i, :n], want, atol=1e-5)

    wanted, known = (np.arange(chance.size).reshape(chance.shape) % 2).astype(float), pages.mask.astype(float)

    def loss() -> float:
        p = model.forward(pages)[0]
        return float(-(known * np.log(np.where(wanted > 0, p, 1 - p))).sum() / known.sum())

    for weight, gradient in zip(model.weights(), model.gradients(pages, wanted, known)):
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        old, step = weight[at], 1e-2
        weight[at] = old + step
        up = loss()
        weight[at] = old - step
        slope = (up - loss()) / (2 * step)
        weight[at] = old
        assert slope == pytest.approx(float(gradient[at]), rel=0.05, abs=1e-4)


def test_very_long_pages_and_empty_tables(spark):
    rng = random.Random(4)
    long = "<article>" + "".join(f"<p>{prose(rng, 6)}</p>" for _ in range(30_000)) + "</article>"
    rows = [(k, f"u{k}", page(rng)) for k in range(60)] + [(60, "u", long), (61, "u", None), (62, None, "")]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in extract_main_text(table, fit_labeller(table)).collect()}
    assert len(got) == 63 and got[60].count("\n") == 29_999 and got[61] == got[62] == ""
    # A table of long pages alone has something to learn from too.
    only = table.where("page_id = 60")
    assert extract_main_text(only, fit_labeller(only)).first()["text"].count("\n") == 29_999
    none = table.limit(0)
    assert extract_main_text(none, fit_labeller(none)).count() == 0
