"""Extract the main text of web pages with a recurrent labeller of text blocks.

A page is cut into leaf blocks: runs of text between the tags that start a new
block. A bidirectional LSTM reads each page's blocks in order, each as hashed
vectors of its path of tags (with class names) and of its words, so every
decision sees the whole page. Blocks labelled as content are joined.

No page comes with labels. The labeller learns from the pages whose markup
says where content is (``article``, ``main``) and where it is not (``nav``,
``footer``, ``form`` and the like, or a class name such as "ad"). In half of the
training pages those names are hidden, so it also learns from words, lengths
and neighbours. It is fitted on a bounded sample in one task (``max_pages`` pages,
and ``max_windows`` runs of at most 200 blocks from them); every page is then read
whole in one pass, without a shuffle.

Defined results: null and empty pages, and pages without content, have an
empty text. Where no page's markup tells anything, all blocks count as content.
Very long pages are read whole: pages are labelled in batches of a bounded number
of blocks, and a page beyond it is a batch of its own. Unclosed and misplaced tags end with the tag around them. Repeated
rows are read alike. Other columns are neither read nor returned.
"""

from __future__ import annotations

import html as entities
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintner.llm.text_bytes import slices

TOKEN = re.compile(
    r"<!--.*?(?:-->|$)|<(script|style|noscript|template|textarea|select|svg|title)\b.*?(?:</\1\s*>|$)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>",
    re.DOTALL | re.IGNORECASE,
)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
# Tags that a following tag of the same kind closes.
CLOSED_BY_NEXT = {"p", "li", "dt", "dd", "option", "tr", "td", "th"}
CONTENT_TAGS = {"article", "main"}
OTHER_TAGS = {"nav", "header", "footer", "aside", "form", "button", "dialog", "menu"}
OTHER_NAMES = re.compile(
    r"(?i)(^|[\s_-])(ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|footer|header|menu|nav\w*|newsletter|"
    r"notice|popup|promo\w*|related|share|sidebar|social|sponsor\w*|widget)($|[\s_-])"
)
SPACE = re.compile(r"\s+")

BUCKETS, INPUT, HIDDEN = 4096, 16, 16
WINDOW_BLOCKS = 200
BATCH_BLOCKS = 1 << 14  # padded ones included
CACHED_WORDS = 200_000
MEASURES = 4


@dataclass(frozen=True)
class Block:
    text: str
    path: tuple[str, ...]  # tags from the outside in, with their class names

    @property
    def label(self) -> int | None:
        """1 for content and 0 for anything else, as far as the markup says."""
        names = [p.partition(".") for p in self.path]
        if any(tag in OTHER_TAGS or OTHER_NAMES.search(name) for tag, _, name in names):
            return 0
        return 1 if any(tag in CONTENT_TAGS for tag, _, _ in names) else None


def blocks_of(page: str) -> list[Block]:
    """The text blocks of a page in order, with white space made single."""
    found: list[Block] = []
    path: list[tuple[str, str]] = []
    text: list[str] = []

    def end_block() -> None:
        if text:
            joined = SPACE.sub(" ", entities.unescape("".join(text))).strip()
            if joined:
                found.append(Block(joined, tuple(label for _, label in path)))
            text.clear()

    at = 0
    for m in TOKEN.finditer(page):
        if m.start() > at:
            text.append(page[at : m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag or tag in INLINE:
            continue
        end_block()
        if m[2]:
            depth = next((i for i in range(len(path) - 1, -1, -1) if path[i][0] == tag), None)
            if depth is not None:
                del path[depth:]
        elif tag not in EMPTY:
            if tag in CLOSED_BY_NEXT and path and path[-1][0] == tag:
                path.pop()
            names = " ".join(a or b or c for a, b, c in NAMED.findall(m[4])) if m[4] else ""
            path.append((tag, f"{tag}.{names}"))
    rest = page[at:]
    # A tag cut off by the end of the page is not text.
    cut = re.search(r"<[/!?a-zA-Z][^>]*$", rest)
    text.append(rest[: cut.start()] if cut else rest)
    end_block()
    return found


def bucket(feature: str) -> int:
    return zlib.crc32(feature.encode("utf-8", "surrogatepass")) % BUCKETS


def block_features(block: Block, hide_names: bool, cache: dict) -> tuple[list[int], list[float]]:
    """Hashed features of the tag path and of all distinct words, and a few measures of the text."""
    key = (block.path, hide_names)
    if key not in cache:
        tags = [p.partition(".")[0] for p in block.path]
        plain = [t for t in tags if t not in CONTENT_TAGS | OTHER_TAGS] if hide_names else tags
        shown = [f"tag {t}" for t in plain[-4:]] + [f"path {'/'.join(plain[-3:])}"]
        if not hide_names:
            shown += [f"name {n}" for p in block.path for n in p.partition(".")[2].lower().split()]
        cache[key] = [bucket(f) for f in shown]
    words = block.text.split(" ")
    if len(cache) > CACHED_WORDS:
        cache.clear()
        return block_features(block, hide_names, cache)
    own = []
    for word in dict.fromkeys(words):  # A repeated word would drown the others.
        found = cache.get(word)
        if found is None:
            found = cache[word] = bucket("word " + word.lower())
        own.append(found)
    ends = float(block.text[-1] in ".!?…\"”")
    measures = [np.log1p(len(words)) / 5, ends, min(block.text.count(",") / len(words), 0.2), float("©" in block.text)]
    return cache[key] + own, measures


@dataclass
class Labeller:
    """Weights of the block vectors, the two LSTMs and the output."""

    vectors: np.ndarray
    inputs: list[np.ndarray]  # per direction
    recurrent: list[np.ndarray]
    gates: list[np.ndarray]  # bias per direction
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def fresh(cls, seed: int) -> Labeller:
        r = np.random.default_rng(seed)

        def draw(*shape: int) -> np.ndarray:
            return (r.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)

        width = INPUT + MEASURES
        gates = np.zeros(4 * HIDDEN, np.float32)
        gates[HIDDEN : 2 * HIDDEN] = 1  # Remember at first.
        return cls(
            draw(BUCKETS, INPUT) * 20, [draw(width, 4 * HIDDEN) for _ in range(2)],
            [draw(HIDDEN, 4 * HIDDEN) for _ in range(2)], [gates.copy(), gates.copy()],
            draw(2 * HIDDEN, 1), np.zeros(1, np.float32),
        )

    def weights(self) -> list[np.ndarray]:
        return [self.vectors, *self.inputs, *self.recurrent, *self.gates, self.output, self.bias]

    def forward(self, pages: PaddedPages, training: bool = False) -> tuple[np.ndarray, list]:
        """The chance of content for every block (page, position), and what ``training`` needs again."""
        x, mask = pages.inputs(self.vectors), pages.mask
        n, length = mask.shape
        hidden, kept = np.zeros((n, length, 2 * HIDDEN), np.float32), []
        for d in range(2):
            before = x @ self.inputs[d] + self.gates[d]
            h = c = np.zeros((n, HIDDEN), np.float32)
            steps = []
            for t in range(length) if d == 0 else range(length - 1, -1, -1):
                z = before[:, t] + h @ self.recurrent[d]
                i, f, o = (sigmoid(z[:, k * HIDDEN : (k + 1) * HIDDEN]) for k in range(3))
                g = np.tanh(z[:, 3 * HIDDEN :])
                m = mask[:, t, None]
                new_c = m * (f * c + i * g)  # Padding leaves the state empty.
                if training:
                    steps.append((t, h, c, i, f, o, g, new_c))
                c = new_c
                h = m * o * np.tanh(c)
                hidden[:, t, d * HIDDEN : (d + 1) * HIDDEN] = h
            kept.append(steps)
        return sigmoid((hidden @ self.output + self.bias)[:, :, 0]), [x, hidden, kept]

    def gradients(self, pages: PaddedPages, wanted: np.ndarray, known: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean log loss over the known blocks, in the order of ``weights``."""
        chance, (x, hidden, kept) = self.forward(pages, training=True)
        error = ((chance - wanted) * known / max(known.sum(), 1))[:, :, None].astype(np.float32)
        to_hidden = error @ self.output.T
        to_x = np.zeros_like(x)
        inputs, recurrent, gates = [], [], []
        for d in range(2):
            to_w, to_u = np.zeros_like(self.inputs[d]), np.zeros_like(self.recurrent[d])
            to_b = np.zeros_like(self.gates[d])
            dh = dc = np.zeros((len(x), HIDDEN), np.float32)
            for t, h, c, i, f, o, g, new_c in reversed(kept[d]):
                m = pages.mask[:, t, None]
                dh = (dh + to_hidden[:, t, d * HIDDEN : (d + 1) * HIDDEN]) * m
                squashed = np.tanh(new_c)
                dc = (dc + dh * o * (1 - squashed**2)) * m
                dz = np.concatenate(
                    (dc * g * i * (1 - i), dc * c * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - g**2)), axis=1
                )
                to_w += x[:, t].T @ dz
                to_u += h.T @ dz
                to_b += dz.sum(axis=0)
                to_x[:, t] += dz @ self.inputs[d].T
                dh, dc = dz @ self.recurrent[d].T, dc * f
            inputs.append(to_w)
            recurrent.append(to_u)
            gates.append(to_b)
        flat = hidden.reshape(-1, 2 * HIDDEN)
        to_output = flat.T @ error.reshape(-1, 1)
        return [pages.to_vectors(to_x), *inputs, *recurrent, *gates, to_output, error.sum(axis=(0, 1))]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class PaddedPages:
    """The features of several pages' blocks, padded to the longest page."""

    def __init__(self, pages: list[list[Block]], hide_names: bool = False, cache: dict | None = None):
        cache = {} if cache is None else cache
        length = max((len(p) for p in pages), default=0)
        self.mask = np.zeros((len(pages), length), np.float32)
        self.measures = np.zeros((len(pages), length, MEASURES), np.float32)
        ids, self.place, counts = [], [], []
        for i, blocks in enumerate(pages):
            self.mask[i, : len(blocks)] = 1
            for t, block in enumerate(blocks):
                own, self.measures[i, t] = block_features(block, hide_names, cache)
                ids += own
                counts.append(len(own))
                self.place.append(i * length + t)
        self.ids, self.counts = np.array(ids, np.int64), np.array(counts, np.int64)

    def inputs(self, vectors: np.ndarray) -> np.ndarray:
        """Per block, the mean of its features' vectors, then its measures."""
        x = np.zeros((self.mask.size, INPUT), np.float32)
        if len(self.counts):
            first = np.cumsum(self.counts) - self.counts
            x[self.place] = np.add.reduceat(vectors[self.ids], first) / self.counts[:, None]
        return np.concatenate((x.reshape(*self.mask.shape, INPUT), self.measures), axis=2)

    def to_vectors(self, to_x: np.ndarray) -> np.ndarray:
        each = to_x[:, :, :INPUT].reshape(-1, INPUT)[self.place] / self.counts[:, None]
        spread, out = np.repeat(each, self.counts, axis=0), np.zeros((BUCKETS, INPUT), np.float32)
        for k in range(INPUT):
            out[:, k] = np.bincount(self.ids, spread[:, k], BUCKETS)
        return out


def telling_windows(pages: list[str], most: int, random: np.random.Generator) -> list[list[Block]]:
    """At most ``most`` runs of blocks, of which some are labelled by their markup."""
    kept, seen = [], 0
    for page in pages:
        blocks = blocks_of(page)
        for a in range(0, len(blocks), WINDOW_BLOCKS):
            window = blocks[a : a + WINDOW_BLOCKS]
            if all(b.label is None for b in window):
                continue
            # Each window has the same chance to stay, and no more than ``most`` are ever held.
            seen += 1
            place = len(kept) if len(kept) < most else int(random.integers(seen))
            kept[place : place + 1] = [window] if place < most else []
    return kept


def train(
    pages: list[str], epochs: int = 6, batch: int = 16, rate: float = 0.02, seed: int = 5, max_windows: int = 2000
) -> Labeller:
    """Fit by Adam on the pages' own markup; every second pass hides the names that give it away."""
    model, random = Labeller.fresh(seed), np.random.default_rng(seed)
    parsed = telling_windows(pages, max_windows, random)
    if not parsed:
        model.output[:], model.bias[:] = 0, 1
    weights = model.weights()
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    step = 0
    for epoch in range(epochs):
        order = random.permutation(len(parsed))
        for a in range(0, len(order), batch):
            chosen = [parsed[i] for i in order[a : a + batch]]
            padded = PaddedPages(chosen, hide_names=epoch % 2 == 0)
            wanted, known = np.zeros(padded.mask.shape), np.zeros(padded.mask.shape)
            for i, blocks in enumerate(chosen):
                for t, block in enumerate(blocks):
                    if block.label is not None:
                        wanted[i, t], known[i, t] = block.label, 1
            step += 1
            for k, (w, g) in enumerate(zip(weights, model.gradients(padded, wanted, known))):
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                w -= rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)
    return model


def main_texts(pages: list[str], model: Labeller) -> list[str]:
    """The content blocks of each page, one per line."""
    parsed, texts, cache = [blocks_of(p) for p in pages], [""] * len(pages), {}
    # Pages of like length share a batch, so little of it is padding.
    order = sorted((i for i in range(len(pages)) if parsed[i]), key=lambda i: len(parsed[i]))
    while order:
        own = [order.pop()]
        while order and (len(own) + 1) * len(parsed[own[0]]) <= BATCH_BLOCKS:
            own.append(order.pop())
        chance, _ = model.forward(PaddedPages([parsed[i] for i in own], cache=cache))
        for i, row in zip(own, chance):
            texts[i] = "\n".join(b.text for b, p in zip(parsed[i], row) if p >= 0.5)
    return texts


def fit_labeller(
    pages: DataFrame, id_col: str = "page_id", html_col: str = "html", max_pages: int = 600, max_windows: int = 2000
) -> Labeller:
    """Fit on at most ``max_pages`` pages, drawn by a hash of their id, in one task.

    Ids are drawn first, so that only the pages drawn are ever sent anywhere.
    """

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = sorted(h for rows in batches for h in rows["html"])
        yield pd.DataFrame({"part": [w.astype(np.float32).tobytes() for w in train(found, max_windows=max_windows).weights()]})

    lots = pages.where(F.col(html_col) != "").select(F.xxhash64(F.col(id_col)).alias("lot"))
    drawn = F.broadcast(lots.orderBy("lot").limit(max_pages).distinct())  # at most max_pages numbers
    rows = pages.select(F.xxhash64(F.col(id_col)).alias("lot"), F.col(html_col).alias("html")).where("html != ''")
    rows = rows.join(drawn, "lot").orderBy("lot", F.xxhash64("html")).limit(max_pages)
    model = Labeller.fresh(0)
    parts = [r["part"] for r in rows.select("html").coalesce(1).mapInPandas(fit, "part binary").collect()]
    if not parts:
        return train([])
    for weight, part in zip(model.weights(), parts):
        weight[...] = np.frombuffer(part, np.float32).reshape(weight.shape)
    return model


def extract_main_text(
    pages: DataFrame, model: Labeller, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """The id, address and ``text`` of every page."""
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "html"):
                texts = main_texts([h or "" for h in part.column("html").to_pylist()], shared.value)
                yield part.select(["id", "url"]).append_column("text", pa.array(texts, pa.string()))

    id_type = pages.schema[id_col].dataType.simpleString()
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    found = rows.mapInArrow(extract, f"id {id_type}, url string, text string")
    return found.select(F.col("id").alias(id_col), F.col("url").alias(url_col), "text")
