"""Main text of web pages: a recurrent network labels every block in the light of the whole page.

A page is cut into its blocks (leaf sequences of text between block-level tags).
Each block is described by hashed tokens of its tag path (tag names, classes, ids)
and hashed words.  A bidirectional LSTM in numpy reads the blocks of a page in
order and says which belong to the article.

The network is trained on a bounded sample of the corpus's own pages.  Their
blocks are labelled by the meaning of the elements around them, and made-up
variations of each page, with other containers and more kinds of boilerplate,
teach it layouts that the sample lacks.
"""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE_PAGES = 150
PATH_SIZE, WORD_SIZE, HIDDEN = 512, 16, 16
FEATURES = PATH_SIZE + WORD_SIZE + 3

#: Elements that stand within a line of text and don't end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup"
    " time tt u var wbr".split()
)
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end where the next one of their kind starts, unless one of the containers lies between them.
CLOSED_BY_NEXT = frozenset("p li td th tr dt dd option".split())
CONTAINERS = frozenset("ul ol dl div table select".split())
#: Elements around a block that describe it; those further out hardly weigh.
PATH_STEPS = 32
#: Elements whose content is no text for readers.
SILENT = frozenset("script style noscript template svg iframe object canvas".split())
#: Elements and class names that mean boilerplate, and those that mean the article.
BOILERPLATE = (
    "nav menu header footer aside sidebar form ad ads advert banner promo sponsored cookie notice alert popup modal newsletter subscribe comment comments"
    " reply related share social breadcrumb breadcrumbs pagination login search widget copyright head title"
).split()
ARTICLE = "article main content post entry story body text".split()

#: A comment, a tag whose values in quotation marks may hold a ">", a tag with an odd quotation mark, or a declaration.
_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)(?:((?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+)>|([^>]*+)>)|<[!?][^>]*+>", re.S)
_NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_WORD = re.compile(r"[a-z]+")


def blocks(page: str | None) -> list[tuple[str, str, float]]:
    """The blocks of a page in order: text, tag path, and the share of its characters inside links.

    References are decoded and white space becomes single spaces.  Scripts, styles
    and comments are left out, and so are blocks without text.
    """
    page = page or ""
    found: list[tuple[str, str, float]] = []
    stack: list[tuple[str, str]] = []
    text: list[str] = []
    linked, in_link, at = 0, 0, 0

    def flush() -> None:
        nonlocal linked
        line = " ".join(html.unescape("".join(text)).split())
        if line:
            found.append((line, " ".join(s[1] for s in stack[-PATH_STEPS:] if s[0] not in INLINE), min(1.0, linked / len(line))))
        text.clear()
        linked = 0

    opened: Counter[str] = Counter()  # names in the stack, so that an end tag without a start is not looked for

    def close(start: int) -> None:
        opened.subtract(name for name, _ in stack[start:])
        del stack[start:]

    tags_end = page.rfind(">") + 1  # no tag ends behind it
    while True:
        token = _TOKEN.search(page, at, tags_end)
        run = page[at : token.start()] if token else page[at:].partition("<!--")[0]
        if run:
            text.append(run)
            linked += len(run) * bool(in_link)
        if token is None:
            break
        at = token.end()
        if token[0].startswith("<!--") and not token[0].endswith("-->"):
            break
        name = (token[2] or "").lower()
        if not name:
            continue
        if name in SILENT and not token[1]:
            end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
            if end is None:
                break
            at = end.end()
            continue
        if name == "br":
            text.append(" ")
        if name == "a":
            in_link = 0 if token[1] else 1
        if name not in INLINE:
            flush()
        inside = token[3] if token[3] is not None else token[4]
        if token[1]:
            if opened[name]:
                close(next(i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name))
        elif name not in VOID and not inside.endswith("/"):
            if name in CLOSED_BY_NEXT and opened[name]:  # their end tags may be missing
                last = next(i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name or stack[i][0] in CONTAINERS)
                if stack[last][0] == name:
                    close(last)
            named = " ".join(".".join(filter(None, m)) for m in _NAMES.findall(inside))
            stack.append((name, f"{name}.{named.lower().replace(' ', '.')}" if named else name))
            opened[name] += 1
    flush()
    return found


@lru_cache(maxsize=20_000)
def _path_features(path: str) -> np.ndarray:
    """Hashed names of the elements around a block, nearer ones with more weight."""
    out = np.zeros(PATH_SIZE, np.float32)
    steps = path.split()
    for depth, step in enumerate(steps):
        for name in _WORD.findall(step):
            out[zlib.crc32(name.encode()) % PATH_SIZE] += 1 / (1 + 0.2 * (len(steps) - 1 - depth))
    return out


def _features(page: list[tuple[str, str, float]]) -> np.ndarray:
    out = np.zeros((len(page), FEATURES), np.float32)
    for i, (text, path, linked) in enumerate(page):
        out[i, :PATH_SIZE] = _path_features(path)
        words = text.encode().lower().split()
        hashed = np.fromiter(map(zlib.crc32, words), np.uint32, len(words)) % WORD_SIZE
        out[i, PATH_SIZE:-3] = np.bincount(hashed, minlength=WORD_SIZE) / len(words)
        out[i, -3:] = np.log1p(len(words)) / 5, linked, 1
    return out


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pages of equal length, (steps, pages, features), and what is no padding."""
    steps = max(map(len, pages))
    x, real = np.zeros((steps, len(pages), FEATURES), np.float32), np.zeros((steps, len(pages)), bool)
    for i, page in enumerate(pages):
        x[: len(page), i], real[: len(page), i] = page, True
    return x, real


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class BlockLabeller:
    """A bidirectional LSTM with one output per block; positive means article."""

    def __init__(self, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.weights = {}
        for way in ("forward", "backward"):
            self.weights[way + "_in"] = rng.normal(0, 0.15, (FEATURES, 4 * HIDDEN)).astype(np.float32)
            self.weights[way + "_own"] = rng.normal(0, 0.2, (HIDDEN, 4 * HIDDEN)).astype(np.float32)
        self.weights["out"] = rng.normal(0, 0.2, (2 * HIDDEN + 1,)).astype(np.float32)
        self.weights["direct"] = np.zeros(FEATURES, np.float32)

    def _read(self, way: str, x: np.ndarray, real: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Hidden states of every step; padding leaves the state as it is."""
        pre = x @ self.weights[way + "_in"]
        own = self.weights[way + "_own"]
        hidden = cell = np.zeros((x.shape[1], HIDDEN), np.float32)
        out = np.zeros((*x.shape[:2], HIDDEN), np.float32)
        for t in range(len(x)) if way == "forward" else range(len(x) - 1, -1, -1):
            gates = pre[t] + hidden @ own
            take, stay, give = (_sigmoid(gates[:, i * HIDDEN : (i + 1) * HIDDEN] + (i == 1)) for i in range(3))
            new = np.tanh(gates[:, 3 * HIDDEN :])
            mask = real[t][:, None]
            after = np.where(mask, stay * cell + take * new, cell)
            seen = np.tanh(after)
            if keep is not None:
                keep.append((t, hidden, cell, take, stay, give, new, seen, mask))
            cell, hidden = after, np.where(mask, give * seen, hidden)
            out[t] = hidden
        return out

    def logits(self, x: np.ndarray, real: np.ndarray, keep: dict | None = None) -> np.ndarray:
        states = [self._read(way, x, real, None if keep is None else keep.setdefault(way, [])) for way in ("forward", "backward")]
        both = np.concatenate([*states, np.ones((*x.shape[:2], 1), np.float32)], axis=2)
        if keep is not None:
            keep["both"] = both
        return both @ self.weights["out"] + x @ self.weights["direct"]

    def gradients(self, x: np.ndarray, real: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Slopes of the mean log loss, by backpropagation through time."""
        keep: dict = {}
        slope = np.where(real, _sigmoid(self.logits(x, real, keep)) - y, 0).astype(np.float32) / real.sum()
        out = {"out": np.einsum("tb,tbh->h", slope, keep["both"]), "direct": np.einsum("tb,tbf->f", slope, x)}
        for k, way in enumerate(("forward", "backward")):
            own = self.weights[way + "_own"]
            at_state = slope[:, :, None] * self.weights["out"][k * HIDDEN : (k + 1) * HIDDEN]
            d_gates = np.zeros((*x.shape[:2], 4 * HIDDEN), np.float32)
            d_own = np.zeros_like(own)
            d_hidden = d_cell = np.zeros((x.shape[1], HIDDEN), np.float32)
            for t, hidden, cell, take, stay, give, new, seen, mask in reversed(keep[way]):
                d_hidden = d_hidden + at_state[t]
                d_after = d_cell + np.where(mask, d_hidden * give * (1 - seen**2), 0)
                gates = np.concatenate(
                    [d_after * new * take * (1 - take), d_after * cell * stay * (1 - stay), d_hidden * seen * give * (1 - give), d_after * take * (1 - new**2)], axis=1
                )
                gates = np.where(mask, gates, 0)
                d_gates[t] = gates
                d_own += hidden.T @ gates
                d_hidden = np.where(mask, 0, d_hidden) + gates @ own.T
                d_cell = np.where(mask, d_after * stay, d_after)
            out[way + "_in"], out[way + "_own"] = np.einsum("tbf,tbg->fg", x, d_gates, optimize=True), d_own
        return out

    def fit(self, pages: list[np.ndarray], labels: list[np.ndarray], epochs: int = 12, batch: int = 16, rate: float = 0.01, seed: int = 2) -> None:
        """Adam over batches of pages of similar length."""
        rng = np.random.default_rng(seed)
        order = sorted(range(len(pages)), key=lambda i: len(pages[i]))
        batches = [order[i : i + batch] for i in range(0, len(order), batch)]
        mean, square = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        step = 0
        for _ in range(epochs):
            for b in rng.permutation(len(batches)):
                x, real = _padded([pages[i] for i in batches[b]])
                y = np.zeros(real.shape, np.float32)
                for j, i in enumerate(batches[b]):
                    y[: len(labels[i]), j] = labels[i]
                step += 1
                for name, slope in self.gradients(x, real, y).items():
                    mean[name] = 0.9 * mean[name] + 0.1 * slope
                    square[name] = 0.99 * square[name] + 0.01 * slope**2
                    self.weights[name] -= rate * (mean[name] / (1 - 0.9**step)) / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-7)

    def label(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """For each page, which of its blocks belong to the article."""
        out: list[np.ndarray] = [np.zeros(0, bool)] * len(pages)
        order = [i for i in sorted(range(len(pages)), key=lambda i: len(pages[i])) if len(pages[i])]
        for start in range(0, len(order), 64):
            own = order[start : start + 64]
            found = self.logits(*_padded([pages[i] for i in own])) > 0
            for j, i in enumerate(own):
                out[i] = found[: len(pages[i]), j]
        return out


def by_meaning(path: str) -> bool:
    """Whether the innermost element with a telling name means the article."""
    for step in reversed(path.split()):
        names = set(_WORD.findall(step))
        if names & set(BOILERPLATE):
            return False
        if names & set(ARTICLE):
            return True
    return False


def _varied(page: list[tuple[str, str, float]], rng: np.random.Generator) -> tuple[list[tuple[str, str, float]], list[bool]]:
    """A made-up page and its labels: the article in another container, also one whose name says nothing, more
    headings in it, and boilerplate of other kinds around and inside it."""
    around = ("article", "main", "div.content", "div.post", "div.entry", "section.story", "main article", "div.main div.text", "body", "table tr td", "div", "section div")
    inside = around[rng.integers(len(around))]
    if rng.random() < 0.5:
        inside = " ".join(f"div.{''.join(chr(97 + c) for c in rng.integers(0, 26, rng.integers(1, 7)))}" for _ in range(rng.integers(1, 4)))
    labels = [by_meaning(p) for _, p, _ in page]
    own = [(t, p.replace("article", inside) if label else p, linked) for (t, p, linked), label in zip(page, labels)]
    texts = [t for t, _, _ in page]
    for at in sorted(np.flatnonzero(labels)[1:], reverse=True):
        if rng.random() < 0.15:
            heading = " ".join(texts[rng.integers(len(texts))].split()[: rng.integers(1, 7)])
            # Short lines may stand there many times over, as in a refrain.
            tag, times = (f"h{rng.integers(2, 5)}", 1) if rng.random() < 0.7 else ("p", int(rng.integers(2, 40)))
            own[at:at] = [(heading, f"html body {inside} {tag}", 0.0)] * times
            labels[at:at] = [True] * times
    for _ in range(rng.integers(2, 7)):
        kind = BOILERPLATE[rng.integers(len(BOILERPLATE) - 2)]
        tag = kind if kind in ("nav", "header", "footer", "aside", "form") else f"{('div', 'section', 'p', 'ul')[rng.integers(4)]}.{kind}"
        lead = f"html body {inside}" if rng.random() < 0.4 else "html body"
        leaf = ("", " p", " ul li", " h", " div")[rng.integers(5)]
        at = rng.integers(len(own) + 1)
        more = [(texts[rng.integers(len(texts))], f"{lead} {tag}{leaf}", float(rng.random() < 0.4)) for _ in range(rng.integers(1, 5))]
        own[at:at], labels[at:at] = more, [False] * len(more)
    return own, labels


def train(pages: DataFrame, sample: int = SAMPLE_PAGES) -> BlockLabeller:
    """Fit a labeller on at most ``sample`` pages, chosen by a hash of their ids, and eight variations of each."""
    usable, order = pages.where("html IS NOT NULL").select("page_id", "html"), (F.xxhash64("page_id"), F.col("page_id"))
    # Ids are chosen first, so that tasks return whole pages only for the sample.
    chosen = F.broadcast(usable.select("page_id").orderBy(*order).limit(sample).withColumnRenamed("page_id", "_chosen"))
    rows = usable.join(chosen, F.col("page_id").eqNullSafe(F.col("_chosen")), "left_semi").orderBy(*order).limit(sample).collect()
    rng, model = np.random.default_rng(3), BlockLabeller()
    own = [b[:400] for b in (blocks(r["html"]) for r in rows) if b]  # training only: a page of thousands of blocks teaches no more
    own = [(b, [by_meaning(path) for _, path, _ in b]) for b in own]
    own += [_varied(b, rng) for b, _ in own for _ in range(8)]
    if own:
        model.fit([_features(b) for b, _ in own], [np.array(labels, np.float32) for _, labels in own])
    return model


def main_text(pages: DataFrame, model: BlockLabeller) -> DataFrame:
    """``page_id``, ``url`` and ``text``: the article's blocks, one per line; empty for pages without one and null pages."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                own = [blocks(page.as_py()) for page in part.column("html")]
                chosen = model.label([_features(b) for b in own])
                texts = ["\n".join(b[0] for b, keep in zip(page, labels) if keep) for page, labels in zip(own, chosen)]
                yield pa.record_batch([part.column("page_id"), part.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(extract, f"page_id {kind}, url string, text string")
