"""Toxicity scores from abusive terms, their misspellings and the words around them.

The terms are learned from labelled documents: whole words, and stems that occur
with many endings.  They are kept in a trie, which is intersected with a
Levenshtein automaton of distance 1.  The result is made deterministic once, so a
table lookup per character finds every word that is a term or one slip away from
one.  All words of a batch walk through that table together.

A term counts as abuse or as a quotation by what stands around it: quotation
marks or words of reporting within a few words.  A logistic regression over both
counts gives the score.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.word_encoding import as_strings, slices, text_bytes

SAMPLE_ROWS = 6000
SURPRISE = 5
#: Lengths of stems, in characters.
STEMS = range(4, 9)
WINDOW = 6
#: Terms of fewer letters must match exactly: too many ordinary words are one slip away.
SHORTEST_FUZZY = 5
#: Words that report what somebody else said.
REPORTING = ("said", "says", "wrote", "writes", "called", "calls", "quote", "quoted", "quoting", "reported", "term", "word", "slur")

_BREAK = np.zeros(256, bool)
_BREAK[:33] = True
_BREAK[list(b".,;:!?|\"()[]{}<>/#$%&")] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


#: What a word is: a term, a term with one slip, a stem with an ending, or none of these.
TERM, SLIP, STEM, OTHER = range(4)


class TermAutomaton:
    """Tells for whole arrays of words which are terms, one edit away from a term, or begin with a stem."""

    def __init__(self, terms: list[str], stems: list[str]):
        trie: list[dict[int, int]] = [{}]
        final, fuzzy, stem, long = [False], [False], [False], [False]
        for term in sorted({*terms, *stems}):
            node, letters = 0, term.encode()
            for letter in letters:
                if letter not in trie[node]:
                    trie[node][letter] = len(trie)
                    trie.append({})
                    for marks in (final, fuzzy, stem, long):
                        marks.append(False)
                node = trie[node][letter]
                fuzzy[node] |= term in terms and len(letters) >= SHORTEST_FUZZY
            final[node], stem[node] = term in terms, term in stems
            long[node] = term in terms and len(letters) >= SHORTEST_FUZZY
        letters = sorted({c for node in trie for c in node})
        self.classes = np.zeros(256, np.int64)  # 0: a letter in no term
        self.classes[letters] = np.arange(1, len(letters) + 1)

        def reach(states: set[tuple[int, int]]) -> frozenset[tuple[int, int]]:
            """With the nodes that skipping one letter of a term leads to."""
            return frozenset(states | {(child, 1) for node, slips in states if not slips for child in trie[node].values() if fuzzy[child]})

        start = reach({(0, 0)})
        number, waiting, rows = {frozenset(): 0, start: 1}, [frozenset(), start], []
        while len(rows) < len(waiting):
            states, row = waiting[len(rows)], []
            for letter in (None, *letters):
                after = {(trie[node][letter], slips) for node, slips in states if letter in trie[node]}
                for node, slips in states:
                    if not slips:
                        after |= {(child, 1) for child in trie[node].values() if fuzzy[child]}  # another letter in its place
                        if node == 0 or fuzzy[node]:
                            after.add((node, 1))  # a letter too many
                        if stem[node]:
                            after.add((node, 0))  # any ending
                after = reach(after)
                if after not in number:
                    number[after] = len(waiting)
                    waiting.append(after)
                row.append(number[after])
            rows.append(row)
        self.table = np.array(rows, np.int32)
        kinds = [[TERM if final[n] and not slips else STEM if stem[n] and not slips else SLIP if long[n] else OTHER for n, slips in x] for x in waiting]
        self.kinds = np.array([min(x, default=OTHER) for x in kinds], np.int8)

    def match(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """What every word ``data[start:end]`` is, in lower case."""
        found = np.full(len(starts), OTHER, np.int8)
        alive, state, at = np.arange(len(starts)), np.ones(len(starts), np.int32), starts
        while len(alive):
            over = at == ends[alive]
            found[alive[over]] = self.kinds[state[over]]
            alive, state, at = alive[~over], state[~over], at[~over]
            state = self.table[state, self.classes[data[at]]]
            keep = state > 0
            alive, state, at = alive[keep], state[keep], at[keep] + 1
        return found


@dataclass
class ToxicityModel:
    """Terms and stems, words that only look like misspelled terms, and the weights of the regression."""

    terms: list[str]
    stems: list[str]
    weights: np.ndarray
    ordinary: frozenset[bytes] = frozenset()

    def __post_init__(self):
        self.automaton = TermAutomaton(self.terms, self.stems)

    def features(self, texts: pa.LargeStringArray, slips: list[Counter] | None = None) -> np.ndarray:
        """Per text: direct terms, stems and quoted terms (as logarithms), terms and stems in 100 words, and 1.

        ``slips`` gets the misspelled terms of each text.
        """
        at, data = text_bytes(texts)
        data = _LOWER[data]
        inside = np.concatenate([~_BREAK[data], [False]])
        first = np.zeros(len(inside), bool)  # of a text: words never run on from one text into the next
        first[at] = True
        starts = np.flatnonzero(inside & (first | ~np.concatenate([[False], inside[:-1]])))
        ends = np.flatnonzero(inside[:-1] & (first[1:] | ~inside[1:])) + 1
        kinds = self.automaton.match(data, starts, ends)
        doc = np.searchsorted(at, starts, side="right") - 1
        counts = np.zeros((len(texts), 3))  # direct terms, stems, quoted terms
        raw = data.tobytes()
        for word in np.flatnonzero(kinds != OTHER):
            own = raw[starts[word] : ends[word]]
            if kinds[word] == SLIP:
                if slips is not None:
                    slips[doc[word]][own] += 1
                if own in self.ordinary:
                    continue
            # The window reaches to the words beyond it, so that it takes in the marks before its first and after its last word.
            low, high = word - WINDOW - 1, word + WINDOW + 1
            before = raw[max(ends[low] if low >= 0 else 0, at[doc[word]]) : starts[word]]
            after = raw[ends[word] : min(starts[high] if high < len(starts) else len(raw), at[doc[word] + 1])]
            counts[doc[word], 2 if _quoted(before, after) else int(kinds[word] == STEM)] += 1
        words = np.maximum(np.bincount(doc, minlength=len(texts)), 1)
        return np.column_stack([np.log1p(counts), np.minimum(100 * counts[:, :2] / words[:, None], 5), np.ones(len(texts))])

    def score(self, texts: pa.LargeStringArray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.features(texts) @ self.weights, -30, 30)))


def _quoted(before: bytes, after: bytes) -> bool:
    """Whether a word stands between quotation marks or next to a word of reporting."""
    marks = (b'"', "“".encode(), "«".encode(), "„".encode())
    closing = (b'"', "”".encode(), "»".encode(), "“".encode())
    if any(m in before for m in marks) and any(m in after for m in closing):
        return True
    around = before.split() + after.split()
    return any(w.strip(b".,;:!?").decode("utf-8", "ignore") in REPORTING for w in around)


def _telling(texts: list[str], toxic: np.ndarray) -> tuple[list[str], list[str]]:
    """Words and stems that stand in many toxic texts and in few clean ones."""
    spaces = bytes(32 if _BREAK[i] else _LOWER[i] for i in range(256))
    words = [{w.decode("utf-8", "ignore") for w in text.encode().translate(spaces).split()} for text in texts]

    def parts(own: set[str]) -> set[tuple[str, bool]]:
        """Words (with True) and their stems."""
        return {(w, True) for w in own} | {(w[:n], False) for w in own for n in STEMS if len(w) > n}

    n_toxic, n_clean = int(toxic.sum()), int(len(toxic) - toxic.sum())
    bad = Counter(p for own, label in zip(words, toxic) if label for p in parts(own))
    bad = {p: n for p, n in bad.items() if n >= max(5, 0.03 * n_toxic) and p[0].isalpha() and len(p[0]) > 2}
    good = Counter(p for own, label in zip(words, toxic) if not label for p in parts(own) if p in bad)

    def surprise(n: int, share: float) -> float:
        """How many standard deviations ``n`` toxic texts lie above what this share of all texts lets expect."""
        return (n - share * n_toxic) / np.sqrt(share * (1 - share) * n_toxic * n_clean / len(toxic) + 1e-9)

    # Among very many words some stand in more toxic texts by chance.
    bad = {p: n for p, n in bad.items() if surprise(n, (n + good[p]) / len(toxic)) >= SURPRISE}
    # The share of toxic texts with the part less a multiple of the share of clean ones; of about equals the longer part.
    worth = sorted(((round(n / n_toxic - 6 * (good[p] + 0.5) / n_clean, 2), len(p[0]), *p) for p, n in bad.items()), reverse=True)
    chosen: list[tuple[str, bool]] = []
    for gain, _, part, whole in worth:
        if gain <= 0:
            break
        if not any(part.startswith(other) or other.startswith(part) for other, _ in chosen):
            chosen.append((part, whole))
    return [p for p, whole in chosen if whole], [p for p, whole in chosen if not whole]


def fit(texts: list[str], toxic: np.ndarray) -> ToxicityModel:
    """Learn terms and weights from labelled texts; without both labels every score is the share of toxic texts."""
    share = (toxic.sum() + 0.5) / (len(toxic) + 1)
    weights = np.array([0, 0, 0, 0, 0, np.log(share / (1 - share))])
    if not 0 < toxic.sum() < len(toxic):
        return ToxicityModel([], [], weights)
    model = ToxicityModel(*_telling(texts, toxic), weights)
    strings, slips = pa.array(texts, pa.large_string()), [Counter() for _ in texts]
    model.features(strings, slips)
    # A "misspelling" that clean texts use too is a word of its own.
    model.ordinary = frozenset(w for own, label in zip(slips, toxic) if not label for w in own)
    x, y = model.features(strings), toxic.astype(float)
    penalty = np.diag([0.1] * 5 + [1e-6])
    for _ in range(25):  # Newton's method with a small penalty on large weights
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - y) + penalty @ weights
        weights = weights - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, slope)
    model.weights = weights
    return model


def learn(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Fit a model on at most ``rows`` labelled documents, chosen by a hash of their ids.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; null rows are ignored).  Of
    equal texts one is used, so that a much copied document counts once.
    """
    chosen = (
        labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").select("doc_id", F.col("toxic").cast("int").alias("_toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    )
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where("text IS NOT NULL").toArrow()  # at most `rows` labels
    first = {t: y for t, y in sorted(zip(sample["text"].to_pylist(), sample["_toxic"].to_pylist()))}
    return fit(list(first), np.array(list(first.values()), int))


def score(docs: DataFrame, model: ToxicityModel, name: str = "toxicity") -> DataFrame:
    """``docs`` with a last column ``name`` from 0 to 1; null and empty texts get the score of a text without terms.

    ``name`` must be new: a column of that name in ``docs`` is an error.
    """
    names = docs.columns
    if name.lower() in (c.lower() for c in names):
        raise ValueError(f"the documents have a column {name} already")

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.score(texts) for texts in slices(as_strings(batch.column("text")), 2 << 20)]
            scores = pa.array(np.concatenate(found) if found else np.zeros(0))
            yield pa.record_batch([*batch.columns, scores], [*names, name])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(compute, f"{schema}, `{name}` double")
