"""Toxicity scores from a weighted lexicon.

The lexicon is learned from labelled documents.  Texts are folded first:
lower case, look-alike letters and digit substitutions undone, everything but
letters turned into single spaces.  One pass of an Aho-Corasick automaton then
finds all terms; terms inside an exception phrase don't count.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdlake.llm.common import filter_batches, map_batches, materialize

# Letters of other scripts, digits and signs that stand in for Latin letters.
LOOKALIKES = {
    "а": "a", "α": "a", "в": "b", "β": "b", "с": "c", "ϲ": "c", "ԁ": "d", "е": "e", "ε": "e", "һ": "h", "н": "h",
    "і": "i", "ι": "i", "ı": "i", "ј": "j", "к": "k", "κ": "k", "ӏ": "l", "м": "m", "п": "n", "η": "n", "о": "o", "ο": "o",
    "р": "p", "ρ": "p", "ѕ": "s", "т": "t", "τ": "t", "υ": "u", "ѵ": "v", "ν": "v", "ԝ": "w", "ω": "w", "х": "x", "χ": "x",
    "у": "y", "γ": "y",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s",
}

# Harmless phrases that contain words which insult people elsewhere.
EXCEPTIONS = ("trash can", "trash bin", "clown fish", "class clown", "sore loser")

SAMPLE_ROWS = 20_000
STEM_CHARS = (4, 8)
MAX_TERMS = 2_000
THRESHOLD = 0.7


class _Folding(dict):
    """Character table for ``str.translate``, filled as characters turn up."""

    def __missing__(self, code: int) -> str:
        char = chr(code)
        plain = LOOKALIKES.get(char.lower())
        if plain is None:
            if 0xFF01 <= code <= 0xFF5E:  # full-width forms
                plain = self[code - 0xFEE0]
            else:
                plain = char.lower() if char.isalpha() else "" if char in "­​‌‍⁠﻿" else " "
        self[code] = plain
        return plain


def folder():
    table = _Folding()
    # A table for the characters below 128 alone lets ASCII texts take Python's fast path.
    ascii_table = "".join(table[code] for code in range(128))

    def fold(text: str | None) -> str:
        text = text or ""
        return f" {' '.join(text.translate(ascii_table if text.isascii() else table).split())} "

    return fold


@dataclass
class Lexicon:
    """Terms with their weights, and how a document's sum of weights becomes a score.

    Terms start with a space; whole words also end with one.
    """

    weights: dict[str, float] = field(default_factory=dict)
    exceptions: tuple[str, ...] = EXCEPTIONS
    bias: float = -4.0
    slope: float = 1.0

    def score(self, density: float) -> float:
        return 1 / (1 + math.exp(-min(50.0, self.bias + self.slope * density)))


def _labelled_texts(docs: DataFrame, labels: DataFrame, usable: Column, rows: int) -> DataFrame:
    """At most ``rows`` labelled texts, of near copies mostly one.

    Copies would make every word of a text look typical of its label.  They
    nearly always share the smallest hash among their three-word sequences.
    """
    known = labels.where(usable & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    words = F.split("text", r"\s+")
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(sample), "doc_id").withColumn("words", words)
    triples = F.transform("words", lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)))
    return texts.withColumn("sketch", F.array_min(triples)).dropDuplicates(["sketch", "toxic"]).select("text", (F.col("toxic") > 0).alias("toxic"))


def fit_lexicon(docs: DataFrame, labels: DataFrame, usable: Column | None = None, sample_rows: int = SAMPLE_ROWS) -> Lexicon:
    """Learn terms from at most ``sample_rows`` labelled documents.

    Candidates are whole words, and beginnings of words where a document
    repeats them, as any text may hold one by chance.  Those that toxic
    documents hold more often than chance explains become terms, the most
    telling ones first; no term is the beginning of another.  The weight of a
    term is the logarithm of how much more frequent it is in toxic text.
    ``usable`` is a condition on the columns of ``labels``.  Without enough
    toxic examples the lexicon is empty and every document scores low.
    """
    texts = materialize(_labelled_texts(docs, labels, F.lit(True) if usable is None else usable, sample_rows), "toxicity-sample")
    low, high = STEM_CHARS

    def start():
        fold = folder()

        def count(columns: dict[str, list]) -> dict[str, list]:
            docs_with, times = (Counter(), Counter()), (Counter(), Counter())
            for text, toxic in zip(columns["text"], columns["toxic"], strict=True):
                words = Counter(fold(text).split())
                terms: Counter[str] = Counter()
                for word, n in words.items():
                    terms[f" {word} "] += n
                    for size in range(low, min(high, len(word)) + 1):
                        terms[f" {word[:size]}"] += n
                terms[""] = words.total()
                docs_with[toxic].update(term for term, n in terms.items() if n > 1 or term.endswith(" ") or not term)
                times[toxic].update(terms)
            names = list(times[0].keys() | times[1].keys())
            return {"term": names} | {
                f"{what}_{label}": [counter[x] for x in names]
                for what, counters in (("docs", docs_with), ("times", times))
                for label, counter in zip(("clean", "toxic"), counters, strict=True)
            }

        return count

    columns = [f"{what}_{label}" for what in ("docs", "times") for label in ("clean", "toxic")]
    counts = materialize(
        map_batches(texts, "term string, " + ", ".join(f"{c} long" for c in columns), start).groupBy("term").agg(*(F.sum(c).alias(c) for c in columns)),
        "toxicity-terms",
    )
    total = counts.where("term = ''").first()
    if total is None or not total["docs_toxic"] or not total["docs_clean"]:
        return Lexicon()
    # Log-likelihood ratio against toxic documents holding the term no more often than others do.
    share = total["docs_toxic"] / (total["docs_toxic"] + total["docs_clean"])
    both = F.col("docs_toxic") + F.col("docs_clean")
    part = lambda n, chance: F.when(n > 0, n * F.log(n / both / chance)).otherwise(0.0)
    evidence = part(F.col("docs_toxic"), share) + part(F.col("docs_clean"), 1 - share)
    needed = math.log(max(counts.count(), 2)) + 2
    telling = counts.where((F.col("term") != "") & (F.col("docs_toxic") > share * both)).withColumn("evidence", evidence).where(F.col("evidence") > needed)
    weights: dict[str, float] = {}
    for row in telling.orderBy(F.desc("evidence"), F.desc(F.length("term")), "term").limit(MAX_TERMS).collect():
        term = row["term"]
        if any(term.startswith(x) or x.startswith(term) for x in weights):
            continue
        toxic = (row["times_toxic"] + 0.5) / (total["times_toxic"] + 1)
        weights[term] = math.log(toxic * (total["times_clean"] + 1) / (row["times_clean"] + 0.5))
    lexicon = Lexicon({term: weight for term, weight in weights.items() if weight > 0})

    def measure():
        density = measurer(lexicon)
        return lambda columns: {"density": [density(text)[0] for text in columns["text"]], "toxic": columns["toxic"]}

    rows = map_batches(texts, "density double, toxic boolean", measure).collect()
    lexicon.bias, lexicon.slope = _logistic([r["density"] for r in rows], [r["toxic"] for r in rows])
    return lexicon


def _logistic(x: list[float], y: list[bool], ridge: float = 1e-4, steps: int = 50) -> tuple[float, float]:
    """Intercept and slope of a logistic regression, by Newton's method."""
    a = np.column_stack([np.ones(len(x)), x])
    target, beta = np.array(y, dtype=float), np.zeros(2)
    penalty = np.diag([ridge, ridge]) * len(x)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(a @ beta, -30, 30)))
        step = np.linalg.solve((a * (p * (1 - p))[:, None]).T @ a + penalty, a.T @ (target - p) - penalty @ beta)
        beta += step
        if np.abs(step).max() < 1e-6:
            break
    return float(beta[0]), float(beta[1])


def measurer(lexicon: Lexicon):
    """A function from a text to its density of toxic terms and their number."""
    fold, automaton = folder(), ahocorasick.Automaton()
    for term, weight in lexicon.weights.items():
        automaton.add_word(term, (len(term), weight))
    for phrase in lexicon.exceptions:
        automaton.add_word(f" {phrase} ", (len(phrase) + 2, 0.0))
    automaton.make_automaton()

    def density(text: str | None) -> tuple[float, int]:
        folded = fold(text)
        hits = [(end + 1 - size, end + 1, weight) for end, (size, weight) in automaton.iter(folded)]
        excused = [(start, end) for start, end, weight in hits if not weight]
        counted = [w for start, end, w in hits if w and not any(a <= start and end <= b for a, b in excused)]
        return sum(counted) / (1 + math.log1p(folded.count(" ") / 200)), len(counted)

    return density


def score_toxicity(docs: DataFrame, lexicon: Lexicon, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id``, ``score`` from 0 to 1, ``predicted`` and ``n_terms`` for every document.

    The weights of all terms found are added up and divided by a length factor
    that grows with the logarithm of the number of words.  Null, empty and
    wordless texts have no terms and so the lowest score.
    """

    def start():
        density = measurer(lexicon)

        def score(columns: dict[str, list]) -> dict[str, list]:
            found = [density(text) for text in columns["text"]]
            scores = [lexicon.score(x) for x, _ in found]
            return {"doc_id": columns["doc_id"], "score": scores, "predicted": [int(x >= threshold) for x in scores], "n_terms": [n for _, n in found]}

        return score

    return map_batches(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), "doc_id long, score double, predicted int, n_terms long", start)


def without_toxic(docs: DataFrame, lexicon: Lexicon, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores below ``threshold``."""

    def start():
        density = measurer(lexicon)
        return lambda texts: [lexicon.score(density(text)[0]) < threshold for text in texts]

    return filter_batches(docs, "text", start)
