"""Language-model scores that sum over all ways to cut a text into subwords.

Each piece of an existing vocabulary has a probability.  The probability of a
word is the sum over all its segmentations, found by a forward recursion in log
space, and that of a text is the product over its words and its end.  A second
score, ``base_score``, comes from smoothed counts of whole words.
"""

from __future__ import annotations

import math
from collections import Counter

import ahocorasick
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdlake.llm.common import map_batches, materialize
from holdlake.llm.pieces import SAME_KIND, SPACE, PieceVocabulary

# The most frequent words are looked up in memory; the counts of all others are joined.
HEAD_WORDS = 200_000
PRIOR_WEIGHT = 10_000.0
MEMO_ENTRIES = 500_000


def words_of(text: str | None) -> list[bytes]:
    """Lower-case A-Z and split at ASCII white space."""
    return (text or "").encode().lower().split()


def count_words(docs: DataFrame) -> DataFrame:
    """How often each word occurs in all texts: ``word`` (binary) and ``n``."""

    def start():
        def count(columns: dict[str, list]) -> dict[str, list]:
            seen: Counter[bytes] = Counter()
            for text in columns["text"]:
                seen.update(words_of(text))
            return {"word": list(seen), "n": list(seen.values())}

        return count

    return map_batches(docs.select("text"), "word binary, n long", start).groupBy("word").agg(F.sum("n").alias("n"))


def piece_probabilities(counts: DataFrame, n_docs: int, model: str) -> tuple[dict[int, float], float]:
    """Log probability of each piece by id, and of the end of a text.

    Pieces count as often as the vocabulary's own segmentation of the counted
    words uses them.  ``PRIOR_WEIGHT`` further uses are dealt out by the rank
    of the vocabulary's scores, so that no piece is impossible.
    """

    def start():
        processor = PieceVocabulary(model).processor

        def use(columns: dict[str, list]) -> dict[str, list]:
            used: Counter[int] = Counter()
            words = [word.decode() for word in columns["word"]]
            for ids, n in zip(processor.encode(words, num_threads=1), columns["n"], strict=True):
                for i in ids:
                    used[i] += n
            return {"id": list(used), "n": list(used.values())}

        return use

    uses = {row["id"]: row["n"] for row in map_batches(counts, "id int, n long", start).groupBy("id").agg(F.sum("n").alias("n")).collect()}
    vocabulary = PieceVocabulary(model)
    usable = sorted(vocabulary.pieces.values(), key=lambda x: -x[1])
    ranked = vocabulary.byte_ids + [i for i, _ in usable]
    prior = {i: 1 / (rank + 3) for rank, i in enumerate(ranked)}
    scale = PRIOR_WEIGHT / sum(prior.values())
    weights = {i: uses.get(i, 0) + scale * prior[i] for i in ranked}
    total = math.log(sum(weights.values()) + n_docs + 1)
    return {i: math.log(weight) - total for i, weight in weights.items()}, math.log(n_docs + 1) - total


def word_likelihood(vocabulary: PieceVocabulary, log_p: dict[int, float]):
    """A function from a word to its log probability over all segmentations."""
    automaton = ahocorasick.Automaton()
    for piece, (i, _) in vocabulary.pieces.items():
        automaton.add_word(piece, (len(piece), log_p[i]))
    automaton.make_automaton()
    characters, exp, log1p = vocabulary.characters, math.exp, math.log1p
    impossible = -math.inf

    def likelihood(word: str) -> float:
        forward = [0.0] + [impossible] * len(word)

        def add(at: int, term: float) -> None:
            known = forward[at]
            high, low = (known, term) if known > term else (term, known)
            forward[at] = high + log1p(exp(low - high)) if low > impossible else high

        done = len(word) if characters.issuperset(word) else 0
        for at, (size, log_piece) in automaton.iter(word):
            at += 1
            while done < at:
                if word[done] not in characters:
                    add(done + 1, forward[done] + sum(log_p[vocabulary.byte_ids[b]] for b in word[done].encode()))
                done += 1
            term, known = forward[at - size] + log_piece, forward[at]
            if known == impossible:
                forward[at] = term
            elif term > known:
                forward[at] = term + log1p(exp(known - term))
            else:
                forward[at] = known + log1p(exp(term - known))
        while done < len(word):
            if word[done] not in characters:
                add(done + 1, forward[done] + sum(log_p[vocabulary.byte_ids[b]] for b in word[done].encode()))
            done += 1
        return forward[-1]

    return likelihood


def frequent_words(counts: DataFrame, most: int) -> DataFrame:
    """The words above the lowest count that keeps them within ``most``; counts are told apart to an eighth of a power of two."""
    size = F.floor(F.log2("n") * 8)
    total, least = 0, None
    for row in counts.groupBy(size.alias("size")).agg(F.count("*").alias("words")).orderBy(F.desc("size")).collect():
        total += row["words"]
        if total > most:
            break
        least = row["size"]
    return counts.where(F.lit(False) if least is None else size >= least)


def score_texts(docs: DataFrame, model: str, held_out: Column) -> DataFrame:
    """Score every document, learning only from those that aren't held out.

    ``held_out`` is a condition on ``doc_id``.  Returns ``doc_id``,
    ``held_out``, ``n_tokens`` (words and one end), ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (log10, whole words) and
    ``score`` (log10 probability of the lower-cased words of the text).  A null
    or empty text is an end alone.  Without training documents every count is 0.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", "text", held_out.alias("held_out"))
    counts = materialize(count_words(rows.where(~F.col("held_out"))), "word-counts")
    ends = rows.where(~F.col("held_out")).count()
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("words")).first()
    train_tokens = total["n"] + ends
    log_all = math.log10(train_tokens + 0.5 * (total["words"] + (ends > 0) + 1))
    log_p, log_end = piece_probabilities(counts, ends, model)
    known = spark.sparkContext.broadcast({bytes(row["word"]): row["n"] for row in frequent_words(counts, HEAD_WORDS).collect()})
    pieces = spark.sparkContext.broadcast(log_p)

    def start():
        vocabulary, frequent, memo = PieceVocabulary(model), known.value, {}
        likelihood, log10 = word_likelihood(vocabulary, pieces.value), math.log10
        literal = sum(pieces.value[vocabulary.byte_ids[b]] for b in SPACE.encode())
        parts: dict[str, float] = {}

        def part_likelihood(part: str) -> float:
            found = parts.get(part)
            if found is None:
                if len(parts) >= MEMO_ENTRIES:
                    parts.clear()
                found = parts[part] = likelihood(part)
            return found

        def whole(word: str, space: str = "") -> float:
            # No piece goes on from letters to other signs, so the probabilities of such parts multiply.
            first, *rest = SAME_KIND.findall(word) if vocabulary.parted and word else [word]
            return part_likelihood(space + first) + sum(map(part_likelihood, rest))

        def entry(word: bytes) -> tuple[float, float, int]:
            """Log probability, base score, and whether the word is among the frequent ones."""
            first, *rest = word.decode().split(SPACE)
            log_word = whole(first, SPACE) + sum(literal + whole(part) for part in rest)
            n = frequent.get(word)
            return (log_word, log10(n + 0.5), 1) if n else (log_word, 0.0, 0)

        def score(columns: dict[str, list]) -> dict[str, list]:
            out = {name: [] for name in ("n_tokens", "n_frequent", "base_frequent", "log_text", "rare")}
            for text in columns["text"]:
                words = words_of(text)
                log_text, base, frequent_words, rare = log_end, 0.0, 0, []
                for word in words:
                    found = memo.get(word)
                    if found is None:
                        if len(memo) >= MEMO_ENTRIES:
                            memo.clear()
                        found = memo[word] = entry(word)
                    log_text += found[0]
                    if found[2]:
                        base += found[1]
                        frequent_words += 1
                    else:
                        rare.append(word)
                for name, value in zip(out, (len(words) + 1, frequent_words, base, log_text, rare), strict=True):
                    out[name].append(value)
            return out | {"doc_id": columns["doc_id"], "held_out": columns["held_out"]}

        return score

    schema = "doc_id long, held_out boolean, n_tokens long, n_frequent long, base_frequent double, log_text double, rare array<binary>"
    scored = materialize(map_batches(rows.withColumn("doc_id", F.col("doc_id").cast("long")), schema, start), "lattice-scores")
    # A rare word has few places, so no key of this join is large.
    rare = scored.select("doc_id", F.explode("rare").alias("word")).join(counts, "word", "left")
    by_doc = rare.groupBy("doc_id").agg(
        F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("base_rare"), F.count("n").alias("n_rare")
    )
    return scored.drop("rare").join(by_doc, "doc_id", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0)) + int(ends > 0)).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("base_frequent") + F.coalesce("base_rare", F.lit(0.0)) + math.log10(ends + 0.5) - log_all * F.col("n_tokens")).alias("base_score"),
        (F.col("log_text") / math.log(10)).alias("score"),
    )
