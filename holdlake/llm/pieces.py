"""Subword encoding and decoding with the pieces of a SentencePiece vocabulary.

The encoder finds the segmentation with the best sum of piece scores.  An
Aho-Corasick automaton over all pieces reads a word once; at each position its
output links list every piece that ends there, and each relaxes the best score
so far.  Characters that no piece covers are written as bytes, so decoding
always gives the text back.
"""

from __future__ import annotations

import math
import os
from array import array

import ahocorasick
import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdlake.llm.common import map_batches

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
# A score this low marks a piece to use only where nothing else fits.
UNUSED = -1e8
MEMO_ENTRIES = 500_000
# A word with the spaces before it, or the spaces at the end.
SPACED_WORD = regex.compile(r" *+[^ ]+| ++")
SAME_KIND = regex.compile(r"[\p{L}\p{M}]+|[^\p{L}\p{M}]+")


class PieceVocabulary:
    """Pieces of a ``.model`` file: ids and scores of text pieces, and the ids of single bytes."""

    def __init__(self, model: str):
        from sentencepiece import SentencePieceProcessor

        self.processor = SentencePieceProcessor(model_file=model)
        size = self.processor.get_piece_size()
        self.pieces: dict[str, tuple[int, float]] = {}
        self.space_runs: dict[str, int] = {}
        self.byte_ids = [0] * 256
        self.bytes_of = [b""] * size
        for i in range(size):
            piece, score = self.processor.id_to_piece(i), self.processor.get_score(i)
            if self.processor.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.bytes_of[i] = bytes([int(piece[3:5], 16)])
            elif not self.processor.is_control(i) and not self.processor.is_unknown(i):
                self.bytes_of[i] = piece.replace(SPACE, " ").encode()
                # Other pieces never reach over a space, as it always starts a word.
                if len(piece) > 1 and not piece.strip(SPACE):
                    self.space_runs[piece] = i
                elif score > UNUSED and SPACE not in piece[1:]:
                    self.pieces[piece] = (i, score)
        self.unknown_score = min(score for _, score in self.pieces.values()) - UNKNOWN_PENALTY
        self.pieces.setdefault(SPACE, (self.processor.piece_to_id(SPACE), self.unknown_score))
        # Whether no piece goes on from letters to other signs, or back.
        self.parted = not any(len(SAME_KIND.findall(piece.lstrip(SPACE))) > 1 for piece in self.pieces)
        self.characters = {piece for piece in self.pieces if len(piece) == 1}


def best_segmentation(vocabulary: PieceVocabulary):
    """A function from a word to its token ids and score; each space before the word is a ``SPACE``.

    A run of spaces that is a piece scores as one space does.
    """
    automaton = ahocorasick.Automaton()
    space_score = vocabulary.pieces[SPACE][1]
    pieces = vocabulary.pieces | {run: (i, space_score) for run, i in vocabulary.space_runs.items()}
    for piece, (i, score) in pieces.items():
        automaton.add_word(piece, (len(piece) - 1, score, i))
    automaton.make_automaton()
    characters, unknown, inf = vocabulary.characters, vocabulary.unknown_score, math.inf
    sizes = {i: len(piece) for piece, (i, _) in pieces.items()}

    def segment(word: str) -> tuple[list[int], float]:
        best, last = [0.0] + [-inf] * len(word), [-1] * (len(word) + 1)
        done = 0 if not characters.issuperset(word) else len(word)

        def uncovered_until(position: int, done: int) -> int:
            while done < position:
                if word[done] not in characters and best[done] + unknown > best[done + 1]:
                    best[done + 1], last[done + 1] = best[done] + unknown, -1
                done += 1
            return done

        for at, (back, score, i) in automaton.iter(word):
            if done <= at:
                done = uncovered_until(at + 1, done)
            total = best[at - back] + score
            if total > best[at + 1]:
                best[at + 1], last[at + 1] = total, i
        if done < len(word):
            uncovered_until(len(word), done)

        ids, at = [], len(word)
        while at:
            i = last[at]
            if i >= 0:
                ids.append(i)
                at -= sizes[i]
            else:
                ids += [vocabulary.byte_ids[b] for b in reversed(word[at - 1].encode())]
                at -= 1
        ids.reverse()
        return ids, best[-1]

    return segment


def text_encoder(vocabulary: PieceVocabulary):
    """A function from a text to its ids, as an array; each distinct word is segmented once."""
    segment, memo, parts = best_segmentation(vocabulary), {}, {}
    literal = array("i", [vocabulary.byte_ids[b] for b in SPACE.encode()]).tobytes()

    def part_ids(part: str) -> bytes:
        found = parts.get(part)
        if found is None:
            if len(parts) >= MEMO_ENTRIES:
                parts.clear()
            found = parts[part] = array("i", segment(part)[0]).tobytes()
        return found

    def ids_of(word: str) -> bytes:
        bare = word.lstrip(" ")
        spaces = SPACE * (len(word) - len(bare) + 1)
        # The sign for a space may stand in the text itself; there it is written as bytes.
        first, *rest = bare.split(SPACE)
        if not vocabulary.parted:
            return part_ids(spaces + first) + b"".join(literal + part_ids(part) for part in rest)
        head, *tail = SAME_KIND.findall(first) or [""]
        out = part_ids(spaces + head) + b"".join(map(part_ids, tail))
        return out + b"".join(literal + b"".join(map(part_ids, SAME_KIND.findall(part))) for part in rest)

    def encode(text: str | None) -> np.ndarray:
        if not text:
            return np.empty(0, dtype=np.int32)
        out = []
        # Encoding puts a space before the text, and the last space before a word is left out here.
        words = [x[1:] for x in SPACED_WORD.findall(f" {text}")] if "  " in text or text[0] == " " else text.split(" ")
        for word in words:
            found = memo.get(word)
            if found is None:
                if len(memo) >= MEMO_ENTRIES:
                    memo.clear()
                found = memo[word] = ids_of(word)
            out.append(found)
        return np.frombuffer(b"".join(out), dtype=np.int32)

    return encode


def text_decoder(vocabulary: PieceVocabulary):
    bytes_of = vocabulary.bytes_of.__getitem__

    def decode(ids: list[int] | None) -> str:
        return b"".join(map(bytes_of, ids or ())).decode()[1:]  # encoding puts a space before the text

    return decode


def encode_texts(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id``, ``ids``, ``n_ids`` and ``exact`` for every document.

    Each text is decoded again; ``exact`` says that this gave the same text.
    A null or empty text has no ids.
    """

    def start():
        vocabulary = PieceVocabulary(model)
        encode, decode = text_encoder(vocabulary), text_decoder(vocabulary)

        def batch(columns: dict[str, list]) -> dict[str, list]:
            ids = [encode(text) for text in columns["text"]]
            exact = [decode(x.tolist()) == (text or "") for x, text in zip(ids, columns["text"], strict=True)]
            return {"doc_id": columns["doc_id"], "n_ids": [len(x) for x in ids], "exact": exact, "ids": ids}

        return batch

    return map_batches(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), "doc_id long, n_ids long, exact boolean, ids array<int>", start)


def decode_ids(encoded: DataFrame, model: str) -> DataFrame:
    """``doc_id`` and ``text`` for every row of ``doc_id`` and ``ids``; null ids give an empty text."""

    def start():
        decode = text_decoder(PieceVocabulary(model))
        return lambda columns: {"doc_id": columns["doc_id"], "text": [decode(ids) for ids in columns["ids"]]}

    return map_batches(encoded.select("doc_id", "ids"), "doc_id long, text string", start)


def default_model() -> str:
    """The SentencePiece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
