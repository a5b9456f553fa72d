"""Packing tokenised documents into fixed-length training sequences.

The plan depends only on how many pieces there are of each length, a table of
at most ``capacity`` rows however large the corpus is.  Lengths are indexed by
what they add up to alone, in pairs and in triples.  The gap that a long piece
leaves is looked up there, and each combination that fills a sequence exactly is
used as often as its pieces last.  What is left goes where it fits best.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Container, Iterable, Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdlake.llm.common import map_batches, materialize

CAPACITY = 2048
PART_ROWS = 100_000
MEMO_ENTRIES = 500_000
TEXT_END = "<|endoftext|>"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def word_encoder(vocabulary: str):
    """A function from a text to its token ids as little-endian 32-bit integers.

    ``vocabulary`` is a byte-level BPE tokenizer.json.  Tokens never span the
    start of a space-separated word, so each distinct word is encoded once and
    looked up after that.  Texts with runs of spaces or with ``TEXT_END``, which
    has an id of its own, are the exception; they are encoded whole.
    """
    import json

    import numpy as np
    import tiktoken

    with open(vocabulary, encoding="utf-8") as file:
        content = json.load(file)
    tokens = content["model"]["vocab"]
    special = {token["content"]: token["id"] for token in content["added_tokens"] if token["content"] == TEXT_END}
    # The vocabulary spells bytes as printable characters: those that are printable stand for themselves, the others follow from 256 on.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in tokens.items() if all(c in byte_of for c in token) and token not in special}
    encoding = tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)
    memo: dict[str, bytes] = {}

    def ids(text: str) -> bytes:
        found = encoding.encode(text, allowed_special="all") if TEXT_END in text else encoding.encode_ordinary(text)
        return np.array(found, dtype="<u4").tobytes()

    def encode_text(text: str) -> bytes:
        if "  " in text or TEXT_END in text:
            return ids(text)
        first, *words = text.split(" ")
        out = [ids(first)]
        for word in words:
            found = memo.get(word)
            if found is None:
                if len(memo) >= MEMO_ENTRIES:
                    memo.clear()
                found = memo[word] = ids(" " + word)
            out.append(found)
        return b"".join(out)

    return encode_text


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise whole texts, end each with id 0, and cut those over ``capacity``.

    The remainder of a cut document is its first piece; all others are full.
    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32``.
    A null text counts as empty and gives one piece with the end id alone.
    """

    def start():
        encode = word_encoder(vocabulary)

        def cut(columns: dict[str, list]) -> dict[str, list]:
            rows = []
            for doc_id, text in zip(columns["doc_id"], columns["text"], strict=True):
                ids = encode(text or "") + b"\0\0\0\0"
                total = len(ids) // 4
                begin, end = 0, total % capacity or min(total, capacity)
                piece = 0
                while begin < total:
                    rows.append((doc_id, piece, begin, end - begin, zlib.crc32(ids[4 * begin : 4 * end])))
                    begin, end, piece = end, end + capacity, piece + 1
            names = ("doc_id", "piece", "start", "length", "ids_crc32")
            return {name: [row[i] for row in rows] for i, name in enumerate(names)}

        return cut

    return map_batches(docs.select("doc_id", "text"), "doc_id long, piece int, start long, length long, ids_crc32 long", start)


def plan_sequences(available: dict[int, int], capacity: int = CAPACITY) -> list[tuple[tuple[int, ...], int]]:
    """Combinations of lengths and how many sequences use each.

    ``available`` maps a length to its number of pieces.  Every step uses a
    combination until one of its lengths runs out, so there are about as many
    steps as lengths.
    """
    left = {length: count for length, count in available.items() if count > 0}
    plan: list[tuple[tuple[int, ...], int]] = []

    def use(lengths: tuple[int, ...]) -> None:
        need = {x: lengths.count(x) for x in lengths}
        times = min(left.get(x, 0) // n for x, n in need.items())
        if times:
            plan.append((tuple(sorted(lengths, reverse=True)), times))
            for x, n in need.items():
                left[x] -= times * n
                if not left[x]:
                    del left[x]

    use((capacity,))
    for long in sorted(left, reverse=True):  # the gap is a single length
        if long in left:
            use((long, capacity - long))
    sums = LengthSums(left, capacity)
    for parts in (2, 3):
        for long in sorted(left, reverse=True):
            for rest in sums.filling(capacity - long, parts, left) if long in left else ():
                use((long, *rest))
                if long not in left:
                    break
    return plan + _best_fit(left, capacity)


class LengthSums:
    """Pairs and triples of lengths, found by their sum.

    ``pairs`` has the larger length of each pair, and ``triples`` the largest
    of each triple, whose rest is a pair again.  So a table for sums below 2048
    needs a few million numbers at most.
    """

    def __init__(self, lengths: Iterable[int], capacity: int) -> None:
        ordered = sorted(lengths, reverse=True)
        self.pairs: dict[int, list[int]] = defaultdict(list)
        self.triples: dict[int, list[int]] = defaultdict(list)
        for at, large in enumerate(ordered):
            for small in ordered[at:]:
                if large + small < capacity:
                    self.pairs[large + small].append(large)
        for largest in ordered:
            for total, larger in self.pairs.items():
                if largest + total < capacity and larger[-1] <= largest:
                    self.triples[largest + total].append(largest)

    def filling(self, gap: int, parts: int, left: Container[int]) -> Iterator[tuple[int, ...]]:
        """Combinations of ``parts`` lengths with the sum ``gap``, largest first, as long as ``left`` has them all."""
        if parts == 2:
            yield from ((a, gap - a) for a in self.pairs.get(gap, ()) if a in left and gap - a in left)
            return
        for largest in self.triples.get(gap, ()):
            if largest in left:
                for a, b in self.filling(gap - largest, 2, left):
                    if a <= largest:
                        yield largest, a, b
                    if largest not in left:
                        break


def _best_fit(left: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Best-fit decreasing for whole batches of equal sequences at a time."""
    open_rooms: dict[int, dict[tuple[int, ...], int]] = defaultdict(dict)
    rooms: list[int] = []

    def put(lengths: tuple[int, ...], times: int) -> None:
        room = capacity - sum(lengths)
        if not open_rooms[room]:
            insort(rooms, room)
        open_rooms[room][lengths] = open_rooms[room].get(lengths, 0) + times

    for length in sorted(left, reverse=True):
        count = left[length]
        while count:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                each = min(capacity // length, count)
                put((length,) * each, count // each)
                count %= each
                continue
            room = rooms[at]
            lengths, times = open_rooms[room].popitem()
            if not open_rooms[room]:
                rooms.pop(at)
            each = min(room // length, count)
            used = min(times, count // each)
            if used < times:
                put(lengths, times - used)
            put(lengths + (length,) * each, used)
            count -= used * each
    return [(lengths, times) for room in rooms for lengths, times in open_rooms[room].items()]


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """Pieces of all documents with their sequence and their place in it.

    Adds ``sequence_id`` and ``offset`` to the columns of ``token_pieces``.
    Pieces of one length are interchangeable, so each is numbered among those
    of its length and takes the slot the plan has for that number.
    """
    pieces = materialize(token_pieces(docs, vocabulary, capacity), "token-pieces")
    spark = pieces.sparkSession
    available = {row["length"]: row["n"] for row in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    # A common length is numbered in several parts.
    parts = spark.createDataFrame([(length, -(-n // PART_ROWS)) for length, n in available.items()], "length long, parts long")
    pieces = pieces.join(F.broadcast(parts), "length").withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), "parts")).drop("parts")
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = pieces.groupBy("length", "part").agg(F.count("*").alias("n")).withColumn("base", F.coalesce(F.sum("n").over(before), F.lit(0)))

    slots, used, sequences = [], defaultdict(int), 0
    for lengths, times in plan_sequences(available, capacity):
        offset = 0
        for length in lengths:
            slots.append((length, used[length], used[length] + times, sequences - used[length], offset))
            used[length] += times
            offset += length
        sequences += times
    plan = spark.createDataFrame(slots, "length long, first long, beyond long, shift long, offset long")

    place = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece")) - 1
    # ``bases`` has one row for each length and for every PART_ROWS pieces; ``plan`` has a few slots for each length.
    numbered = pieces.withColumn("place", place).join(bases.select("length", "part", "base"), ["length", "part"])
    numbered = numbered.withColumn("number", F.col("base") + F.col("place"))
    in_slot = (F.col("length") == F.col("slot_length")) & (F.col("number") >= F.col("first")) & (F.col("number") < F.col("beyond"))
    return numbered.join(F.broadcast(plan.withColumnRenamed("length", "slot_length")), in_slot).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("number") + F.col("shift")).alias("sequence_id"), "offset"
    )


def default_vocabulary() -> str:
    """The byte-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
