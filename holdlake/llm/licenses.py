"""Licence notices in documents, found with a suffix automaton.

One automaton holds the words of all licence templates.  Each document is read
through it once, which gives for every word the longest run of words ending
there that also stands in some template.  Long runs of one template are chained
over small gaps, so notices with changed or missing words are still found.  The
words that tell a licence from its relatives must be there unchanged.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdlake.llm.common import map_batches

# Phrases that settle a licence by themselves, with its label.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

BSD_CLAUSES = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this "
    "list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."
)

# Notices as they are commonly put in files: the licence's label, the text, and the runs of words that tell it from other licences.
TEMPLATES = [
    ("mit", "Released under the MIT License.", "the MIT License"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction, including without limitation the rights to use, "
        "copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
        "deal in the Software",
    ),
    ("apache-2", "Licensed under the Apache License, Version 2.0.", "Apache License, Version 2"),
    (
        "apache-2",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the "
        "License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Apache License, Version 2",
    ),
    ("gpl-3", "This work is licensed under the GNU General Public License, version 3.", "GNU General Public License", "version 3"),
    (
        "gpl-3",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or any later version.",
        "GNU General Public License",
        "version 3",
    ),
    ("gpl-3", "Licensed under the GNU General Public License v3", "GNU General Public License v3"),
    ("gpl-2", "This work is licensed under the GNU General Public License, version 2.", "GNU General Public License", "version 2"),
    (
        "gpl-2",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 2 of the License, or any later version.",
        "GNU General Public License",
        "version 2",
    ),
    (
        "gpl-2",
        "it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation",
        "GNU General Public License version 2",
    ),
    ("gpl-2", "Licensed under the GNU General Public License v2", "GNU General Public License v2"),
    ("lgpl-3", "This work is licensed under the GNU Lesser General Public License, version 3.", "Lesser General Public License", "version 3"),
    (
        "lgpl-3",
        "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or any later version.",
        "Lesser General Public License",
        "version 3",
    ),
    ("lgpl-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1.", "Lesser General Public License", "version 2.1"),
    (
        "lgpl-2.1",
        "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
        "License as published by the Free Software Foundation, either version 2.1 of the License, or any later version.",
        "Lesser General Public License",
        "version 2.1",
    ),
    (
        "bsd-3",
        f"{BSD_CLAUSES} Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
        "promote products derived from this software without specific prior written permission.",
        "may be used to endorse or promote products",
    ),
    ("bsd-2", f"{BSD_CLAUSES} This software is provided by the copyright holders", "with the distribution. This software is provided"),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "v. 2"),
    ("cc-by", "Licensed under CC BY 4.0.", "CC BY 4"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0.", "BY-NC 4"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0.", "BY-SA 4"),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.", "Attribution-NonCommercial 4"),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", "Attribution-ShareAlike 4"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License.", "Attribution 4"),
]

MIN_RUN = 3
MAX_GAP = 8
MIN_COVERAGE = 0.75

# Word characters are 0-9, A-Z (lower-cased), a-z and everything beyond ASCII.
_WORD_BYTES = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else 0x20 for b in range(256)
)


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_WORD_BYTES).split()


@dataclass
class _State:
    length: int = 0
    link: int = -1
    next: dict[bytes, int] = field(default_factory=dict)
    ends: dict[int, list[int]] = field(default_factory=dict)  # template: where this state's words end in it


class SuffixAutomaton:
    """All runs of words in several word sequences, each state with its places."""

    def __init__(self, sequences: list[list[bytes]]):
        self.states = [_State()]
        own_ends = []
        for number, words in enumerate(sequences):
            last = 0
            for end, word in enumerate(words, 1):
                last = self._extend(last, word)
                own_ends.append((last, number, end))
        for state, number, end in own_ends:
            while state > 0:  # a run also ends wherever a longer run with it as its tail does
                self.states[state].ends.setdefault(number, []).append(end)
                state = self.states[state].link

    def _split(self, state: int, word: bytes, target: int) -> int:
        """A copy of ``target`` for the shorter runs that reach it from ``state``."""
        old, copy = self.states[target], len(self.states)
        self.states.append(_State(self.states[state].length + 1, old.link, dict(old.next)))
        while state >= 0 and self.states[state].next.get(word) == target:
            self.states[state].next[word] = copy
            state = self.states[state].link
        old.link = copy
        return copy

    def _extend(self, last: int, word: bytes) -> int:
        states = self.states
        known = states[last].next.get(word)
        if known is not None:
            return known if states[known].length == states[last].length + 1 else self._split(last, word, known)
        new = len(states)
        states.append(_State(states[last].length + 1))
        at = last
        while at >= 0 and word not in states[at].next:
            states[at].next[word] = new
            at = states[at].link
        if at < 0:
            states[new].link = 0
        else:
            target = states[at].next[word]
            states[new].link = target if states[target].length == states[at].length + 1 else self._split(at, word, target)
        return new

    def runs(self, words: list[bytes]):
        """Matching statistics: (position after the word, state, length of the longest run) wherever it isn't 0."""
        states, state, length = self.states, 0, 0
        vocabulary = states[0].next
        for end, word in enumerate(words, 1):
            if word not in vocabulary:
                state = length = 0
                continue
            while word not in states[state].next:
                state = states[state].link
                length = states[state].length
            state = states[state].next[word]
            length += 1
            yield end, state, length


def _place(run: list[bytes], words: list[bytes]) -> tuple[int, int]:
    start = next(i for i in range(len(words)) if words[i : i + len(run)] == run)
    return start, start + len(run)


class LicenseScanner:
    def __init__(self, phrases: dict[str, str] = PHRASES, templates: list[tuple[str, ...]] = TEMPLATES):
        self.phrases = [(words_of(phrase), label) for phrase, label in phrases.items()]
        self.templates = [(label, words_of(text)) for label, text, *_ in templates]
        # For each template, where its telling runs of words start and end.
        self.telling = [[_place(words_of(run), words_of(text)) for run in telling] for _, text, *telling in templates]
        sequences = [words for words, _ in self.phrases] + [words for _, words in self.templates]
        self.automaton = SuffixAutomaton(sequences)

    def scan(self, text: str | None) -> tuple[int, list[tuple[int, str]], list[tuple[str, int, int, float]]]:
        """Number of words; (start, label) of each phrase; (label, start, end, coverage) of each template found."""
        words = words_of(text)
        states, n_phrases = self.automaton.states, len(self.phrases)
        places, longest, before = [], [], None
        for end, state, length in self.automaton.runs(words):
            ends = states[state].ends
            for number, (phrase, label) in enumerate(self.phrases):
                # The longest run ends with the phrase if its words end there in the phrase itself or in a template.
                if length >= len(phrase) and words[end - len(phrase) : end] == phrase:
                    places.append((end - len(phrase), label))
            if before and (end != before[0] + 1 or length != before[2] + 1):
                longest.append(before)
            before = (end, state, length) if length >= MIN_RUN and any(n >= n_phrases for n in ends) else None
        if before:
            longest.append(before)
        return len(words), places, self._chain(longest)

    def _chain(self, longest: list[tuple[int, int, int]]) -> list[tuple[str, int, int, float]]:
        """Join runs that follow each other both in the document and in one template."""
        found, chains = [], {}
        n_phrases = len(self.phrases)

        def close(number: int) -> None:
            start, end, _, covered, runs = chains.pop(number)
            label, words = self.templates[number - n_phrases]
            told = all(any(low <= first and beyond <= high for low, high in runs) for first, beyond in self.telling[number - n_phrases])
            if told and covered >= MIN_COVERAGE * len(words):
                found.append((label, start, end, min(1.0, covered / len(words))))

        for end, state, length in longest:
            for number, ends in self.automaton.states[state].ends.items():
                if number < n_phrases:
                    continue
                start, chain = end - length, chains.get(number)
                if chain:
                    later = [x for x in ends if x > chain[2] and x - chain[2] <= length + MAX_GAP]
                    if later and end - chain[1] <= length + MAX_GAP:
                        new = min(length, min(later) - chain[2], end - chain[1])
                        chains[number] = (chain[0], end, min(later), chain[3] + new, [*chain[4], (min(later) - length, min(later))])
                        continue
                    close(number)
                chains[number] = (start, end, min(ends), length, [(min(ends) - length, min(ends))])
        for number in list(chains):
            close(number)
        return sorted(found, key=lambda x: (x[1], x[2], x[0]))


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, templates: list[tuple[str, ...]] = TEMPLATES) -> DataFrame:
    """Licences named in every document.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places of the ``phrases``),
    ``first_word`` and ``last_word`` (their smallest and largest start; null
    without any), ``base_labels``, ``labels`` (with those of the templates),
    ``score`` (how much of the best template is there, 1 for a phrase) and
    ``spans`` (label, first word, word after the last).  A null or empty text
    has no words and no labels.
    """

    def start():
        scanner = LicenseScanner(phrases, templates)

        def scan(columns: dict[str, list]) -> dict[str, list]:
            out = {name: [] for name in ("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "spans")}
            out["doc_id"] = columns["doc_id"]
            for text in columns["text"]:
                n_words, places, spans = scanner.scan(text)
                starts = [at for at, _ in places]
                base = {label for _, label in places}
                out["n_words"].append(n_words)
                out["n_base"].append(len(places))
                out["first_word"].append(min(starts, default=None))
                out["last_word"].append(max(starts, default=None))
                out["base_labels"].append(",".join(sorted(base)))
                out["labels"].append(",".join(sorted(base | {span[0] for span in spans})))
                out["score"].append(1.0 if places else max((span[3] for span in spans), default=0.0))
                out["spans"].append([{"label": label, "first": first, "beyond": beyond} for label, first, beyond, _ in spans])
            return out

        return scan

    schema = (
        "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
        "score double, spans array<struct<label: string, first: long, beyond: long>>"
    )
    return map_batches(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), schema, start)
