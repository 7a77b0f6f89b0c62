"""Find licence texts with a suffix automaton over licence words.

One automaton holds every run of words of all templates.  A document's words
stream through it and give, word by word, the longest run of a template that
ends there.  Long runs of one template are chained into a covered span; the
share of the template that the chain covers is the score.  Short phrases name
a licence by themselves: the automaton also tells where one ends.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from plantao.llm.textops import PUNCTUATION, byte_codes, hash_segments, text_bytes, text_groups

_WORDS = byte_codes(PUNCTUATION)

# Phrases that name a licence wherever they stand.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Notices that files carry, by licence.
TEMPLATES = {
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software without
        restriction, including without limitation the rights to use, copy, modify, merge, publish,
        distribute, sublicense, and/or sell copies of the Software""",
    "apache-2": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
        file except in compliance with the License. You may obtain a copy of the License at""",
    "bsd": """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met""",
    "gpl": """This program is free software: you can redistribute it and/or modify it under the terms of
        the GNU General Public License as published by the Free Software Foundation""",
    "lgpl": """you can redistribute it and/or modify it under the terms of the GNU Lesser General Public
        License as published by the Free Software Foundation""",
    "mpl-2": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file, You can obtain one at""",
    "cc-by": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "cc-by-sa": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
}


@dataclass
class _State:
    length: int = 0
    link: int = -1
    next: dict = field(default_factory=dict)
    ends: dict = field(default_factory=dict)      # template -> last word of this run in it
    phrases: tuple = ()                           # phrases that end wherever this run ends


class LicenceAutomaton:
    """Generalised suffix automaton of the templates' and phrases' words."""

    def __init__(self, templates: dict[str, str], phrases: dict[str, str]):
        split = lambda text: re.findall(r"[a-z0-9]+", text.lower())
        self.templates = [(label, split(text)) for label, text in templates.items()]
        self.phrases = [(label, split(text)) for text, label in phrases.items()]
        vocabulary = sorted({w for _, words in self.templates + self.phrases for w in words})
        data = np.frombuffer(" ".join(vocabulary).encode(), dtype=np.uint8)
        hashes = hash_segments(data, np.array([0, len(data)]), _WORDS)[0]
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]
        number = {w: i for i, w in enumerate(vocabulary)}
        self.states = [_State()]
        for name, (_, words) in enumerate(self.templates + self.phrases):
            last = 0
            for at, word in enumerate(words):
                last = self._extend(last, number[word])
                self.states[last].ends[name] = at
        self._spread([(label, [number[w] for w in words]) for label, words in self.phrases])

    def _extend(self, last: int, word: int) -> int:
        states = self.states
        if word in states[last].next:
            q = states[last].next[word]
            return q if states[q].length == states[last].length + 1 else self._split(last, q, word)
        new = len(states)
        states.append(_State(length=states[last].length + 1))
        p = last
        while p >= 0 and word not in states[p].next:
            states[p].next[word] = new
            p = states[p].link
        if p < 0:
            states[new].link = 0
        else:
            q = states[p].next[word]
            states[new].link = q if states[q].length == states[p].length + 1 else self._split(p, q, word)
        return new

    def _split(self, p: int, q: int, word: int) -> int:
        """Give the shorter runs of state q, those that continue p, a state of their own."""
        states, copy = self.states, len(self.states)
        states.append(_State(states[p].length + 1, states[q].link, dict(states[q].next)))
        states[q].link = copy
        while p >= 0 and states[p].next.get(word) == q:
            states[p].next[word] = copy
            p = states[p].link
        return copy

    def _spread(self, phrases: list) -> None:
        """Tell every state the templates its runs stand in and the phrases they end with."""
        by_length = sorted(range(1, len(self.states)), key=lambda i: self.states[i].length)
        for i in reversed(by_length):
            state = self.states[i]
            if state.link > 0:
                for name, at in state.ends.items():
                    self.states[state.link].ends.setdefault(name, at)
        own = defaultdict(tuple)
        for label, words in phrases:
            at = 0
            for word in words:
                at = self.states[at].next[word]
            own[at] += ((label, len(words)),)
        for i in by_length:
            link = self.states[i].link
            self.states[i].phrases = own[i] + (self.states[link].phrases if link > 0 else ())

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """The vocabulary's number of each hashed word, -1 for words no licence has."""
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, self.order[at], -1)

    def scan(self, words: list[int], min_words: int) -> tuple[list, list]:
        """Phrases (label, start) and maximal template runs (template, start in it, start here, length)."""
        phrases, runs, state, length = [], [], 0, 0
        for at, word in enumerate([*words, -1]):
            before = (state, length)
            while state and word not in self.states[state].next:
                state = self.states[state].link
                length = self.states[state].length
            state = self.states[state].next.get(word, 0)
            length = length + 1 if state else 0
            if length <= before[1] and before[1] >= min_words:
                runs += [(name, end - before[1] + 1, at - before[1], before[1])
                         for name, end in self.states[before[0]].ends.items() if name < len(self.templates)]
            phrases += [(label, at - size + 1) for label, size in self.states[state].phrases if size <= length]
        return phrases, runs

    def cover(self, runs: list, max_gap: int) -> dict[str, tuple[float, int, int]]:
        """Per licence the best chain of runs: share of the template covered, first and last word."""
        best, chains = {}, {}
        for name, at, start, length in sorted(runs, key=lambda r: r[2]):
            chain = chains.get(name)
            if chain and chain[1] <= at and 0 <= start - chain[3] - 1 <= max_gap:
                chain = (chain[0] + length, at + length, chain[2], start + length - 1)
            else:
                chain = (length, at + length, start, start + length - 1)
            chains[name] = chain
            label, words = self.templates[name]
            best[label] = max(best.get(label, (0.0, 0, 0)), (chain[0] / len(words), chain[2], chain[3]))
        return best


def scan_licences(docs: DataFrame, templates: dict[str, str] = TEMPLATES, phrases: dict[str, str] = PHRASES,
                  min_words: int = 6, max_gap: int = 20, min_cover: float = 0.5) -> DataFrame:
    """Licence phrases and template spans in every whole text.

    Returns doc_id, n_words, phrases (label and first word of every place)
    and spans (label, first and last word, score) of templates covered to at
    least ``min_cover`` by runs of ``min_words`` or more, at most ``max_gap``
    foreign words apart.  Words are counted from 0.  Null texts have none.
    """
    automaton = LicenceAutomaton(templates, phrases)
    shortest = min([min_words, *(len(words) for _, words in automaton.phrases)])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_bytes(batch.column("text"))
            counts = np.zeros(batch.num_rows, np.int64)
            found, spans = [[] for _ in counts], [[] for _ in counts]
            for first, last in text_groups(bounds):
                hashes, owner, _ = hash_segments(data, bounds[first:last + 1], _WORDS)
                counts[first:last] = np.bincount(owner, minlength=last - first)
                begins = np.concatenate([[0], np.cumsum(counts[first:last])])
                runs = defaultdict(list)
                numbers = automaton.numbers(hashes)
                # Only stretches of licence words can match anything.
                cuts = np.flatnonzero(np.diff(np.where(numbers >= 0, owner, -1), prepend=-2, append=-2))
                for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
                    if b - a >= shortest and numbers[a] >= 0:
                        text = int(owner[a])
                        shift = a - int(begins[text])
                        places, matches = automaton.scan(numbers[a:b].tolist(), min_words)
                        found[first + text] += [{"label": label, "start": at + shift} for label, at in places]
                        runs[text] += [(n, t, at + shift, size) for n, t, at, size in matches]
                for text, matches in runs.items():
                    spans[first + text] = [
                        {"label": label, "start": start, "end": end, "score": min(1.0, score)}
                        for label, (score, start, end) in automaton.cover(matches, max_gap).items()
                        if score >= min_cover]
            place = pa.struct([("label", pa.string()), ("start", pa.int64())])
            span = pa.struct([*place, ("end", pa.int64()), ("score", pa.float64())])
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_words": pa.array(counts),
                                   "phrases": pa.array(found, pa.list_(place)),
                                   "spans": pa.array(spans, pa.list_(span))})
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        rows, f"doc_id {kind}, n_words long, phrases array<struct<label: string, start: long>>, "
        "spans array<struct<label: string, start: long, end: long, score: double>>")
