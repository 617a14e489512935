"""License scans: phrases by position, and license templates by an exact set-similarity join.

Texts are cut into blocks at blank lines, and so are license texts, whose every
paragraph is a template.  A template and a block match when the block holds at
least ``threshold`` of the template's distinct words within a stretch of twice the
template's length, and all names of licenses that the template holds: notices of
different licenses often differ in nothing else, and a long block holds most common
words somewhere.  Words are ordered by how often they occur in the whole corpus,
rarest first, and three filters leave few blocks to compare, without losing a match:

* prefix: a matching block holds one of the template's rarest words, since it
  may miss only as many words as the threshold allows;
* length: it has at least as many words as the threshold asks for;
* positional: the words that follow a shared word in both orders must suffice.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import words

#: Phrases whose words stand consecutively, with their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def _license_texts() -> dict[str, str]:
    """The terms of widely used licenses by label."""
    files = resources.files("ledgerline.llm").joinpath("license_texts").iterdir()
    return {f.name.removesuffix(".txt"): f.read_text(encoding="utf-8") for f in sorted(files, key=lambda f: f.name)}


#: Notices that refer to widely used licenses, and the terms of these licenses, with their labels.
TEMPLATES = {
    "apache-notice": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
                     "in compliance with the License. You may obtain a copy of the License at",
    "apache-warranty": "Unless required by applicable law or agreed to in writing, software distributed under the "
                       "License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, "
                       "either express or implied.",
    "bsd-notice": "Redistribution and use in source and binary forms, with or without modification, are permitted "
                  "provided that the following conditions are met",
    "cc-by-notice": "This work is licensed under a Creative Commons Attribution International License",
    "gpl-notice": "This program is free software: you can redistribute it and/or modify it under the terms of the "
                  "GNU General Public License as published by the Free Software Foundation",
    "mit-notice": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                  "associated documentation files, to deal in the Software without restriction",
    "mpl-notice": "This Source Code Form is subject to the terms of the Mozilla Public License",
    **_license_texts(),
}

#: Words that name a license: a block without those of a template belongs to another license.
NAMES = ["affero", "apache", "attribution", "commons", "creative", "gnu", "lesser", "mozilla"]

#: Paragraphs of a longer text with fewer distinct words, such as headings, say too little to be templates.
_LEAST_WORDS = 16

_WORD = re.compile(r"[a-z0-9\x80-\U0010ffff]+")
_BREAK = 10
_BLOCKS = pa.list_(pa.struct([("first_word", pa.int64()), ("template", pa.string()), ("share", pa.float64())]))


def split_words(text: str) -> list[str]:
    """Lower-cased (A-Z) runs of ASCII letters and digits and non-ASCII characters."""
    return _WORD.findall("".join(c.lower() if c.isascii() else c for c in text))


def _hashes(text: str) -> np.ndarray:
    return np.array([words.hash_word(w) for w in split_words(text)], dtype=np.uint64)


def paragraphs(text: str) -> list[str]:
    """The templates that a text gives: itself if it is one paragraph, else all but its shortest paragraphs."""
    parts = [p for p in re.split(r"\n\n+", text) if split_words(p)]
    return parts if len(parts) == 1 else [p for p in parts if len(set(split_words(p))) >= _LEAST_WORDS]


def most_together(places: np.ndarray, values: np.ndarray, span: int) -> int:
    """The most different values that stand within ``span`` consecutive places (given in ascending order)."""
    order = np.argsort(values, kind="stable")
    again = values[order][1:] == values[order][:-1]
    before = np.full(len(values), -1)  # where each value stood last
    before[order[1:][again]] = order[:-1][again]
    # Each value is new to the stretches that begin behind its last place, near enough and not after itself.
    begins = np.maximum(before + 1, np.searchsorted(places, places - span, side="right"))
    change = np.bincount(begins, minlength=len(values))
    change[1:] -= 1
    return int(np.cumsum(change).max(initial=0))


def count_words(docs: DataFrame, vocabulary: np.ndarray) -> dict[int, int]:
    """How often each word of a vocabulary (sorted hashes) occurs in all texts; one number per word reaches the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary), dtype=np.int64)
        for batch in batches:
            for part in words.blocks(batch, "text"):
                _, _, hashes, _ = _read(part.column("text"))
                where = np.searchsorted(vocabulary, hashes)
                hit = where[vocabulary[np.minimum(where, len(vocabulary) - 1)] == hashes]
                total += np.bincount(hit, minlength=len(vocabulary))[: len(vocabulary)]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(vocabulary))), pa.array(total)], ["word", "n"])

    counted = docs.select(F.col("text").cast("binary").alias("text")).mapInArrow(count, "word bigint, n bigint")
    return {int(vocabulary[r["word"]]): r["n"] for r in counted.groupBy("word").agg(F.sum("n").alias("n")).collect()}


def _read(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    data, at = words.text_bytes(texts)
    starts, ends, first = words.find_words(data, at, words.ALPHANUMERIC)
    return data, starts, words.hash_words(data, starts, ends), first


class Join:
    """Templates prepared for the set-similarity join with text blocks."""

    def __init__(self, templates: dict[str, str], counts: dict[int, int], threshold: float):
        labelled = [(label, p) for label, text in templates.items() for p in paragraphs(text)]
        self.labels = [label for label, _ in labelled]
        known = sorted({int(h) for _, text in labelled for h in _hashes(text)},
                       key=lambda h: (counts.get(h, 0), h))
        self.rank_of = np.array(known, dtype=np.uint64)  # by rank: rarest word first
        order = np.argsort(self.rank_of)
        self.sorted, self.ranks = self.rank_of[order], order
        rank = {h: i for i, h in enumerate(known)}
        self.sets = [np.array(sorted({rank[int(h)] for h in _hashes(t)}), dtype=np.int64) for _, t in labelled]
        self.spans = [2 * len(split_words(t)) for _, t in labelled]
        names = [rank[h] for h in map(words.hash_word, NAMES) if h in rank]
        self.names = [np.intersect1d(s, names) for s in self.sets]
        self.need = [math.ceil(threshold * len(s) - 1e-9) for s in self.sets]
        #: For each rank the templates that have it in their prefix, and where.
        self.prefixes: dict[int, list[tuple[int, int]]] = {}
        for t, (s, need) in enumerate(zip(self.sets, self.need)):
            for place, r in enumerate(s[: len(s) - need + 1].tolist()):
                self.prefixes.setdefault(r, []).append((t, place))
        self.in_prefix = np.isin(np.arange(len(known)), list(self.prefixes))

    def known_ranks(self, hashes: np.ndarray) -> np.ndarray:
        """Rank of each word, -1 for words of no template."""
        if not len(self.sorted):
            return np.full(len(hashes), -1)
        where = np.minimum(np.searchsorted(self.sorted, hashes), len(self.sorted) - 1)
        return np.where(self.sorted[where] == hashes, self.ranks[where], -1)

    def match(self, ranks: np.ndarray) -> Iterator[tuple[str, float, float]]:
        """All templates that a block (rank of each word in order) contains: label, share and compact share.

        The share counts the template's words anywhere in the block, the compact share
        those that stand close together; it is 0 unless this is enough, too, and the
        block has all words that name the license.
        """
        places = np.flatnonzero(ranks >= 0)
        block, seen = np.unique(ranks[places]), set()
        for place, r in enumerate(block.tolist()):
            for t, at in self.prefixes.get(r, ()):
                need, length = self.need[t], len(self.sets[t])
                if t in seen or len(ranks) < need or 1 + min(length - at - 1, len(block) - place - 1) < need:
                    continue  # a shared word earlier in both orders would have passed, so nothing is lost
                seen.add(t)
                shared, together = len(np.intersect1d(self.sets[t], block, assume_unique=True)), 0
                if shared < need:
                    continue
                if np.isin(self.names[t], block).all():
                    own = places[np.isin(ranks[places], self.sets[t])]
                    together = most_together(own, ranks[own], self.spans[t])
                yield self.labels[t], shared / length, together / length if together >= need else 0.0


def _blocks_of(data: np.ndarray, starts: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Number of the text block each word belongs to: a blank line or a new text starts another."""
    breaks = np.flatnonzero(data == _BREAK)
    blank = breaks[1:][np.diff(breaks) == 1]
    new_text = np.zeros(len(starts) + 1, dtype=np.int64)
    np.add.at(new_text, first[:-1], 1)
    return np.searchsorted(blank, starts) + np.cumsum(new_text)[: len(starts)]


def scan(docs: DataFrame, phrases: dict[str, str] = PHRASES, templates: dict[str, str] = TEMPLATES,
         threshold: float = 0.8) -> DataFrame:
    """Find license phrases and templates in every text.

    Returns per document ``doc_id``, ``n_words``, ``n_base`` (all places where a
    phrase stands), ``first_word`` and ``last_word`` (the smallest and largest of
    their starts, words counted from 0, else null), ``base_labels`` and ``labels``
    (of phrases, and of phrases and templates: distinct, sorted, joined by
    commas), ``score`` (1 with a phrase, else the largest share of a template
    that a block holds close together, else 0) and ``blocks``.  The last lists every pair of a text
    block and a template of whose words it holds ``threshold`` or more: the block's ``first_word``, the
    ``template`` and the ``share``.  Long blocks of common words hold many templates that way, so only
    those with the words close together and all names of the license become labels.  A null text counts as empty; every row is
    scanned, repeated or not; further columns are left out.
    """
    patterns = [(label, _hashes(phrase)) for phrase, label in phrases.items()]
    vocabulary = np.unique(np.concatenate([_hashes(t) for t in templates.values()] + [np.zeros(0, dtype=np.uint64)]))
    join = Join(templates, count_words(docs, vocabulary) if len(vocabulary) else {}, threshold)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.blocks(batch, "text"):
                yield _scan_part(part, patterns, join)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        find, f"doc_id {kind}, n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
              "base_labels string, labels string, score double, "
              "blocks array<struct<first_word:bigint,template:string,share:double>>")


def _scan_part(part: pa.RecordBatch, patterns: list[tuple[str, np.ndarray]], join: Join) -> pa.RecordBatch:
    data, starts, hashes, first = _read(part.column("text"))
    n = part.num_rows
    text_of = np.repeat(np.arange(n), np.diff(first))
    found: dict[int, list[tuple[int, str]]] = {}
    for label, phrase in patterns:
        at = np.flatnonzero(hashes[: max(0, len(hashes) - len(phrase) + 1)] == phrase[0])
        for k in range(1, len(phrase)):
            at = at[hashes[at + k] == phrase[k]]
        at = at[text_of[at] == text_of[at + len(phrase) - 1]]
        for place, text in zip(at.tolist(), text_of[at].tolist()):
            found.setdefault(text, []).append((place - int(first[text]), label))

    ranks, block_of = join.known_ranks(hashes), _blocks_of(data, starts, first)
    contained: dict[int, list[tuple[str, float]]] = {}
    blocks: list[list[dict]] = [[] for _ in range(n)]
    hits = np.flatnonzero(ranks >= 0)
    for block in np.unique(block_of[hits[join.in_prefix[ranks[hits]]]]).tolist():
        a, b = np.searchsorted(block_of, [block, block + 1])
        text = int(text_of[a])
        for label, share, compact in join.match(ranks[a:b]):
            blocks[text].append({"first_word": int(a - first[text]), "template": label, "share": share})
            if compact:
                contained.setdefault(text, []).append((label, compact))

    rows = []
    for i in range(n):
        places, more = found.get(i, ()), contained.get(i, ())
        base = sorted({label for _, label in places})
        rows.append((int(first[i + 1] - first[i]), len(places), min((p for p, _ in places), default=None),
                     max((p for p, _ in places), default=None), ",".join(base),
                     ",".join(sorted({*base, *(name for name, _ in more)})),
                     1.0 if places else max((share for _, share in more), default=0.0)))
    kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
    columns = list(zip(*rows)) or [[]] * len(kinds)
    return pa.RecordBatch.from_arrays(
        [part.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds)), pa.array(blocks, _BLOCKS)],
        ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "blocks"])
