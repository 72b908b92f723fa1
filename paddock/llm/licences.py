"""Finding licence notices in texts by the places of their rarest words."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from difflib import SequenceMatcher

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Phrases that name a licence wherever they stand.
PHRASES = {b"cc by": "cc-by", b"general public license": "gpl", b"all rights reserved": "reserved"}

# Notices as they are commonly put into files: label, words that must be there, notice.
NOTICES = [
    ("mit", "mit license", "Released under the MIT License."),
    ("mit", "permission is hereby granted free of charge",
     "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
     "and associated documentation files (the \"Software\"), to deal in the Software without "
     "restriction, including without limitation the rights to use, copy, modify, merge, publish, "
     "distribute, sublicense, and/or sell copies of the Software"),
    ("apache-2.0", "apache license", "Licensed under the Apache License, Version 2.0"),
    ("gpl", "general public license",
     "This program is free software: you can redistribute it and/or modify it under the terms of "
     "the GNU General Public License as published by the Free Software Foundation"),
    ("gpl", "gnu general public license",
     "This work is licensed under the GNU General Public License, version 3"),
    ("lgpl", "lesser general public license", "under the GNU Lesser General Public License"),
    ("bsd", "redistribution and use in source and binary forms",
     "Redistribution and use in source and binary forms, with or without modification, are "
     "permitted provided that the following conditions are met"),
    ("mpl-2.0", "mozilla public license",
     "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("isc", "permission to use copy modify and or distribute",
     "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
     "without fee is hereby granted"),
    ("unlicense", "released into the public domain",
     "This is free and unencumbered software released into the public domain"),
    ("cc-by-nc", "cc by nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "cc by sa", "Licensed under CC BY-SA 4.0"),
    ("agpl", "affero general public license", "under the GNU Affero General Public License"),
    ("agpl", "affero general public license",
     "under the terms of the GNU Affero General Public License as published by the Free Software "
     "Foundation"),
    ("lgpl", "lesser general public license",
     "under the terms of the GNU Lesser General Public License as published by the Free Software "
     "Foundation"),
    ("epl-2.0", "eclipse public license",
     "made available under the terms of the Eclipse Public License 2.0"),
    ("zlib", "as is without any express or implied warranty",
     "This software is provided 'as-is', without any express or implied warranty. In no event will "
     "the authors be held liable for any damages arising from the use of this software."),
    ("bsl-1.0", "any person or organization obtaining a copy",
     "Permission is hereby granted, free of charge, to any person or organization obtaining a copy "
     "of the software and accompanying documentation covered by this license"),
]

# ASCII letters become small, other ASCII but digits becomes a space, the rest stays.
_TABLE = bytes(b if b > 127 or chr(b).isdigit() or chr(b).islower() else
               b + 32 if chr(b).isupper() else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_TABLE).split()


class NoticeIndex:
    """Where each notice has its words, and how rare the words are among documents."""

    def __init__(self, notices: list[tuple[str, str, str]], rarity: dict[bytes, float],
                 least: float = 0.8, shift: int = 4):
        self.notices = [(label, b" " + b" ".join(words_of(key)) + b" ", words_of(text))
                        for label, key, text in notices]
        self.least, self.shift, self.places = least, shift, defaultdict(list)
        for n, (_, _, words) in enumerate(self.notices):
            # Two more words than may differ, so that two at least are found in their places.
            rarest = set(sorted(set(words), key=lambda w: (-rarity.get(w, 0), w))
                         [:int((1 - least) * len(words) + 1e-9) + 2])
            for at, word in enumerate(words):
                if word in rarest:
                    self.places[word].append((n, at))

    def matches(self, words: list[bytes]) -> dict[str, float]:
        """Labels of the notices found in ``words``, each with its best share of words in order.

        Each notice's rarest words vote, wherever the text has them, for the place where the notice
        would start. Words that were put in or left out move later votes, so places up to ``shift``
        words apart count together. A place is taken once enough of the notice's words follow there
        in order, its key words among them.
        """
        known = self.places.keys() & set(words)
        votes = Counter((n, at - place) for at, word in enumerate(words) if word in known
                        for n, place in self.places[word])
        line = b" " + b" ".join(words) + b" " if votes else b""
        present = {n for n in {n for n, _ in votes} if self.notices[n][1] in line}
        places = sorted(place for place in votes if place[0] in present)
        found: dict[str, float] = {}
        compared = set()
        end, count = 0, 0
        for at, (n, start) in enumerate(places):
            # The votes for this place and for those that follow within reach.
            while end < len(places) and places[end] <= (n, start + self.shift):
                count += votes[places[end]]
                end += 1
            enough, (label, key, notice) = count >= 2, self.notices[n]
            count -= votes[places[at]]
            if not enough or found.get(label) == 1:
                continue
            there = words[max(start, 0):max(start + len(notice) + self.shift, 0)]
            passage = b" " + b" ".join(there) + b" "
            if key in passage and (n, passage) not in compared:
                compared.add((n, passage))
                blocks = SequenceMatcher(None, notice, there, False).get_matching_blocks()
                share = sum(block.size for block in blocks) / len(notice)
                if share >= self.least:
                    found[label] = max(share, found.get(label, 0))
        return found


def _rarity(documents: DataFrame, notices: list[tuple[str, str, str]]) -> dict[bytes, float]:
    """Inverse document frequency of every word of the notices; a bounded list."""
    wanted = {w for _, _, text in notices for w in words_of(text)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                seen.update(wanted.intersection(words_of(text.as_py())))
            seen[b""] += batch.num_rows
        yield pa.record_batch({"word": pa.array(list(seen), pa.binary()),
                               "n": pa.array(list(seen.values()), pa.int64())})

    rows = (documents.select("text").mapInArrow(count, "word binary, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).collect())
    seen = {bytes(row["word"]): row["n"] for row in rows}
    return {w: math.log((1 + seen.get(b"", 0)) / (1 + seen.get(w, 0))) for w in wanted}


def _phrases(words: list[bytes]) -> list[tuple[int, int, str]]:
    """First word, number of words and label of every place of a phrase."""
    line, found = b" " + b" ".join(words) + b" ", []
    for phrase, label in PHRASES.items():
        at = line.find(b" " + phrase + b" ")
        word = counted = 0
        while at >= 0:
            word, counted = word + line.count(b" ", counted, at), at
            found.append((word, phrase.count(b" ") + 1, label))
            at = line.find(b" " + phrase + b" ", at + 1)
    return sorted(found)


def find_licences(documents: DataFrame,
                  notices: list[tuple[str, str, str]] | None = None) -> DataFrame:
    """Licence phrases and notices in every row of ``documents(doc_id, text)``.

    Returns ``doc_id, n_words, phrases`` (structs ``start, length, label``, in words from 0),
    ``notices`` (the labels of whole notices) and ``score``, the best notice's share of matching
    words, or 0. Null text has no words.
    """
    notices = NOTICES if notices is None else notices
    index = NoticeIndex(notices, _rarity(documents, notices))
    place = pa.struct([("start", pa.int64()), ("length", pa.int32()), ("label", pa.string())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, phrases, labels, scores = [], [], [], []
            for text in batch["text"]:
                words = words_of(text.as_py())
                found = index.matches(words)
                counts.append(len(words))
                phrases.append([dict(zip(("start", "length", "label"), p, strict=True))
                                for p in _phrases(words)])
                labels.append(sorted(found))
                scores.append(max(found.values(), default=0.0))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(phrases, pa.list_(place)),
                 pa.array(labels, pa.list_(pa.string())), pa.array(scores, pa.float64())],
                names=["doc_id", "n_words", "phrases", "notices", "score"])

    return documents.select("doc_id", "text").mapInArrow(
        find, "doc_id long, n_words long, phrases array<struct<start:long,length:int,label:string>>,"
              " notices array<string>, score double")
