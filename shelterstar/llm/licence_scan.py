"""Licence scans: which licences a text names or quotes, by a positional index of rare words.

The index holds the rarest words of every licence notice with their positions, rarest first, where
rare means few documents of the corpus.  A text looks up the rarest of these words that it holds.
Each hit says where the notice would start; a start on which enough hits agree is a candidate, and it
counts if the notice's key phrases stand in their places.  All of it happens within the text's own row.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelterstar.llm.common import table

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Short phrases that name a licence by themselves, wherever they stand.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Licence notices: label, wording, and the phrases of it that a text must hold.
NOTICES = [
    ("apache-2.0", "Licensed under the Apache License, Version 2.0", ["Apache License, Version 2.0"]),
    ("mit", "Released under the MIT License", ["MIT License"]),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files,"
        " to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish,"
        " distribute, sublicense, and/or sell copies of the Software",
        ["free of charge, to any person obtaining a copy", "to deal in the Software without restriction"],
    ),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        ["use in source and binary forms", "with or without modification"],
    ),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted", ["for any purpose with or without fee"]),
    ("gpl-2.0", "GNU General Public License, version 2", ["General Public License, version 2"]),
    ("gpl-3.0", "GNU General Public License, version 3", ["General Public License, version 3"]),
    ("gpl-2.0", "GNU General Public License as published by the Free Software Foundation; either version 2 of the License", ["General Public License as published by", "version 2"]),
    ("gpl-3.0", "GNU General Public License as published by the Free Software Foundation, either version 3 of the License", ["General Public License as published by", "version 3"]),
    ("lgpl", "GNU Lesser General Public License", ["Lesser General Public License"]),
    ("agpl", "GNU Affero General Public License", ["Affero General Public License"]),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", ["Mozilla Public License, v. 2.0"]),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0", ["CC BY-NC"]),
    ("cc-by-nd", "Licensed under CC BY-ND 4.0", ["CC BY-ND"]),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0", ["CC BY-SA"]),
    ("cc-by", "Creative Commons Attribution 4.0 International License", ["Creative Commons Attribution 4.0"]),
    ("cc0", "CC0 1.0 Universal Public Domain Dedication", ["CC0 1.0"]),
    ("unlicense", "This is free and unencumbered software released into the public domain", ["free and unencumbered software"]),
]
#: Rare words indexed for a notice (half of a shorter one), and how many of them a text looks up.
INDEXED = 16
LOOKUPS = 8
#: Words by which a key phrase may be off its place, for notices with words put in or left out.
SLACK = 4
#: The score of a text that only holds one of the short phrases.
PHRASE_SCORE = 0.5

_INDEX = "array<struct<label string, words array<string>, rare array<struct<word string, at int>>, need int, phrases array<struct<at int, words array<string>>>>>"


def _list(text: str) -> list[str]:
    return [w for w in re.split(SEPARATORS, text.lower()) if w]


def words_of(text: Column) -> Column:
    """The words of a text, with A-Z as lower case: runs of digits, letters and characters beyond ASCII."""
    lower = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(lower, SEPARATORS), "")


def word_documents(docs: DataFrame, words: list[str]) -> dict[str, int]:
    """In how many documents each of these words stands."""
    found = F.array_intersect(F.array(*map(F.lit, words)), words_of(F.col("text")))
    return {r[0]: r[1] for r in docs.select(F.explode(found).alias("word")).groupBy("word").count().collect()}


def rare_word_index(docs: DataFrame, notices: list[tuple[str, str, list[str]]] = NOTICES) -> list[dict]:
    """The notices with the positions of their rarest words in docs; its size depends on the notices alone."""
    documents = word_documents(docs, sorted({w for _, text, _ in notices for w in _list(text)}))
    index = []
    for label, text, phrases in notices:
        words = _list(text)
        rare = sorted(range(len(words)), key=lambda at: (documents.get(words[at], 0), words[at], at))[: min(INDEXED, -(-len(words) // 2))]
        places = []
        for phrase in map(_list, phrases):
            at = next(k for k in range(len(words)) if words[k : k + len(phrase)] == phrase)
            places.append({"at": at, "words": phrase})
        need = -(-min(LOOKUPS, len(rare)) // 2)
        index.append({"label": label, "words": words, "rare": [{"word": words[at], "at": at} for at in rare], "need": need, "phrases": places})
    return index


def _stands(words: Column, at: Column, phrase: Column) -> Column:
    """Whether the phrase's words stand consecutively from word number at."""
    return (at >= 0) & (F.slice(words, F.greatest(at, F.lit(0)) + 1, F.size(phrase)) == phrase)


def _notice_score(notice: Column, hits: Column, words: Column) -> Column:
    """The best share of the notice's words in place, over all its verified places; null if there are none."""
    held = F.slice(F.filter(notice.rare, lambda r: F.exists(hits, lambda h: h.word == r.word)), 1, LOOKUPS)
    starts = F.sort_array(F.flatten(F.transform(held, lambda r: F.transform(F.filter(hits, lambda h: h.word == r.word), lambda h: h.at - r.at))))
    agreed = F.array_distinct(F.filter(F.transform(starts, lambda s, i: F.when(s == F.get(starts, i + notice.need - 1), s)), lambda s: s.isNotNull()))
    near = F.sequence(F.lit(-SLACK), F.lit(SLACK))
    verified = F.filter(agreed, lambda s: F.forall(notice.phrases, lambda p: F.exists(near, lambda off: _stands(words, s + p.at + off, p.words))))
    in_place = lambda s: F.size(F.filter(F.transform(notice.words, lambda w, k: (s + k >= 0) & (w == F.get(words, F.greatest(s + k, F.lit(0))))), lambda same: same))
    return F.array_max(F.transform(verified, lambda s: in_place(s) / F.size(notice.words)))


def scanned(docs: DataFrame, notices: list[tuple[str, str, list[str]]] = NOTICES, phrases: dict[str, str] = PHRASES) -> DataFrame:
    """Rows (doc_id, n_words, places, found), one per document.

    places lists the short phrases as (at, label), found the notices as (label, score): the share of
    the notice's words that stand in place.  Null and empty texts have no words and find nothing.
    Repeated rows are scanned alike; columns other than doc_id and text are not read; no rows give none.
    """
    index = rare_word_index(docs, notices)
    notices_column = F.from_json(F.lit(json.dumps(index)), _INDEX)
    wanted = {r["word"] for n in index for r in n["rare"]} | {_list(p)[0] for p in phrases}
    rows = docs.select("doc_id", words_of(F.col("text")).alias("words"))
    hit = lambda w, i: F.when(w.isin(*sorted(wanted)), F.struct(w.alias("word"), i.alias("at")))
    rows = rows.withColumn("hits", F.filter(F.transform("words", hit), lambda h: h.isNotNull()))
    places = [
        F.transform(
            F.filter("hits", lambda h: (h.word == _list(phrase)[0]) & _stands(F.col("words"), h["at"], F.array(*map(F.lit, _list(phrase))))),
            lambda h: F.struct(h["at"].alias("at"), F.lit(label).alias("label")),
        )
        for phrase, label in phrases.items()
    ]
    scores = F.transform(notices_column, lambda n: F.struct(n.label.alias("label"), _notice_score(n, F.col("hits"), F.col("words")).alias("score")))
    found = F.when(F.size("hits") > 0, F.filter(scores, lambda n: n.score.isNotNull())).otherwise(F.array().cast("array<struct<label string, score double>>"))
    return rows.select("doc_id", F.size("words").cast("long").alias("n_words"), F.concat(*places).alias("places"), found.alias("found"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document names or quotes, with the places of the short phrases."""
    rows = scanned(table(spark, folder, "documents"))
    listed = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    phrase_score = F.when(F.size("places") > 0, PHRASE_SCORE).otherwise(0.0)
    return rows.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.at").cast("long").alias("first_word"),
        F.array_max("places.at").cast("long").alias("last_word"),
        listed(F.col("places.label")).alias("base_labels"),
        listed(F.concat("places.label", "found.label")).alias("labels"),
        F.greatest(phrase_score, F.coalesce(F.array_max("found.score"), F.lit(0.0))).alias("score"),
    )
