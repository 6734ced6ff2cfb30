"""Licence notices in texts: fixed phrases, and blocks that contain a known notice."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Phrases that name a licence, and their labels.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

#: Opening sentences of common notices, and their labels.
NOTICES = {
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
           "associated documentation files, to deal in the Software without restriction",
    "apache": "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance "
              "with the License. You may obtain a copy of the License at",
    "gpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
           "General Public License as published by the Free Software Foundation",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted "
           "provided that the following conditions are met",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
           "is hereby granted",
    "mpl": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "cc-by": "This work is licensed under a Creative Commons Attribution 4.0 International License",
}
CONTAINMENT = 0.8
GAPS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def plain(text: Column) -> Column:
    """Lower-case words of letters, digits and non-ASCII characters, each with a space on both sides."""
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.regexp_replace(F.concat(F.lit(" "), F.coalesce(lower, F.lit("")), F.lit(" ")), GAPS, " ")


def spaces(text: Column) -> Column:
    return F.length(text).cast("long") - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _words(text: str) -> list[str]:
    return list(dict.fromkeys(re.sub(GAPS, " ", text.lower()).split()))


def _texts(values: Iterable[str]) -> Column:
    return F.array(*map(F.lit, values))


def best_notices(docs: DataFrame, notices: dict[str, str], containment: float,
                 text: Column) -> tuple[Column, Column]:
    """Columns for the known words of each block (``_blocks``) and for the notices found in them.

    The latter is an array of structs (``label``, ``share``) and reads the former.

    Exact set-similarity join with a small set of notices. Their words are put in order of
    frequency in all of ``docs``, rarest first. A block with the wanted share of a notice has
    one of its first words (prefix filter), enough known words in all (length filter) and
    enough of them from the first match on (positional filter); only then are sets compared.
    """
    sets = {label: _words(notice) for label, notice in notices.items()}
    vocabulary = sorted({w for words in sets.values() for w in words})
    met = docs.select(F.explode(F.array_intersect(_texts(vocabulary), F.split(plain(text), " "))).alias("word"))
    counts = {r.word: r["count"] for r in met.groupBy("word").count().collect()}
    vocabulary.sort(key=lambda w: (counts.get(w, 0), w))

    blocks = F.transform(F.split(F.coalesce(text, F.lit("")), r"\n[ \t\r]*\n"),
                         lambda b: F.array_intersect(_texts(vocabulary), F.split(plain(b), " ")))

    def share(label: str) -> Column:
        ordered = sorted(sets[label], key=vocabulary.index)
        least = math.ceil(containment * len(ordered))
        start = _texts(ordered[:len(ordered) - least + 1])

        def may_match(block: Column) -> Column:
            first = F.get(F.array_intersect(start, block), F.lit(0))
            return (F.size(block) >= least) & (F.size(block) - F.array_position(block, first) + 1 >= least)

        shares = F.transform(F.filter("_blocks", may_match),
                             lambda b: F.size(F.array_intersect(_texts(ordered), b)) / F.lit(len(ordered)))
        return F.coalesce(F.array_max(shares), F.lit(0.0))

    every = F.array(*(F.struct(F.lit(label).alias("label"), share(label).alias("share")) for label in sets))
    return blocks, F.filter(every, lambda x: x["share"] >= containment)


def license_scan(docs: DataFrame, notices: dict[str, str] = NOTICES, containment: float = CONTAINMENT,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Licences that each text names or quotes.

    Returns one row per input row: the id, ``n_words``, ``n_base`` (places where a phrase of
    ``PHRASES`` stands), ``first_word`` and ``last_word`` (the first and last of these places,
    else null), ``base_labels``, ``labels`` (with those of the notices that a block contains)
    and ``score`` (1 with a phrase, else the largest share of a notice found, else 0).
    Blocks are parts of a text between blank lines. Null and empty texts have no words and no
    labels; repeated rows and null ids are kept; other columns are ignored.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    blocks, quoted = best_notices(rows, notices, containment, F.col("text"))
    one = f" ({'|'.join(PHRASES)})(?= )"
    counts = {phrase: F.regexp_count("_plain", F.lit(f" {phrase}(?= )")) for phrase in PHRASES}
    base = F.array_sort(F.array_compact(F.array(*(F.when(n > 0, PHRASES[p]) for p, n in counts.items()))))
    before_last = F.regexp_extract("_plain", f"(?s)^(.*){one}", 1)
    labelled = rows.withColumns({"_plain": plain(F.col("text")), "_blocks": blocks}).select(
        "id", "_plain", base.alias("base"), quoted.alias("quoted"),
        sum(counts.values(), F.lit(0)).cast("long").alias("n_base"))
    some = F.col("n_base") > 0
    return labelled.select(
        F.col("id").alias(id_column), F.greatest(spaces(F.col("_plain")) - 1, F.lit(0)).alias("n_words"), "n_base",
        F.when(some, spaces(F.left("_plain", F.regexp_instr("_plain", F.lit(one)))) - 1).alias("first_word"),
        F.when(some, spaces(before_last)).alias("last_word"),
        F.array_join("base", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("base", "quoted.label")), ",").alias("labels"),
        F.when(some, 1.0).otherwise(F.coalesce(F.array_max("quoted.share"), F.lit(0.0))).alias("score"))


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    return license_scan(spark.read.parquet(f"{tables}/documents.parquet"))
