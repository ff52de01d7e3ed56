"""Detect license notices in texts by diagonal voting, using only DataFrame operations.

Each word n-gram of a document is joined to the template positions that contain the same n-gram.
A match votes for its diagonal: the document position minus the template position. An exact copy
puts all its votes on one diagonal, and each inserted or deleted word shifts later votes to an
adjacent one. Only matches are shuffled, unless the templates are too large to broadcast.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    inline,
    lag,
    lit,
    nvl,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    when,
)

from penprint.functions.arrays import literal_array
from penprint.llm.copies import select_hashed_texts
from penprint.llm.rows import lower_ascii

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# A sentinel after the last word is matched like a template; its position gives the word count.
_END_MARK, _END_TEMPLATE = ".", -1
# Above this total size, templates are shuffle-joined to the document n-grams instead of broadcast.
BROADCAST_BYTES = 2 << 20


class LicenseTemplate(NamedTuple):
    """License text that is reported as `label` wherever at least `min_share` of its words match."""

    label: str
    text: str
    min_share: float = 1.0


KEY_PHRASES = (
    LicenseTemplate("cc-by", "cc by"),
    LicenseTemplate("gpl", "general public license"),
    LicenseTemplate("reserved", "all rights reserved"),
)
# The SPDX identifiers of common licenses.
_SPDX_IDS = """
    AGPL-3.0 Apache-2.0 BSD-2-Clause BSD-3-Clause BSL-1.0 CC-BY-4.0 CC-BY-SA-4.0 CC0-1.0 EPL-2.0
    GPL-2.0 GPL-3.0 ISC LGPL-2.1 LGPL-3.0 MIT MPL-2.0 Unlicense Zlib
""".split()
# The names of common licenses, and the opening words of their standard notices.
NOTICES = (
    *(
        LicenseTemplate(spdx_id.lower(), f"SPDX-License-Identifier: {spdx_id}")
        for spdx_id in _SPDX_IDS
    ),
    LicenseTemplate("agpl", "Affero General Public License"),
    LicenseTemplate("apache-2.0", "Apache License, Version 2.0"),
    LicenseTemplate(
        "apache-2.0",
        "you may not use this file except in compliance with the License. "
        "You may obtain a copy of the License at",
        0.7,
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, "
        "are permitted provided that the following conditions are met",
        0.6,
    ),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
    LicenseTemplate("cc-by-nd", "CC BY-ND"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc0", "CC0 1.0 Universal"),
    LicenseTemplate(
        "creative-commons", "licensed under a Creative Commons Attribution", 0.8
    ),
    LicenseTemplate("gpl-2.0", "GNU General Public License, version 2"),
    LicenseTemplate("gpl-3.0", "GNU General Public License, version 3"),
    LicenseTemplate(
        "gnu-notice",
        "This program is free software: you can redistribute it and/or modify it under the "
        "terms of the GNU General Public License as published by the Free Software Foundation",
        0.6,
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose "
        "with or without fee is hereby granted",
        0.6,
    ),
    LicenseTemplate("lgpl", "Lesser General Public License"),
    LicenseTemplate("mit", "the MIT License"),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
        0.6,
    ),
    LicenseTemplate(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        0.7,
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        0.7,
    ),
)


def find_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = KEY_PHRASES + NOTICES,
    gram_words: int = 3,
    max_drift: int = 4,
) -> DataFrame:
    """Return one (doc_id, n_words, notices) row for each (doc_id, text) input row.

    notices holds (first_word, template, label, n_words, share) for every template match, sorted by
    those fields; word and template indices are zero-based. Texts are tokenized on ASCII punctuation,
    whitespace and control characters, with A-Z lowercased. Templates that allow partial matches
    tolerate up to `max_drift` inserted or deleted words at a time.

    Null and empty texts have no words, and texts are never truncated. Duplicate rows and rows with
    a null or duplicate doc_id each get the result for their own text. Empty input returns no rows,
    and other columns are ignored.
    """
    template_ngrams = _build_template_ngrams(documents, templates, gram_words)
    can_broadcast = (
        sum(len(template.text.encode()) for template in templates) <= BROADCAST_BYTES
    )
    texts = select_hashed_texts(documents)
    matches = _match_ngrams(
        texts,
        template_ngrams.hint("broadcast" if can_broadcast else "shuffle_hash"),
        gram_words,
    )
    spans = _filter_by_coverage(_merge_diagonals(matches, max_drift))

    is_sentinel = col("wording.template") == _END_TEMPLATE
    notice = struct(
        "first_word", "wording.template", "wording.label", "n_words", "share"
    )
    document_notices = spans.groupBy("document").agg(
        F.max(when(is_sentinel, col("first_word"))).cast("long").alias("n_words"),
        sort_array(collect_list(when(~is_sentinel, notice))).alias("notices"),
        explode(sequence(lit(1), F.max(when(is_sentinel, col("n_votes"))))).alias(
            "copy"
        ),
    )
    return document_notices.select("document.doc_id", "n_words", "notices")


def _explode_ngrams(
    tokenized: DataFrame, ngram_size: int, position_col: str
) -> DataFrame:
    """Explode `words` into one row per position, with `gram` null-padded past the last word."""
    shifted_slices = ", ".join(
        f"slice(words, {k + 1}, size(words))" for k in range(ngram_size)
    )
    exploded = tokenized.selectExpr(
        "*", f"posexplode(arrays_zip({shifted_slices})) AS ({position_col}, gram)"
    )
    return exploded.drop("words")


def _ngram_prefix_sql(prefix_length: int) -> str:
    return ", ".join(f"gram.`{k}`" for k in range(prefix_length))


def _build_template_ngrams(
    documents: DataFrame, templates: Sequence[LicenseTemplate], ngram_size: int
) -> DataFrame:
    """Build all template n-grams. A template of fewer than `ngram_size` words yields one shorter n-gram."""
    template_array = literal_array(
        (
            template._asdict() | {"template": index}
            for index, template in enumerate(templates)
        ),
        "struct<template: int, label: string, text: string, min_share: double>",
    )
    template_rows = documents.sparkSession.range(1, numPartitions=1).select(
        inline(template_array)
    )
    tokenized = template_rows.withColumn(
        "words", regexp_extract_all(lower_ascii("text"), lit(WORD_PATTERN), 0)
    )
    sentinel = documents.sparkSession.range(1, numPartitions=1).selectExpr(
        f"{_END_TEMPLATE} AS template",
        "1D AS min_share",
        f"array('{_END_MARK}') AS words",
    )
    with_metadata = tokenized.unionByName(
        sentinel, allowMissingColumns=True
    ).selectExpr(
        "struct(template, label, min_share, size(words) AS n_words) AS wording",
        f"least(size(words), {ngram_size}) AS gram_size",
        "words",
    )
    prefix_hashes = ", ".join(
        f"xxhash64({_ngram_prefix_sql(size + 1)})" for size in range(ngram_size)
    )
    ngrams = _explode_ngrams(with_metadata, ngram_size, "place").filter(
        "place + gram_size <= wording.n_words"
    )
    return ngrams.selectExpr(
        "wording",
        "gram_size",
        "place",
        f"array({prefix_hashes})[gram_size - 1] AS gram_hash",
        f"array_compact(array({_ngram_prefix_sql(ngram_size)})) AS spelling",
    )


def _match_ngrams(
    texts: DataFrame, template_ngrams: DataFrame, ngram_size: int
) -> DataFrame:
    """Join document and template n-grams by hash, then compare their words to rule out collisions."""
    license_ngrams = template_ngrams.filter(col("wording.template") != _END_TEMPLATE)
    sizes = sorted(
        row.gram_size for row in license_ngrams.select("gram_size").distinct().collect()
    ) or [1]
    words = regexp_extract_all(lower_ascii(nvl("text", lit(""))), lit(WORD_PATTERN), 0)
    tokenized = texts.select(
        struct("doc_id", "text_hash").alias("document"),
        array_append(words, _END_MARK).alias("words"),
    )
    prefix_hashes = ", ".join(f"xxhash64({_ngram_prefix_sql(size)})" for size in sizes)
    document_ngrams = _explode_ngrams(tokenized, ngram_size, "position").selectExpr(
        "*", f"posexplode(array({prefix_hashes})) AS (probe, gram_hash)"
    )
    matches = document_ngrams.join(template_ngrams, "gram_hash")
    deduplicated = matches.filter(f"probe = 0 OR wording.template != {_END_TEMPLATE}")
    return deduplicated.filter(
        f"slice(array({_ngram_prefix_sql(ngram_size)}), 1, gram_size) = spelling"
    )


def _merge_diagonals(matches: DataFrame, max_drift: int) -> DataFrame:
    """Merge nearby diagonals into bands, returning one row per band with its matched word positions."""
    diagonal = expr("position - place AS diagonal")
    diagonal_votes = matches.groupBy("document", "wording", diagonal).agg(
        expr("flatten(collect_set(sequence(place, place + gram_size - 1))) AS covered"),
        expr("count(*) AS n_votes"),
    )
    window = Window.partitionBy("document", "wording").orderBy("diagonal")
    allowed_drift = expr(
        f"least({max_drift}, floor(wording.n_words * (1 - wording.min_share)))"
    )
    is_band_start = col("diagonal") - lag("diagonal").over(window) > allowed_drift
    banded = diagonal_votes.withColumn("opens", is_band_start).withColumn(
        "band", count_if("opens").over(window)
    )
    return banded.groupBy("document", "wording", "band").agg(
        expr("array_distinct(flatten(collect_list(covered))) AS of_template"),
        expr(
            "flatten(collect_list(transform(covered, at -> at + diagonal))) AS of_text"
        ),
        expr("sum(n_votes) AS n_votes"),
    )


def _filter_by_coverage(bands: DataFrame) -> DataFrame:
    """Keep bands whose matches cover at least `min_share` of both the template and their text span."""
    spans = bands.selectExpr(
        "document",
        "wording",
        "n_votes",
        "array_min(of_text) AS first_word",
        "array_max(of_text) - array_min(of_text) + 1 AS n_words",
        "least(size(of_template), size(array_distinct(of_text))) AS n_matched",
    )
    with_coverage = spans.withColumn(
        "share", expr("n_matched / greatest(n_words, wording.n_words)")
    )
    return with_coverage.filter("share >= wording.min_share")
