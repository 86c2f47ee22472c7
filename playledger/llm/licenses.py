"""Detect license notices in documents with an exact set-similarity join, using only built-in Spark functions.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Tokens are word
bigrams, so that "CC BY 4.0" is not contained in "CC BY-NC 4.0". Texts are split into blocks with 50%
overlap, and a block matches a template if it contains enough of the template's tokens.

The texts are scanned once to build a small positional index that all later steps use. Only tokens that
appear in a template or phrase are indexed, since no other token can contribute to an overlap.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_max,
    array_union,
    arrays_zip,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    greatest,
    lit,
    log2,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from playledger.llm.text import lower_ascii
from playledger.operators.joins import join_skewed
from playledger.sources.scratch import materialize

MIN_PERCENT = 85
BLOCK_WORDS = 128
# Templates and phrases are broadcast, so their total length is limited.
MAX_CATALOG_CHARACTERS = 4 << 20

# (label, text) pairs for phrases that are sufficient on their own to identify a license.
PHRASES = (
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
)

# (label, text) pairs for the notices and opening sentences of widely used public licenses.
TEMPLATES = (
    ("mit", "released under the MIT License"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    ("apache-2", "Licensed under the Apache License, Version 2.0"),
    ("apache-2", "SPDX-License-Identifier: Apache-2.0"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
    ),
    ("gpl-2", "GNU General Public License, version 2"),
    ("gpl-3", "GNU General Public License, version 3"),
    (
        "gpl",
        "free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation",
    ),
    ("lgpl", "GNU Lesser General Public License"),
    ("agpl", "GNU Affero General Public License"),
    ("mpl-2", "subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc-by", "CC BY 4.0"),
    ("cc-by", "Creative Commons Attribution 4.0 International"),
    ("cc-by-sa", "CC BY-SA"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("cc-by-nc", "CC BY-NC"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc-by-nd", "CC BY-ND"),
    ("cc0", "CC0 1.0 Universal"),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    ("all-rights-reserved", "All rights reserved"),
)

Catalog = Sequence[tuple[str, str]]

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# The text hash distinguishes rows that share an id but have different texts.
_DOCUMENT_KEY = ["doc_id", "text_hash"]


def scan_licenses(
    documents: DataFrame,
    templates: Catalog = TEMPLATES,
    phrases: Catalog = PHRASES,
    min_percent: int = MIN_PERCENT,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``places``, ``matches``, ``labels`` and ``score`` for each document.

    ``places`` lists the start position (``word``) and ``label`` of every exact phrase match.
    ``matches`` lists the start position (``word``), ``template`` index, ``label`` and ``containment`` of every
    block that contains at least ``min_percent`` of a template's tokens. A template's block size starts at
    ``block_words`` and doubles until a notice of that length fits in one block at any offset. ``labels`` is the
    sorted union of the labels in both lists. ``score`` is the highest containment, 1 if a phrase matches and
    0 if nothing does. Templates and phrases must have at least two words.

    Null and empty texts have no words and no matches. Texts are never truncated, and tied templates are
    all listed. All rows are preserved, including duplicates and rows with a null id. Other columns are
    dropped, and empty input returns no rows.
    """
    if sum(len(text) for _, text in (*templates, *phrases)) > MAX_CATALOG_CHARACTERS:
        raise ValueError(
            f"Scan for at most {MAX_CATALOG_CHARACTERS} characters of templates at a time"
        )
    templates, phrases = _build_catalog(
        documents.sparkSession, templates
    ), _build_catalog(documents.sparkSession, phrases)
    vocabulary = (
        templates.union(phrases).select(explode("tokens").alias("token")).distinct()
    )
    index = materialize(_build_positional_index(documents, vocabulary))
    occurrences = (
        index.filter(col("token").isNotNull())
        .select(*_DOCUMENT_KEY, "word", "token")
        .distinct()
    )

    phrase_matches = _find_phrase_matches(occurrences, phrases).select(
        *_DOCUMENT_KEY, struct("word", "label").alias("place")
    )
    template_matches = _containment_join(
        occurrences, templates, min_percent, block_words
    ).select(
        *_DOCUMENT_KEY,
        struct("word", "template", "label", "containment").alias("match"),
    )
    findings = (
        phrase_matches.unionByName(template_matches, allowMissingColumns=True)
        .groupBy(struct(*_DOCUMENT_KEY).alias("document"))
        .agg(
            collect_list("place").alias("places"),
            collect_list("match").alias("matches"),
        )
    )
    document_rows = index.filter(col("word") == 0).select(
        struct(*_DOCUMENT_KEY).alias("document"), "doc_id", "n_words"
    )
    match_columns = [
        sort_array(coalesce(name, array())).alias(name)
        for name in ("places", "matches")
    ]
    return (
        join_skewed(document_rows, findings, ["document"], "left")
        .select("doc_id", "n_words", *match_columns)
        .withColumn("labels", sort_array(array_union("places.label", "matches.label")))
        .withColumn(
            "score",
            greatest(
                (size("places") > 0).cast("double"), array_max("matches.containment")
            ),
        )
    )


def _extract_words(text_col: str) -> Column:
    return regexp_extract_all(
        lower_ascii(coalesce(text_col, lit(""))), lit(_WORD_PATTERN), 0
    )


def _to_bigrams(words_col: str) -> Column:
    """Pair each word (``this``) with the following word (``next``), which is null for the last word."""
    return arrays_zip(
        col(words_col).alias("this"),
        F.slice(words_col, 2, size(words_col)).alias("next"),
    )


def _bigram_token(pair: Column) -> Column:
    return concat(pair["this"], lit(" "), pair["next"])


def _build_catalog(spark: SparkSession, entries: Catalog) -> DataFrame:
    """Build a DataFrame with each entry's index (``entry``), ``label`` and ``tokens`` in text order."""
    labels, texts = ([entry[field] for entry in entries] for field in (0, 1))
    columns = (
        lit(labels).cast("array<string>").alias("label"),
        lit(texts).cast("array<string>").alias("text"),
    )
    rows = spark.range(0, 1, 1, 1).select(
        posexplode(arrays_zip(*columns)).alias("entry", "row")
    )
    with_words = rows.select(
        "entry", "row.label", _extract_words("row.text").alias("words")
    )
    tokens = array_compact(transform(_to_bigrams("words"), _bigram_token))
    return with_words.select("entry", "label", tokens.alias("tokens"))


def _build_positional_index(documents: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return a row for each position (``word``) of a vocabulary ``token``, and for position 0 of every document."""
    with_words = documents.select(
        "doc_id",
        xxhash64("text").alias("text_hash"),
        _extract_words("text").alias("words"),
    )
    with_bigrams = with_words.withColumns(
        {"n_words": size("words").cast("bigint"), "pairs": _to_bigrams("words")}
    )
    bigrams = with_bigrams.select(
        *_DOCUMENT_KEY, "n_words", posexplode_outer("pairs").alias("word", "pair")
    )
    joined = bigrams.join(
        broadcast(vocabulary), _bigram_token(col("pair")) == col("token"), "left"
    )
    positions = joined.select(
        *_DOCUMENT_KEY,
        "n_words",
        coalesce("word", lit(0)).cast("bigint").alias("word"),
        "token",
    )
    return positions.filter(col("token").isNotNull() | (col("word") == 0))


def _find_phrase_matches(occurrences: DataFrame, phrases: DataFrame) -> DataFrame:
    """Find the start positions where every token of a phrase occurs at its expected offset."""
    with_size = phrases.withColumn("size", size("tokens"))
    phrase_tokens = with_size.select(
        "entry", "label", "size", posexplode("tokens").alias("step", "token")
    )
    candidates = occurrences.join(broadcast(phrase_tokens), "token").withColumn(
        "word", col("word") - col("step")
    )
    return (
        candidates.groupBy(*_DOCUMENT_KEY, "word", "entry", "label", "size")
        .count()
        .filter(col("count") == col("size"))
    )


def _containment_join(
    occurrences: DataFrame, templates: DataFrame, min_percent: int, block_words: int
) -> DataFrame:
    """Find the block-template pairs that meet the overlap threshold (Xiao, Wang, Lin and Yu, "PPJoin", WWW 2008).

    Tokens on both sides are sorted by ascending corpus frequency. A pair can reach the ``needed`` overlap
    only if each side has at least that many tokens from the first common token onward.
    """
    with_stride = templates.withColumn(
        "stride", _stride(size("tokens"), block_words // 2)
    )
    template_tokens = with_stride.select(
        "entry", "label", "stride", explode("tokens").alias("token")
    )
    ranks = broadcast(materialize(_rank_by_frequency(template_tokens, occurrences)))
    rank_set = sort_array(collect_set("rank"))

    ranked_tokens = template_tokens.join(ranks, "token")
    template_sets = ranked_tokens.groupBy("entry", "label", "stride").agg(
        rank_set.alias("wanted")
    )
    template_sets = template_sets.withColumn(
        "needed", ceil(size("wanted") * min_percent / 100).cast("int")
    )
    prefix = F.slice("wanted", 1, size("wanted") - col("needed") + 1)
    prefixes = template_sets.select(
        "entry", "stride", "needed", explode(prefix).alias("rank")
    )

    stride = col("stride")
    last_block_start = col("word") - col("word") % stride
    block_starts = array_distinct(
        array(greatest(last_block_start - stride, lit(0)), last_block_start)
    )
    token_lookup = broadcast(ranked_tokens.select("token", "rank", "stride").distinct())
    block_tokens = occurrences.join(token_lookup, "token").select(
        *_DOCUMENT_KEY, "stride", "rank", explode(block_starts).alias("word")
    )
    blocks = block_tokens.groupBy(*_DOCUMENT_KEY, "stride", "word").agg(
        rank_set.alias("held")
    )

    candidates = (
        blocks.select("*", posexplode("held").alias("position", "rank"))
        .join(broadcast(prefixes), ["stride", "rank"])  # Prefix filter.
        .filter(size("held") >= col("needed"))  # Length filter.
        .filter(size("held") - col("position") >= col("needed"))  # Positional filter.
    )
    joined = candidates.join(broadcast(template_sets.drop("stride", "needed")), "entry")
    overlap = array_intersect("held", "wanted")
    # A pair can match on several tokens; deduplicate by keeping the row for its first common token.
    return joined.filter(
        (overlap[0] == col("rank")) & (size(overlap) >= col("needed"))
    ).select(
        *_DOCUMENT_KEY,
        "word",
        col("entry").alias("template"),
        "label",
        (size(overlap) / size("wanted")).alias("containment"),
    )


def _stride(n_tokens: Column, min_stride: int) -> Column:
    """Return half of a template's block size. Any ``stride + 1`` consecutive tokens fit in one block."""
    doublings = ceil(log2(greatest((n_tokens - 1) / min_stride, lit(1))))
    return (min_stride * F.pow(2, doublings)).cast("bigint")


def _rank_by_frequency(template_tokens: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Rank tokens by ascending frequency. The unpartitioned window is bounded by the catalog's token count."""
    frequencies = (
        occurrences.select("token")
        .union(template_tokens.select("token"))
        .groupBy("token")
        .count()
    )
    return frequencies.select(
        "token", row_number().over(Window.orderBy("count", "token")).alias("rank")
    )
