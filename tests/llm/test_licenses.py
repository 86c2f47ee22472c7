import re
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql.functions import count, count_distinct, spark_partition_id

from playledger.llm import licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    split_normalized_words,
    generate_text,
)


def reference_scan(text, templates, phrases, min_percent, block_words):
    words = split_normalized_words(text)
    bigrams = list(pairwise(words))
    phrase_matches = [
        (start, label)
        for label, phrase in phrases
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    template_matches = []
    for start in range(0, len(bigrams), block_words // 2):
        for template_id, (label, template) in enumerate(templates):
            template_bigrams = set(pairwise(split_normalized_words(template)))
            overlap = len(template_bigrams & set(bigrams[start : start + block_words]))
            if 100 * overlap >= min_percent * len(template_bigrams):
                template_matches.append(
                    (start, template_id, label, overlap / len(template_bigrams))
                )
    return len(words), sorted(phrase_matches), template_matches


@pytest.mark.parametrize("min_percent", [50, 85, 100])
def test_filtered_join_matches_brute_force(spark, min_percent):
    rng = Random(min_percent)

    def make_random_text(num_words):
        return " ".join(rng.choices("abcdeÉ", [9, 5, 3, 2, 1, 1], k=num_words))

    templates = [
        (f"label-{template_id % 4}", make_random_text(rng.randint(2, 14)))
        for template_id in range(12)
    ]
    phrases = [("overlapping", "a a a"), ("short", "b c"), ("same start", "b c a")]
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        *(make_random_text(rng.randrange(90)).replace("a ", "A, ") for _ in range(40)),
    ]
    rows = by_id(
        licenses.scan_licenses(
            documents(spark, texts), templates, phrases, min_percent, block_words=24
        )
    )
    actual = [
        (row.n_words, list(map(tuple, row.places)), list(map(tuple, row.matches)))
        for row in rows
    ]
    assert actual == [
        reference_scan(text, templates, phrases, min_percent, 24) for text in texts
    ]
    assert any(matches for _, _, matches in actual)


def test_labels_common_license_notices_without_python_udfs(spark, tmp_path):
    reworded = licenses.TEMPLATES[1][1].replace("any person", "any\n * individual")
    notices = {
        "Licensed under CC BY-NC 4.0.": ["cc-by-nc"],
        "Licensed under CC BY 4.0.": ["cc-by"],
        "the GNU Lesser General Public License, version 3": ["lgpl"],
        "Released under the zlib license. We reserved all the rights.": [],
        f"{generate_text(1, 120)} {reworded} {generate_text(2, 50)}": ["mit"],
        EDGE_CASE_TEXTS[-1]
        + "ALL RIGHTS RESERVED; Apache License, Version 2": [
            "all-rights-reserved",
            "apache-2",
        ],
    }
    documents(spark, notices).write.parquet(str(tmp_path / "documents"))
    result_df = licenses.scan_licenses(spark.read.parquet(str(tmp_path / "documents")))
    rows = by_id(result_df)
    assert [row.labels for row in rows] == list(notices.values())
    assert rows[3].score == 0 and 0.85 <= rows[4].score < 1 == rows[5].score
    assert not re.search(
        "Python|Arrow|Pandas|RDD|Cartesian|NestedLoop",
        result_df._jdf.queryExecution().toString(),
    )


def test_long_templates_match_at_any_offset_without_short_template_false_positives(
    spark,
):
    # Synthetic licenses with no repeated words.
    long_templates = [
        (f"long-{size}", " ".join(f"term{size}x{i}" for i in range(size)))
        for size in (100, 130, 700)
    ]
    padded_templates = [
        (label, "filler " * offset + text)
        for label, text in long_templates
        for offset in (0, 40, 63, 127, 1023)
    ]
    texts = [
        *(text for _, text in padded_templates),
        "all rights " + "filler " * 200 + "rights reserved",
    ]
    rows = by_id(
        licenses.scan_licenses(
            documents(spark, texts), [*long_templates, ("short", "All rights reserved")]
        )
    )
    assert [(row.labels, row.score) for row in rows] == [
        *(([label], 1) for label, _ in padded_templates),
        ([], 0),
    ]


def test_heavily_duplicated_rows_are_spread_across_partitions(strained):
    rows = [(1, "All rights reserved")] * 400 + [(None, None)] * 400 + [(2, "CC BY-SA")]
    result_df = licenses.scan_licenses(
        strained.createDataFrame(rows, "doc_id bigint, text string").repartition(8)
    )
    task_count = count_distinct("task").alias("tasks")
    counts_df = (
        result_df.withColumn("task", spark_partition_id())
        .groupBy("labels")
        .agg(count("*").alias("rows"), task_count)
    )
    summary = [
        (row.labels, row.rows, row.tasks > 1) for row in by_id(counts_df, "labels")
    ]
    assert summary == [
        ([], 400, True),
        (["all-rights-reserved"], 400, True),
        (["cc-by-sa"], 1, False),
    ]
