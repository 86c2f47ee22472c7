"""Compare the operators with brute-force results, exercising the code paths for large, skewed tables."""

import random
import statistics
from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, desc, lit, spark_partition_id

from playledger import settings
from playledger.operators import aggregates, checks, intervals, joins, keys, timeline
from playledger.operators.components import connected_components
from playledger.operators.quantiles import exact_quantiles
from playledger.operators.skew import detect_hot_keys
from tests.support import rows

NOON = datetime(2024, 3, 9, 12)


def generate_skewed_keys(seed, count, hot_keys):
    rng = random.Random(seed)
    return [
        rng.choice(hot_keys) if rng.random() < 0.4 else rng.randrange(2, 90)
        for _ in range(count)
    ]


def test_hot_keys_include_null_and_exclude_rare_keys(strained):
    df = strained.createDataFrame(
        [(key,) for key in [1] * 50 + [None] * 50 + list(range(2, 90))], "key long"
    )
    assert rows(df.filter(detect_hot_keys(df, ["key"])).distinct()) == [(1,), (None,)]
    assert detect_hot_keys(df.distinct(), ["key"]) is None


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(strained, how):
    left = strained.createDataFrame(
        list(enumerate(generate_skewed_keys(1, 300, [0, 1, None]))), "n long, key long"
    )
    right = strained.createDataFrame(
        [(key, str(key)) for key in (None, 1, 1, *range(2, 50))],
        "key long, text string",
    )
    joined_df = joins.join_skewed(left, right, ["key"], how)
    assert rows(joined_df) == rows(
        left.join(right, "key", how).select(*joined_df.columns)
    )


@pytest.mark.parametrize("types", [("bigint", "int"), ("smallint", "decimal(9,1)")])
@pytest.mark.parametrize("join", [joins.join_skewed, joins.join_many])
def test_salted_join_matches_unsalted_join_with_mixed_key_types(strained, join, types):
    left, right = (
        strained.createDataFrame(
            list(enumerate(generate_skewed_keys(1, 100, [0, 1]))),
            f"{name} long, key long",
        ).withColumn("key", col("key").cast(key_type))
        for name, key_type in zip("ab", types)
    )
    assert rows(join(left, right, ["key"]).drop("key")) == rows(
        left.join(right, "key").drop("key")
    )


@pytest.mark.parametrize("identical, partitions", [(True, 64), (False, 1)])
def test_salted_join_distributes_hot_key_across_partitions(
    spark, identical, partitions
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    left = session.range(160_000, numPartitions=partitions).withColumn(
        "key", col("id") * 0
    )
    joined_df = joins.join_skewed(
        left.drop("id") if identical else left, session.range(10).toDF("key"), ["key"]
    )
    assert (
        max(
            count
            for _, count in joined_df.groupBy(spark_partition_id()).count().collect()
        )
        <= 50_000
    )


@pytest.mark.parametrize("hot_right", [[0, 1, None], [95], list(range(100, 400))])
def test_null_safe_left_join_fans_out_and_matches_null_keys(strained, hot_right):
    left = list(enumerate(generate_skewed_keys(2, 120, [1, 96, None])))
    right = list(enumerate(generate_skewed_keys(3, 90, hot_right)))
    joined_df = joins.join_left_null_safe(
        strained.createDataFrame(left, "n long, key long"),
        strained.createDataFrame(right, "m long, key long"),
        "key",
    )
    expected = [
        (n, key, m)
        for n, key in left
        for m in [m for m, right_key in right if right_key == key] or [None]
    ]
    assert rows(joined_df) == rows(expected)


def test_join_suffixes_overlapping_columns(spark):
    df = spark.createDataFrame([(1, "a")], "key long, email string")
    joined_df = joins.join_left_suffixed(df, df, "key", ("_left", "_right"))
    assert joined_df.columns == ["key", "email_left", "email_right"]


def test_oversized_lookup_is_not_broadcast(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(settings.LOOKUP_BYTES, 1)
    lookup_df = session.createDataFrame(
        [("a", "A"), ("a", "A"), (None, "?")], "code string, text string"
    )
    fact_df = session.createDataFrame([("a",), ("b",), (None,)], "code string")
    joined_df = joins.lookup_code(fact_df, lookup_df, "code", text=col("text"))
    assert rows(joined_df) == [("a", "A"), ("b", None), (None, None)]
    assert "Broadcast" not in joined_df._jdf.queryExecution().executedPlan().toString()


def test_missing_keys_are_deduplicated_but_orphan_rows_are_not(spark):
    child_df = spark.createDataFrame([(1,), (9,), (9,), (None,)], "key long")
    parent_df = spark.createDataFrame([(1,), (1,)], "key long")
    assert rows(keys.except_keys(child_df, parent_df, "key")) == [(9,)]
    assert rows(keys.union_keys([child_df, parent_df, spark.range(3)], "key")) == [
        (1,),
        (9,),
    ]
    assert rows(joins.join_orphan_rows(child_df, parent_df, "key")) == [
        (9,),
        (9,),
        (None,),
    ]


def test_rules_detect_violations_and_skip_missing_columns(spark):
    child_df = spark.createDataFrame(
        [(1, 1, 1), (9, 1, None), (9, 2, 1), (None, 1, 2)], "key long, a long, b long"
    )
    tables = {
        "child": child_df,
        "parent": spark.range(2).toDF("key"),
        "empty": child_df.limit(0),
    }
    rules = [
        checks.NotNull("child", "key"),
        checks.NotNull("child", "absent"),
        checks.ForeignKey("child", "parent", "key"),
        checks.DateOrder("child", "a", "b"),
        checks.NotNull("empty", "key"),
    ]
    assert rows(checks.run_checks(tables, rules)) == [
        (1, "child: key not null", "FAIL", "null_count=1"),
        (
            2,
            "FK child -> parent: key in child exists in parent key",
            "FAIL",
            "missing_keys_count=1",
        ),
        (3, "child: a <= b", "FAIL", "violations=1"),
        (4, "empty: key not null", "PASS", "null_count=0"),
    ]


def test_check_with_null_status_counts_as_failed(spark):
    report_df = spark.createDataFrame([("PASS",), ("FAIL",), (None,)], "status string")
    assert rows(checks.failed_checks(report_df)) == [("FAIL",), (None,)]


@pytest.mark.parametrize("size", [3, 1200])
def test_top_rows_per_group(spark, size):
    df = spark.range(5000).withColumn("odd", col("id") % 2)
    top_df = aggregates.top_per_group(df, ["odd"], [desc("id")], size)
    assert rows(top_df) == rows(
        [(4998 + odd - 2 * n, odd, n + 1) for odd in (0, 1) for n in range(size)]
    )


@pytest.mark.parametrize("cut", [False, True])
def test_timeline_measures_match_brute_force(spark, cut):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 40)
    rng = random.Random(5)
    times = [*range(35), *range(50, 85), *range(150, 200)]
    data = [
        (rng.choice([1, 1, 2, 3]), ts, rng.choice([None, rng.randrange(-3, 30)]))
        for ts in times
    ]
    df = session.createDataFrame(data, "key long, at long, value long")
    result = timeline.Timeline.of(
        df, ["key"], ["at"], col("key") < 3 if cut else None
    ).measure(
        last=timeline.last_before("value"),
        following=timeline.next_value("at"),
        highest=timeline.max_before("value"),
        so_far=timeline.sum_before("value"),
        total=timeline.sum_over_key("value"),
    )
    expected = []
    for key, ts, value in data:
        values = [(t, v) for k, t, v in data if k == key and v is not None]
        prior = [v for t, v in values if t < ts]
        next_ts = min((t for k, t, _ in data if k == key and t > ts), default=None)
        measures = (
            (prior or [None])[-1],
            next_ts,
            max(prior, default=None),
            sum(prior),
            sum(v for _, v in values),
        )
        expected.append((key, ts, value, *measures))
    assert rows(result.rows) == rows(expected)


def test_timeline_distributes_hot_key_evenly(strained):
    df = strained.range(40_000).withColumn("key", lit(1))
    result = timeline.Timeline.of(df, ["key"], ["id"], detect_hot_keys(df, ["key"]))
    result = result.measure(before=timeline.sum_before(lit(1))).rows
    assert result.filter(col("before") != col("id")).isEmpty()
    row_counts = Counter(
        partition_id
        for partition_id, _ in result.select(spark_partition_id(), "before").collect()
    )
    assert max(row_counts.values()) < 15_000


def test_as_of_join_matches_highest_priority_active_interval(strained):
    rng = random.Random(11)
    steps = [
        timedelta(microseconds=1),
        timedelta(minutes=20),
        timedelta(days=3),
        timedelta(days=4000),
    ]
    timestamps = [NOON + rng.randrange(-6, 7) * rng.choice(steps) for _ in range(60)]
    interval_rows = [
        (rng.choice([1, 1, 1, 2, 3]), *rng.choices(timestamps, k=2), priority)
        for priority in range(120)
    ]
    events = [
        (key, ts + n * steps[0])
        for key in (1, 2, 4, None)
        for ts in timestamps
        for n in (-1, 0)
    ]
    changes_df = intervals.top_priority_changes(
        strained.createDataFrame(
            interval_rows,
            "key long, start timestamp_ntz, end timestamp_ntz, priority long",
        ),
        "key",
    )
    events_df = strained.createDataFrame(events, "key long, at timestamp_ntz")
    joined_df = intervals.join_as_of(
        events_df, changes_df, "key", "at", hot=detect_hot_keys(changes_df, ["key"])
    )
    assert rows(joined_df) == rows(
        [
            (
                key,
                ts,
                max(
                    (
                        p
                        for k, start, end, p in interval_rows
                        if k == key and start <= ts < end
                    ),
                    default=None,
                ),
            )
            for key, ts in events
        ]
    )


def test_quantiles_are_exact_for_extreme_values(spark):
    rng = random.Random(13)
    groups = {
        "small": rng.choices(range(-5, 20), k=102),
        "huge": [-(2**63), *range(2**63 - 6, 2**63)],
    }
    df = spark.createDataFrame(
        [(name, n) for name, values in groups.items() for n in values],
        "name string, n long",
    )
    quantiles_df = exact_quantiles(
        df, ["name"], "n", {f"q{n}": Decimal(n) / 4 for n in (1, 2, 3)}
    )
    assert rows(quantiles_df) == rows(
        [
            (name, *statistics.quantiles(map(Fraction, values), method="inclusive"))
            for name, values in groups.items()
        ]
    )


def test_connected_components_of_chain_star_and_pair_graphs(spark):
    chain = random.Random(17).sample(range(1000), 150)
    edges = [*zip(chain, chain[1:]), *((-1, leaf) for leaf in range(1000, 1100))]
    edges += [(2000, 2001), (2001, 2000), (5000, 5000)]
    labels = dict(
        connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    )
    assert all(labels[a] == labels[b] for a, b in edges if a != b)
    assert sorted(Counter(labels.values()).values()) == [2, 101, 150]
