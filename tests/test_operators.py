"""Tests for the generic operators, checked against brute-force reference results."""

import random
import re
from collections import Counter
from decimal import Decimal
from itertools import accumulate, groupby, product

import pytest
from pyspark.sql import functions as F

from storefeed.operators import joins, spreading
from storefeed.operators.clusters import cluster_items
from storefeed.operators.joins import (
    join_lookup,
    join_salted,
    except_distinct,
    prepare_for_skew_join,
    with_group_aggregates,
)
from storefeed.operators.ordering import (
    assign_chunks_to_tasks,
    compute_quantile_bounds,
    aggregate_with_row_numbers,
    add_row_numbers,
    add_running_totals,
)
from storefeed.operators.similarity import find_candidate_pairs, find_similar_pairs
from storefeed.session import session_setting
from tests.brute_force import edit_distance
from tests.comparing import nulls_first, get_physical_plan, values


def largest_file_fraction(df):
    """Return the fraction of a materialized DataFrame's rows stored in its largest file."""
    counts = values(
        df.sparkSession.read.parquet(*df.inputFiles()).groupBy("_slice").count(),
        "count",
    )
    return max(counts) / sum(counts)


@pytest.fixture
def no_broadcast(spark):
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield


@pytest.fixture
def triples():
    rng = random.Random(3)
    labels = [None, "", "10", "9", "a", "B", "￮", "\U0001f34e"]
    return [
        (rng.choice([None, 1, 1, 1, 2, 3]), rng.choice(labels), rng.randrange(60))
        for _ in range(3000)
    ]


@pytest.mark.parametrize("partitions", [1, 7])
def test_row_numbers_follow_sort_order_within_each_group(spark, triples, partitions):
    df = spark.createDataFrame(triples, "team int, label string, tie int").repartition(
        partitions
    )
    teams = groupby(sorted(triples, key=nulls_first), lambda row: row[0])
    expected = [
        (*row, row_number)
        for _, team in teams
        for row_number, row in enumerate(team, 1)
    ]
    assert values(add_row_numbers(df, ["label"], within=["team"])) == expected


def test_row_numbering_distributes_identical_rows_across_tasks(spark):
    duplicates_df = spark.range(0, 80_000, numPartitions=16).select(
        F.lit("same").alias("label")
    )
    numbered_df = add_row_numbers(duplicates_df, ["label"])
    assert values(numbered_df, "RowNum") == list(range(1, 80_001))
    assert largest_file_fraction(numbered_df) < 0.3


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_groups_are_aggregated_and_numbered_in_key_order(spark, triples, adaptive):
    df = spark.createDataFrame(triples, "team int, label string, tie int")
    with session_setting(spark, "spark.sql.adaptive.enabled", adaptive):
        numbered_df = aggregate_with_row_numbers(
            df, ["label", "tie"], [F.count("*").alias("copies")], within=["team"]
        )
    counts = Counter(triples)
    teams = groupby(sorted(counts, key=nulls_first), lambda row: row[0])
    assert values(numbered_df) == [
        (*row, counts[row], n) for _, team in teams for n, row in enumerate(team, 1)
    ]
    assert largest_file_fraction(numbered_df) < 0.5


def test_running_totals_are_exact_across_partitions(spark):
    amounts = [None if n % 7 == 0 else n + Decimal("0.0000000001") for n in range(2000)]
    df = spark.createDataFrame(
        enumerate(amounts), "position int, amount decimal(28,10)"
    )
    totals_df = add_running_totals(df, [F.desc("position")], ["amount"])
    expected = list(accumulate(amount or 0 for amount in reversed(amounts)))[::-1]
    assert values(totals_df, "position", "running_amount", "total_amount") == [
        (position, running_total, expected[0])
        for position, running_total in enumerate(expected)
    ]


def test_quantile_bounds_are_exact_and_repeat_hot_keys(spark):
    counts = {-5: 1, 1: 50, 2: 3, 3: 16, 2**62 + 1: 30}
    keys = sorted(Counter(counts).elements())
    bounds_df = compute_quantile_bounds(
        spark.createDataFrame(counts.items(), "id long, row_count long"),
        "id",
        slices=10,
    )
    assert values(bounds_df) == [
        (decile, 100, keys[10 * decile - 1]) for decile in range(1, 10)
    ]


def test_group_aggregates_match_window_functions(spark, triples):
    df = spark.createDataFrame(triples, "team int, label string, tie int")
    actual_df = with_group_aggregates(
        df, ["team"], "tie", {"ties": (F.sum, "tie"), "first": (F.min, "label")}
    )
    expected_df = df.selectExpr(
        "*", "sum(tie) OVER (PARTITION BY team)", "min(label) OVER (PARTITION BY team)"
    )
    assert values(actual_df) == values(expected_df)


def test_except_distinct_is_null_safe_and_removes_duplicates(spark):
    df = spark.createDataFrame(
        [(1, None), (1, None), (2, None), (2, None), (2, 2)], "a int, b int"
    )
    assert values(except_distinct(df, df.filter("a = 1"))) == [(2, None), (2, 2)]


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 0 and a third have a null key."""
    key = F.expr("CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 500 END")
    return spark.range(0, 9000, numPartitions=24).withColumn("key", key)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_plain_join_and_distributes_hot_keys(
    spark, skewed, no_broadcast, how
):
    lookup_df = spark.range(450).select(
        (F.col("id") % 400).alias("key"), F.col("id").alias("payload")
    )
    joined_df = join_salted(skewed, lookup_df, "key", how, rows_per_salt=100)
    assert values(joined_df) == values(skewed.join(lookup_df, "key", how))
    task_assignments = joined_df.select(
        "key", F.spark_partition_id().alias("task")
    ).collect()
    assert len({row.task for row in task_assignments if row.key == 0}) > 2


@pytest.mark.parametrize(
    "keys, join", [(10, "BroadcastHashJoin"), (100_000, "SortMergeJoin")]
)
def test_lookup_is_broadcast_based_on_actual_size(
    spark, skewed, no_broadcast, monkeypatch, keys, join
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 50_000)
    lookup_df = (
        spark.range(100_000).select((F.col("id") % keys).alias("key")).distinct()
    )
    joined_df = join_lookup(skewed, lookup_df, "key")
    assert re.search(r"\w+Join", get_physical_plan(joined_df))[0] == join
    assert values(joined_df) == values(skewed.join(lookup_df, "key"))


def test_aqe_splits_hot_key_when_joining_prepared_aggregate(spark, no_broadcast):
    df = spark.range(0, 90_000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", "md5(string(id))"
    )
    joined_df = df.join(prepare_for_skew_join(df.groupBy("key").count()), "key")
    with (
        session_setting(
            spark, "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "100k"
        ),
        session_setting(
            spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k"
        ),
    ):
        assert joined_df.toArrow().num_rows == 90_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_clustering_finds_connected_components_in_long_chains_and_hubs(spark):
    chain = [
        (item, f"chain {link}") for item in range(150) for link in (item, item + 1)
    ]
    hub = [(item, "hub") for item in range(1000, 1400)] + [
        (1399, "spoke"),
        (1400, "spoke"),
    ]
    singletons = [
        (2000, None),
        (2001, None),
        (2001, None),
        (2002, "own"),
        (2002, None),
        (2003, "2000"),
    ]
    memberships_df = spark.createDataFrame(
        chain + hub + singletons, "item int, link string"
    )
    members_df = cluster_items(memberships_df, "item", "link").filter("is_first")
    clusters_df = (
        members_df.groupBy("cluster")
        .agg(F.min("item"), F.max("item"), F.count("*"))
        .drop("cluster")
    )
    assert values(clusters_df) == [
        (0, 149, 150),
        (1000, 1400, 401),
        *((n, n, 1) for n in range(2000, 2004)),
    ]


def test_similar_pairs_match_brute_force(spark):
    # The strings and their typos are synthetic test data.
    rng = random.Random(5)
    alphabet = "abñ\U0001f34e"

    def add_typos(text):
        for _ in range(rng.randrange(4)):
            index = rng.randrange(len(text) + 1)
            text = (
                text[:index]
                + rng.choice(["", *alphabet])
                + text[index + rng.randrange(2) :]
            )
        return text

    references = {
        "".join(rng.choices(alphabet, k=length))
        for length in [*range(20), 40, 90]
        for _ in range(4)
    }
    queries = {add_typos(text) for text in sorted(references) for _ in range(8)}
    candidates = (
        (query, text)
        for query, text in product(queries, references)
        if abs(len(query) - len(text)) <= 2
    )
    expected = sorted(
        (*pair, distance)
        for pair in candidates
        if (distance := edit_distance(*pair)) <= 2
    )
    input_dfs = (
        spark.createDataFrame([None, *texts], "string")
        for texts in (queries, references)
    )
    assert values(find_similar_pairs(*input_dfs)) == expected


def test_splitting_hot_blocking_keys_reduces_candidates_and_preserves_matches(spark):
    format_name = "comercialdelnorte{}sociedadanonima".format
    numbers = [f"{number:05d}" for number in range(0, 30_000, 2)]
    typos = ["123", "2x468", "1234567", ""]
    references = list(map(format_name, numbers))
    input_dfs = [
        spark.createDataFrame(texts, "string")
        for texts in (list(map(format_name, typos)), references)
    ]
    distances = sorted(
        (*map(format_name, pair), edit_distance(*pair))
        for pair in product(typos, numbers)
    )

    assert values(find_similar_pairs(*input_dfs)) == [
        row for row in distances if row[2] <= 2
    ]
    assert find_candidate_pairs(
        *input_dfs, texts_per_key=len(references)
    ).distinct().count() > 2 * len(references)
    assert find_candidate_pairs(*input_dfs).distinct().count() < len(references) / 2


def test_fully_splitting_every_blocking_key_preserves_matches(spark):
    texts = [
        "".join(letters)
        for length in range(7)
        for letters in product("ab", repeat=length)
    ]
    texts = [f"{text[:2]}shared start{text[2:]}" for text in texts]
    queries = texts[::9]
    distances = sorted(
        (*pair, edit_distance(*pair)) for pair in product(queries, texts)
    )
    input_dfs = (
        spark.createDataFrame(strings, "string") for strings in (queries, texts)
    )
    assert values(find_similar_pairs(*input_dfs, texts_per_key=0)) == [
        row for row in distances if row[2] <= 2
    ]


def test_salted_frame_splits_hot_key_and_reuses_shuffle_for_aggregate_and_join(
    spark, monkeypatch
):
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", 200)
    df = spark.range(4000).selectExpr(
        "if(id < 2000, 0, id % 100 + 1) AS key", "id % 50 AS day"
    )
    salted_counts = spreading.SaltedFrame.of(df, "key", "day").aggregate(
        ["key", "day"], [F.count("*").alias("rows")]
    )
    joined_df = salted_counts.join(spark.range(101).toDF("key"))
    assert len(re.findall(r"\) Exchange", get_physical_plan(joined_df))) == 2
    rows_by_task = Counter()
    for task, count in values(joined_df, F.spark_partition_id(), "rows"):
        rows_by_task[task] += count
    assert rows_by_task.total() == 4000 and max(rows_by_task.values()) < 1000
    assert values(joined_df.filter("key = 0"), "day", "rows") == [
        (day, 40) for day in range(50)
    ]


def test_chunks_with_same_keys_are_colocated_with_their_lookup_rows(spark, monkeypatch):
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", 50)
    df = spark.range(400).selectExpr(
        "'202403' AS period", "id + 1 AS RowNum", "id % 80 AS key"
    )
    lookup_df = spark.range(80).selectExpr("id AS key", "nullif(id, 7) AS text")
    joined_df = spreading.join_lookup_by_task(
        *assign_chunks_to_tasks(df, 10, ["period"], ["key"]), lookup_df, "key"
    )
    expected = [
        (n + 1, None if n % 80 == 7 else n % 80, n % 80 // 10) for n in range(400)
    ]
    assert values(joined_df, "RowNum", "text", F.spark_partition_id()) == expected
