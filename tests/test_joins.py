"""Tests that lookup joins return the same rows with broadcast and shuffle strategies."""

import pytest
from pyspark.sql.functions import count_if, expr, lit, spark_partition_id

from tests.helpers import get_query_plan, rows, table
from wattpanel.operators.columns import MissingColumnError
from wattpanel.operators.joins import (
    BROADCAST_SETTING,
    DuplicateKeyError,
    count_keys,
    lookup_join,
    salted_join,
    materialize_lookup,
    find_unmatched,
)


@pytest.fixture(params=["broadcast", "shuffle"])
def facts(request, spark, setting):
    if request.param == "shuffle":
        setting(BROADCAST_SETTING, "0")
    return table(
        spark,
        "id string, state string",
        ("1", "a"),
        ("2", "b"),
        ("3", "c"),
        (None, "d"),
    )


@pytest.fixture
def places(spark):
    records = ("1", "x"), ("1", "y"), ("2", None), (None, "z")
    return table(spark, "code string, State string", *records)


def test_duplicate_keys_fan_out_and_null_keys_do_not_match(facts, places):
    joined_df = lookup_join(
        facts, places, {"id": "code"}, suffix="_loc", indicator="found"
    )
    assert joined_df.columns == ["id", "state", "code", "State_loc", "found"]
    assert rows(joined_df) == [
        (None, "d", None, None, False),
        ("1", "a", "1", "x", True),
        ("1", "a", "1", "y", True),
        ("2", "b", "2", None, True),
        ("3", "c", None, None, False),
    ]


def test_null_safe_join_matches_null_keys(facts, places):
    assert rows(lookup_join(facts, places, {"id": "code"}, null_safe=True))[0] == (
        None,
        "d",
        None,
        "z",
    )


def test_unmatched_rows(facts, places):
    assert rows(find_unmatched(facts, places, {"id": "code"})) == [
        (None, "d"),
        ("3", "c"),
    ]


def test_uniqueness_check_rejects_unreferenced_duplicate_key(spark, places):
    facts_df = table(spark, "code string", ("2",))
    with pytest.raises(DuplicateKeyError, match="code='1'"):
        lookup_join(facts_df, places, ["code"], unique=True)
    duplicate_nulls_df = table(spark, "code string", (None,), (None,), ("2",))
    assert lookup_join(facts_df, duplicate_nulls_df, ["code"], unique=True).count() == 1


def test_missing_join_key_error_includes_column_name(places):
    with pytest.raises(MissingColumnError, match="plant"):
        lookup_join(places, places, {"code": "plant"})


def test_join_strategy_uses_measured_size_when_estimate_is_uncertain(spark, setting):
    setting(BROADCAST_SETTING, "100000")
    facts_df = spark.range(10)

    def get_join_plan(text_bytes):
        notes_df = spark.range(1000).withColumn("note", lit("x" * text_bytes))
        return get_query_plan(lookup_join(facts_df, notes_df, ["id"]))

    assert "BroadcastHashJoin" in get_join_plan(10)
    assert "Broadcast" not in get_join_plan(1000)


def test_materialized_lookup_uses_same_broadcast_threshold(spark, places, setting):
    facts_df = table(spark, "id string", ("1",))
    lookup_df, size = materialize_lookup(places, ["code"])
    for threshold in (size, size - 1):
        setting(BROADCAST_SETTING, str(threshold))
        measured_df = lookup_join(facts_df, places, {"id": "code"}, indicator="found")
        known_size_df = lookup_join(
            facts_df, lookup_df, {"id": "code"}, indicator="found", table_bytes=size
        )
        assert {
            "Broadcast" in get_query_plan(df) for df in (measured_df, known_size_df)
        } == {threshold == size}
        assert known_size_df.inputFiles() == lookup_df.inputFiles()


def test_hot_key_with_identical_rows_is_spread_across_partitions(spark, setting):
    setting(BROADCAST_SETTING, "0")
    setting("spark.sql.adaptive.enabled", "false")
    setting("spark.sql.shuffle.partitions", "32")
    facts_df = spark.range(0, 90_000, 1, 32).selectExpr(
        "IF(id % 3 = 0, 0, id % 3000) AS id"
    )
    joined_df = lookup_join(
        facts_df, spark.range(3000).selectExpr("id", "id + 1 AS next"), ["id"]
    )
    partition_sizes = (
        joined_df.where("next = id + 1").groupBy(spark_partition_id()).count().collect()
    )
    assert sum(size for _, size in partition_sizes) == 90_000
    assert max(size for _, size in partition_sizes) < 9_000


def test_large_fact_table_uses_more_partitions_and_shuffles_once(spark, setting):
    setting(BROADCAST_SETTING, "0")
    setting("spark.sql.shuffle.partitions", "2")
    facts_df = spark.range(4_000_000).selectExpr("IF(id % 10 = 0, 0, id % 50000) AS id")
    joined_df = lookup_join(
        facts_df, spark.range(50_000).selectExpr("id", "id + 1 AS next"), ["id"]
    )
    assert get_query_plan(joined_df).count(") Exchange") == 2
    match_count = count_if(expr("next = id + 1"))
    partition_sizes = joined_df.groupBy(spark_partition_id()).agg(match_count).collect()
    assert sum(size for _, size in partition_sizes) == 4_000_000
    assert max(size for _, size in partition_sizes) < 1_700_000


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_key_counts_set_partition_count_and_spread_hot_key(spark, setting, hot_key):
    setting("spark.sql.shuffle.partitions", "2")
    facts_df = spark.range(0, 4_000_000, 1, 12)
    facts_df = facts_df.selectExpr(f"IF(id % 5 = 0, {hot_key}, id % 50000) AS id")
    key_counts = count_keys(facts_df, "id")
    joined_df = lookup_join(
        facts_df, spark.range(9), ["id"], key_counts=key_counts, clustered=True
    )
    hot_key_count = count_if(expr(f"id <=> {hot_key}"))
    counts = [
        count
        for _, count in joined_df.groupBy(spark_partition_id())
        .agg(hot_key_count)
        .collect()
    ]
    assert len(counts) == 3
    assert max(counts) < sum(counts) == 800_000


def test_lookup_is_not_broadcast_when_uncompressed_size_exceeds_threshold(
    spark, setting, tmp_path
):
    setting(BROADCAST_SETTING, str(2**20))
    spark.range(2000).withColumn("note", lit("x" * 5000)).write.parquet(
        f"{tmp_path}/notes"
    )
    notes_df = spark.read.parquet(f"{tmp_path}/notes")
    assert "Broadcast" not in get_query_plan(
        lookup_join(spark.range(10), notes_df, ["id"])
    )


def test_salted_inner_join_keeps_only_matches(facts):
    codes_df = table(facts.sparkSession, "id string, code int", ("1", 7), (None, 8))
    assert rows(salted_join(facts, codes_df, ["id"])) == [("1", "a", 7)]


def test_streaming_join_spreads_hot_keys_found_in_profile(spark, setting, tmp_path):
    setting(BROADCAST_SETTING, "0")
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    landing_dir = f"{tmp_path}/landing"
    partition_counts = []
    spark.range(0, 16_000, 1, 8).selectExpr(
        "IF(id % 2 = 0, 0, id) AS id"
    ).write.parquet(landing_dir)
    facts_df = spark.readStream.schema("id bigint").parquet(landing_dir)
    profile_df = spark.read.parquet(landing_dir)
    joined_df = lookup_join(
        facts_df, spark.range(9), ["id"], indicator="found", profile=profile_df
    )

    def count_hot_key_partitions(batch_df, _):
        partition_counts.append(
            batch_df.select("id", spark_partition_id())
            .where("id = 0")
            .distinct()
            .count()
        )

    writer = joined_df.writeStream.option("checkpointLocation", f"{tmp_path}/progress")
    writer.foreachBatch(count_hot_key_partitions).trigger(
        availableNow=True
    ).start().awaitTermination()
    assert partition_counts[0] > 2
