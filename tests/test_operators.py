from collections import namedtuple
from datetime import date, timedelta
from decimal import Decimal
from itertools import groupby, pairwise
from math import isclose
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, count, desc, lit, spark_partition_id

from quayside.operators import ordered
from quayside.operators.conform import conform_to_schema
from quayside.operators.latest import latest_per_key, top_rows
from quayside.operators.lookup import lookup, lookup_as_of
from quayside.operators.merge import anti_join_target, source_col, target_col, upsert
from quayside.operators.pivot import pivot_codes
from quayside.operators.routes import shortest_routes_to
from quayside.operators.union import literal_rows, union_all
from quayside.operators.validation import (
    check_freshness,
    find_null_fields,
    recent_row_count,
)
from quayside.queries import AS_OF
from quayside.schemas import STAGED_RATES
from tests.tables import parse_utc, get_physical_plan, values

TWO_DAYS = timedelta(hours=48)

Result = namedtuple("Result", "key time id bad")


def test_latest_per_key_takes_all_columns_from_the_same_row(spark):
    data = [
        ("a", 1, 1, "old"),
        ("a", 2, 2, "tied"),
        ("a", 2, 3, None),
        ("a", None, 4, "untimed"),
        (None, None, 5, "x"),
    ]
    data = literal_rows(spark, data, "key string, time int, id int, value string")
    latest_df = latest_per_key(
        data, ["key"], ["time", "id"], ["value"], [count("*").alias("n")]
    )
    assert values(latest_df, "key", "id", "value", "n") == [
        (None, 5, "x", 1),
        ("a", 3, None, 4),
    ]


def test_top_rows(spark):
    df = spark.range(7).selectExpr("id", "id < 2 as key")
    assert values(top_rows(df, [desc("id")], 2), "place", "id") == [(1, 6), (2, 5)]
    assert values(top_rows(df, ["id"], 3, ["key"]), "id", "place") == [
        (0, 1),
        (1, 2),
        (2, 1),
        (3, 2),
        (4, 3),
    ]


TABLES = st.dictionaries(st.integers(0, 9), st.none() | st.integers(0, 3))


@settings(max_examples=12, deadline=None, database=None)
@given(TABLES, TABLES)
def test_upsert_matches_dict_update_and_is_idempotent(spark, old, new):
    target_df, source_df = (
        literal_rows(spark, table.items(), "key int, value int") for table in (old, new)
    )
    merged_df = upsert(target_df, source_df, ["key"])
    actions = {key: "update" if key in old else "insert" for key in new}
    assert values(merged_df) == [
        (key, value, actions.get(key)) for key, value in sorted((old | new).items())
    ]
    assert values(
        upsert(merged_df.drop("action"), source_df, ["key"]), "key", "value"
    ) == sorted((old | new).items())


def test_upsert_conditions(spark):
    target_df = literal_rows(
        spark,
        [(1, 5, None, 10), (2, 5, "old", 20)],
        "key int, value int, name string, id int",
    )
    source_df = literal_rows(
        spark,
        [(1, 6, "new"), (2, 4, "new"), (3, 1, "new")],
        "key int, value int, name string",
    )
    merged_df = upsert(
        target_df,
        source_df,
        ["key"],
        keep={"name": lit(True)},
        only_if=source_col("value") > target_col("value"),
    )
    assert values(merged_df) == [
        (1, 6, None, 10, "update"),
        (2, 5, "old", 20, None),
        (3, 1, "new", None, "insert"),
    ]


def test_anti_join_returns_keys_missing_from_target(spark):
    target_df = spark.range(2).union(spark.range(2))
    source_df = spark.range(1, 4)
    assert values(anti_join_target(target_df, source_df, ["id"])) == [2, 3]
    assert values(anti_join_target(target_df, source_df, [])) == [1, 2, 3]


def test_union_keeps_duplicates_and_skips_none_inputs(spark):
    assert values(union_all([spark.range(2), None, spark.range(1)])) == [0, 0, 1]
    with pytest.raises(ValueError):
        union_all([None])


def test_pivot_by_max_or_latest_value(spark):
    data = [
        (1, "a", 10, 1),
        (1, "a", 8, 2),
        (1, "a", None, 3),
        (1, "other", 99, 4),
        (2, "other", 1, 5),
    ]
    data = literal_rows(spark, data, "key int, code string, value int, id int")
    columns = {"a": "first", "b": "second"}
    assert values(pivot_codes(data, ["key"], "code", "value", columns)) == [
        (1, 10, None)
    ]
    assert values(
        pivot_codes(data, ["key"], "code", "value", columns, newest_by=["id"])
    ) == [(1, 8, None)]


def test_conform_fills_defaults_and_reports_first_violation(spark):
    data = [
        ("USD", "EUR", "0.5"),
        ("ABCD", None, "1"),
        ("USD", "EUR", "1e13"),
        ("USD", "EUR", None),
        ("", "", "x"),
    ]
    data = literal_rows(
        spark, data, "base_currency string, target_currency string, rate string"
    )
    conformed_df = conform_to_schema(data, STAGED_RATES, AS_OF)
    assert values(conformed_df, "reason", "rate") == [
        (None, Decimal("0.5")),
        ("base_currency_too_long", 1),
        ("rate_missing", None),
        ("rate_out_of_range", None),
        ("rate_unreadable", None),
    ]
    assert set(values(conformed_df, "extraction_timestamp", "source")) == {
        (AS_OF, "rate_service")
    }


def test_conform_keeps_an_explicit_null(spark):
    df = literal_rows(
        spark,
        [(None, None), ("2026-05-01T00:00Z", "x")],
        "extraction_timestamp string, source string",
    )
    assert values(
        conform_to_schema(df, STAGED_RATES, AS_OF), "extraction_timestamp", "source"
    ) == [
        (None, None),
        (parse_utc("2026-05-01"), "x"),
    ]


def test_null_check_flags_missing_columns_but_not_empty_strings(spark):
    df = literal_rows(spark, [(1, ""), (2, None)], "id int, name string")
    assert values(find_null_fields(df, ["id"], ["name", "absent"])) == [
        (1, "absent"),
        (2, "absent"),
        (2, "name"),
    ]


def test_cutoff_is_inclusive_for_freshness_and_exclusive_for_recent_count(spark):
    df = literal_rows(spark, [(AS_OF - TWO_DAYS,), (None,)], "time timestamp")
    assert values(
        check_freshness(df, "time", AS_OF, TWO_DAYS), "age_seconds", "is_fresh"
    ) == [(172800, True)]
    assert values(recent_row_count(df, "time", AS_OF, TWO_DAYS)) == [(0, False)]
    assert values(check_freshness(df.limit(0), "time", AS_OF, TWO_DAYS)) == [
        (None, None, False)
    ]


def test_freshness_compares_timestamps_not_strings(spark):
    df = literal_rows(
        spark,
        [("2026-06-01T09:00:00+09:00",), ("2026-06-01T06:00:00Z",)],
        "time string",
    )
    assert values(check_freshness(df, "time", AS_OF, TWO_DAYS), "age_seconds") == [3600]


def test_lookup_as_of(spark):
    def may_date(day):
        return date(2026, 5, day)

    series_df = literal_rows(
        spark,
        [("a", may_date(2), 1), ("a", may_date(5), 2)],
        "key string, day date, value int",
    )
    lookup_keys = [
        ("a", None),
        ("a", may_date(1)),
        ("a", may_date(2)),
        ("a", may_date(4)),
        ("a", may_date(4)),
        ("a", may_date(30)),
        ("b", may_date(9)),
    ]
    joined_df = lookup_as_of(
        literal_rows(spark, lookup_keys, "key string, day date"),
        series_df,
        ["key"],
        "day",
        "value",
    )
    assert [value for *_, value in values(joined_df)] == [None, None, 1, 1, 1, 2, None]


def test_lookup_against_aggregate_uses_skew_join(spark, settings_for_test):
    settings_for_test(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, null, id) as key"
    )
    joined_df = lookup(df, df.groupBy("key").count(), ["key"])
    assert sum(row["count"] == 20_000 for row in joined_df.collect()) == 20_000
    assert "skew=true" in get_physical_plan(joined_df)


@pytest.fixture(scope="module")
def history(spark):
    """Return skewed data as a sorted list and a DataFrame. Most rows share one key, and many of those tie on time."""
    rng = Random(3)
    keys = ["hot"] * 6 + [None, "a", "b", "c"]
    times = [5] * 20 + list(range(20))
    rows = [
        (rng.choice(keys), rng.choice(times), n, rng.random() < 0.7) for n in range(600)
    ]
    rows += [("always", 1, n, True) for n in range(600, 650)]
    df = literal_rows(
        spark, rows, "key string, time int, id int, bad boolean"
    ).repartition(4)
    return (
        sorted(
            map(Result._make, rows), key=lambda row: (row.key or "", row.time, row.id)
        ),
        df,
    )


class TestSliceSizeInvariance:
    @pytest.fixture(autouse=True, params=[1, 4, 40, 10**9])
    def rows_per_slice(self, request, settings_for_test):
        settings_for_test({ordered.ROWS_PER_SLICE_CONF: str(request.param)})

    def test_previous_rows(self, history):
        rows, df = history
        adjacent_rows = pairwise([rows[-1], *rows])
        expected = [
            (row.id, prev_row.id if prev_row.key == row.key else None)
            for prev_row, row in adjacent_rows
        ]
        lagged_df = ordered.with_previous(df, ["key"], ["time", "id"], ["id"])
        assert values(lagged_df, "id", "previous.id as before") == sorted(expected)

    def test_ranks(self, history):
        rows, df = history
        groups = groupby(rows, lambda row: row.key)
        expected = [
            (row.id, rank) for _, group in groups for rank, row in enumerate(group, 1)
        ]
        ranked_df = ordered.with_rank(df, ["key"], ["time", "id"])
        assert values(ranked_df, "id", "place") == sorted(expected)

    def test_streaks(self, history):
        rows, df = history
        streaks = [
            list(streak) for _, streak in groupby(rows, lambda row: (row.key, row.bad))
        ]
        expected = []
        for streak, (next_row, *_) in pairwise([*streaks, streaks[0]]):
            if streak[0].bad:
                ended_by = next_row.id if next_row.key == streak[0].key else None
                expected.append(
                    (
                        streak[0].id,
                        streak[-1].id,
                        len(streak),
                        sum(row.time == 5 for row in streak),
                        ended_by,
                    )
                )
        count_conditions = {"tied": col("time") == 5}
        streaks_df = ordered.find_streaks(
            df, ["key"], ["time", "id"], col("bad"), count_conditions
        )
        assert values(
            streaks_df, "first.id as a", "last.id as z", "length", "tied", "ended_by.id"
        ) == sorted(expected)


def test_hot_key_with_tied_times_is_distributed_across_partitions(
    spark, settings_for_test
):
    settings_for_test(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            ordered.ROWS_PER_SLICE_CONF: "500",
        }
    )
    df = spark.range(50_000).selectExpr(
        "id", "string(id >= 0) as key", "id div 1000000 as time"
    )
    lagged_df = ordered.with_previous(df, ["key"], ["time", "id"], ["id"])
    partition_counts_df = lagged_df.groupBy(spark_partition_id()).agg(
        count("previous").alias("n")
    )
    sizes = values(partition_counts_df, "n")
    assert sum(sizes) == 49_999 and max(sizes) < 15_000


def test_shortest_routes_match_breadth_first_search(spark):
    rng = Random(5)
    chain_length = 12
    edge_factors = {(f"c{n + 1}", f"c{n}"): 2.0 for n in range(chain_length)} | {
        ("c0", "n0"): 0.5,
        ("x", "y"): 1.0,
        ("y", "x"): 1.0,
    }
    edge_factors |= {
        (f"n{rng.randrange(30)}", f"n{rng.randrange(30)}"): rng.uniform(0.5, 2)
        for _ in range(90)
    }

    expected = {"n0": (0, None, 1.0)}
    for hops in range(1, len(edge_factors)):
        for (node, next_node), factor in sorted(edge_factors.items()):
            if node not in expected and expected.get(next_node, [None])[0] == hops - 1:
                expected[node] = (hops, next_node, factor * expected[next_node][2])
    del expected["n0"]

    edges = [(*edge, factor) for edge, factor in edge_factors.items()]
    actual = values(
        shortest_routes_to(
            literal_rows(spark, edges, "node string, next_node string, factor double"),
            "n0",
        )
    )
    assert [row[:3] for row in actual] == [
        (node, *route[:2]) for node, route in sorted(expected.items())
    ]
    assert all(isclose(factor, expected[node][2]) for node, *_, factor in actual)
