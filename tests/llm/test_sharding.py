from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import udf

from quayside.llm.sharding import Permutation, assign_shards, write_shards
from quayside.operators.ordered import ROWS_PER_SLICE_CONF
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1_000, 65_537])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = Permutation(size, seed=-3)
    indices = np.arange(size)
    positions = permutation.positions(indices)
    assert sorted(positions) == list(indices) == list(permutation.numbers(positions))


def test_permutation_decorrelates_adjacent_indices_and_depends_on_seed():
    indices = np.arange(20_000)
    first, second = (Permutation(10**15, seed).positions(indices) for seed in (0, 1))
    for a, b in [(first, indices), (first, second), (first[1:], first[:-1])]:
        assert abs(np.corrcoef(a, b)[0, 1]) < 0.03
    with pytest.raises(ValueError):
        Permutation(5).positions(np.array([5]))


def test_slot_assignment_depends_only_on_doc_id_rank(spark, rng, settings_for_test):
    settings_for_test({ROWS_PER_SLICE_CONF: "20"})
    ids = rng.sample(range(-1_000, 1_000), 303)
    rows = assign_shards(
        make_documents(spark, ["text"] * len(ids), ids), 7, seed=5
    ).collect()
    ranks = Permutation(len(ids), 5).numbers(
        np.array([row.slot * 7 + row.shard for row in rows])
    )
    assert [row.doc_id for row in rows] == [sorted(ids)[rank] for rank in ranks]
    assert set(Counter(row.shard for row in rows).values()) == {43, 44}


def test_null_and_duplicate_ids_get_unique_slots_and_are_written_in_order(
    spark, settings_for_test, tmp_path
):
    settings_for_test({ROWS_PER_SLICE_CONF: "5"})
    texts = EDGE_CASE_TEXTS * 6
    write_shards(
        assign_shards(make_documents(spark, texts, [None, 1, 1] * 16), 5),
        str(tmp_path / "shards"),
    )
    shards = [
        pq.read_table(tmp_path / "shards" / f"shard={shard}") for shard in range(5)
    ]
    assert [table["slot"].to_pylist() for table in shards] == [
        list(range(size)) for size in (10, 10, 10, 9, 9)
    ]
    assert Counter(
        text for table in shards for text in table["text"].to_pylist()
    ) == Counter(texts)
    assert shards[0]["place"].to_pylist() == ["extra"] * 10


def test_input_is_evaluated_only_once(spark):
    udf_calls = spark.sparkContext.accumulator(0)

    @udf("boolean")
    def counting_filter(doc_id):
        udf_calls.add(1)
        return doc_id < 30

    rows = assign_shards(
        spark.range(50).toDF("doc_id").where(counting_filter("doc_id")), 3
    ).collect()
    assert sorted(row.slot * 3 + row.shard for row in rows) == list(range(30))
    assert udf_calls.value == 50


def test_empty_table(spark):
    assert assign_shards(make_documents(spark, []), 4).collect() == []
