from pathlib import Path
from urllib.parse import urlparse

import pytest

from quayside.llm.tables import TempTables, broadcast_if_small, materialize
from quayside.llm.training import sample_labelled_docs
from quayside.session import get_shared_folder
from tests.llm.corpora import make_documents


def get_input_files(df):
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def test_temp_tables_are_deleted_on_error_and_materialized_tables_remain(spark):
    with pytest.raises(KeyError), TempTables(spark, "test") as temp_tables:
        temp_df = temp_tables.store(spark.range(5))
        materialized = materialize(temp_df, "test")
        temp_files = get_input_files(temp_df)
        raise KeyError
    assert temp_files and not any(file.exists() for file in temp_files)
    assert materialized.count() == 5
    assert all(
        file.is_relative_to(urlparse(get_shared_folder(spark)).path)
        for file in get_input_files(materialized)
    )


def test_broadcast_hint_is_added_only_within_row_limit(spark):
    ids = spark.range(10)
    assert broadcast_if_small(ids, limit=9) is ids
    assert (
        "broadcast"
        in broadcast_if_small(ids, limit=10)._jdf.queryExecution().analyzed().toString()
    )


def test_sample_respects_row_and_size_limits_without_truncating_texts(spark):
    docs = make_documents(spark, ["x" * 10] * 50 + ["y" * 1_000, None])
    labels = spark.createDataFrame(
        [(i, 0) for i in range(52)] + [(None, 1), (3, None)], "doc_id long, label int"
    )
    assert sample_labelled_docs(docs, labels, 7, 10**6).count() == 7
    assert sample_labelled_docs(docs, labels, 100, 10**6).count() == 52
    assert [
        row.text
        for row in sample_labelled_docs(docs, labels, 100, 205).collect()
        if row.text
    ] == ["x" * 10] * 20
