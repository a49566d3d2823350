from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, to_json, try_parse_json

from quayside.queries.rates import rates_latest_daily
from quayside.session import (
    cached,
    materialise,
    configure,
    run_in_parallel,
    new_scratch_path,
    get_shared_folder,
)
from tests.tables import get_physical_plan, values


def test_results_do_not_depend_on_session_time_zone(spark, odd_export):
    honolulu_session = spark.newSession()
    honolulu_session.conf.set("spark.sql.session.timeZone", "Pacific/Honolulu")
    assert values(rates_latest_daily(honolulu_session, str(odd_export))) == values(
        rates_latest_daily(spark, str(odd_export))
    )


def test_session_settings_override_tuning_defaults(spark, settings_for_test):
    settings_for_test({"spark.sql.sources.parallelPartitionDiscovery.threshold": "7"})
    assert (
        configure(spark).conf.get(
            "spark.sql.sources.parallelPartitionDiscovery.threshold"
        )
        == "7"
    )


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    assert materialise(spark.range(3)).count() == 3
    assert new_scratch_path(spark, "a") != new_scratch_path(spark, "a")
    assert new_scratch_path(spark, "a").startswith(
        spark.sparkContext.getCheckpointDir()
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_parallel_actions_all_finish_before_a_failure_is_raised(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]


def test_parallel_actions_use_cached_dataframes(spark):
    def get_cached_plan() -> str:
        with cached(
            spark.range(3).select(to_json(try_parse_json(col("id").cast("string"))))
        ) as parsed_df:
            return get_physical_plan(parsed_df.distinct())

    assert "InMemoryTableScan" in run_in_parallel(spark, get_cached_plan)[0]
