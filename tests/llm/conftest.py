import random

import pytest


@pytest.fixture
def rng() -> random.Random:
    return random.Random(7)


@pytest.fixture(autouse=True)
def few_partitions(settings_for_test):
    settings_for_test({"spark.sql.shuffle.partitions": "3"})
