"""The line jobs under the joins and partition numbers of large tables."""

import pytest

from plateau.plans import customers

from oracle import compare


@pytest.fixture
def shuffled(spark):
    """A session that joins by shuffles with many partitions, as it does on large tables."""
    wanted = {"spark.sql.autoBroadcastJoinThreshold": "3k", "spark.sql.adaptive.autoBroadcastJoinThreshold": "3k",
              "spark.sql.shuffle.partitions": "200"}
    before = {name: spark.conf.get(name, None) for name in wanted}
    for name, value in wanted.items():
        spark.conf.set(name, value)
    yield spark
    for name, value in before.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def test_category_preferences_with_shuffled_joins(shuffled, sf001):
    assert compare(customers.category_preferences(shuffled, sf001), customers.CATEGORY_PREFERENCES_SQL, sf001) > 0
