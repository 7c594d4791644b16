"""Jobs that go on from what their last run stored: the second run in a row changes nothing."""

import datetime as dt

from plateau.plans.customers import export_attribute_feed


def test_attribute_feed(spark, sf0001, tmp_path):
    target = str(tmp_path / "feed")
    assert export_attribute_feed(spark, sf0001, target).count() > 0
    assert export_attribute_feed(spark, sf0001, target).count() == 0
