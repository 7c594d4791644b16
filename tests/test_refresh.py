"""Scheduled refreshes: what is due at which hour, and stored marts equal to the direct builds."""

import datetime as dt
import os

import pytest

from plateau.plans.common import Builds
from plateau.plans.campaigns import last_touch_attribution, program_user_build, sketch_reach
CAMPAIGN_MARTS = ["customer_attribute_build", "program_dim_build", "campaign_day_fact", "program_user_build", "last_touch_attribution"]


def test_campaign_marts_from_stored_orders(spark, sf0001, tmp_path):
    """Orders read from a stored mart give the same attribution as orders built from the feeds."""
    b = Builds(spark, sf0001)
    b.person_orders().drop(*[c for c in b.ob.full.columns if c.startswith("_")]).write.parquet(str(tmp_path / "orders"))
    persons, start = spark.read.parquet(str(tmp_path / "orders")), b.as_of() - dt.timedelta(60)
    for job, dated in ((last_touch_attribution, {"start": start}), (program_user_build, {"active_since": start})):
        built, stored = job(spark, sf0001, **dated), job(spark, sf0001, persons=persons, **dated)
        rows = sorted(map(str, stored.collect()))
        assert rows and rows == sorted(map(str, built.collect()))
