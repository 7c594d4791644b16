"""Business constants of the restaurant warehouse.

Every id, name list and pattern that a rule depends on lives here, so a
deployment can override them without touching the jobs.  Lists are given
in their natural order, as the business states them.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class Config:
    # Adjustment program ids: the online discount, the in-store loyalty
    # reward and the two staff-meal programs.
    online_discount_program: int = 7001
    instore_reward_program: int = 7002
    staff_meal_programs: tuple[int, ...] = (7010, 7050)

    # Shared digital account used by drive-thru and kiosk traffic.
    shared_customer_id: int = 1000001

    # The time zone of business days where a feed only has instants.
    business_zone: str = "America/Denver"

    # Store types.
    test_store_type: str = "test"
    office_store_type: str = "office"
    catering_store_type: str = "catering_truck"

    # Email domains that mark staff accounts (none by default).
    staff_domains: tuple[str, ...] = ()

    # Destination names per revenue category, checked in this order after
    # the catering rule.
    digital_destinations: tuple[str, ...] = ("Online Takeout", "Curbside", "House Delivery")
    fundraiser_destinations: tuple[str, ...] = ("Fundraiser",)
    instore_destinations: tuple[str, ...] = (
        "Dine In", "Takeout", "Drive Thru", "Kiosk To Go", "Call in Takeout",
    )
    third_party_destinations: tuple[str, ...] = ("Partner Delivery A", "Partner Delivery B")
    catering_delivery_destination: str = "Catering Delivery"
    catering_takeout_destination: str = "Catering Takeout"

    # Digital order source renames; unlisted sources pass through.
    order_source_renames: tuple[tuple[str, str], ...] = (
        ("CallCenter", "Operator"),
        ("mobile_source", "iOS"),
        ("mobile_web_source", "Mobile Web"),
        ("web_source", "Web"),
        ("ThirdParty", "Integration"),
        ("Third Party Integration", "Integration"),
    )
    kiosk_sources: tuple[str, ...] = ("kiosk",)
    aggregator_sources: tuple[str, ...] = ("ThirdParty", "Third Party Integration")
    # Lower-cased first-party digital sources that can carry a guest order.
    guest_sources: tuple[str, ...] = ("web_source", "mobile_source", "mobile_web_source", "ios", "android")
    # Published order_source values of first-party digital and web orders.
    first_party_order_sources: tuple[str, ...] = ("Web", "Mobile Web", "iOS", "ios", "android")
    web_order_sources: tuple[str, ...] = ("Web", "Mobile Web")

    # Time zone per state for stores whose feed has none.
    state_zones: tuple[tuple[str, str], ...] = (
        ("CO", "America/Denver"), ("UT", "America/Denver"), ("NM", "America/Denver"),
        ("WY", "America/Denver"), ("AZ", "America/Phoenix"),
        ("TX", "America/Chicago"), ("KS", "America/Chicago"), ("NE", "America/Chicago"),
        ("OK", "America/Chicago"), ("MO", "America/Chicago"),
        ("ID", "America/Boise"), ("NV", "America/Los_Angeles"),
    )

    # Case-sensitive size prefixes of menu item names.
    size_prefixes: tuple[str, ...] = (
        "REG", "Mini", "LG", "PRTY", "HALF", "Kids", "LARGE", "Medium", "Tray", "QUART",
    )
    entree_centers: tuple[str, ...] = ("Soups", "Salads", "Sandwiches")
    combo_center: str = "Combos"

    # Discount classification.
    online_component_types: tuple[str, ...] = ("points", "reward", "offer", "third_party")
    employee_name_patterns: tuple[str, ...] = ("team member", "employee")

    # Loyalty.
    bulk_offer_date: dt.date = dt.date(2024, 8, 15)
    catering_point_account: str = "Catering Points"
    individual_point_account: str = "Individual Points"
    catering_email_prefix: str = "cater_"

    # Messaging.
    default_workspace: str = "main"
    attribution_channels: tuple[str, ...] = ("email", "push", "sms", "rcs")
    attribution_hours: int = 72
    lookback_hours: int = 336

    # Weather flags in priority order.
    weather_priority: tuple[str, ...] = ("snow", "rain", "hot", "cold")

    # Identity map.
    identity_max_depth: int = 10
    review_cluster_size: int = 11

    # Modifier codes that mark a change to an item.
    modification_prefixes: tuple[str, ...] = ("no ", "add ", "substitute ", "sub ", "extra ")

    extra: dict = field(default_factory=dict)


DEFAULT = Config()
