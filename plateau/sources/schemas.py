"""Declared schemas of the raw tables, as their feeds deliver them.

Reading with a declared schema keeps every job independent of schema
inference and of files that drift.  Money is decimal(18,2); local wall
times are timestamp_ntz; instants are timestamp (session zone UTC).
"""

from __future__ import annotations

from pyspark.sql.types import StructType

MONEY = "decimal(18,2)"

RAW_DDL: dict[str, str] = {
    "stores": (
        "store_id bigint, store_name string, store_address string, store_city string, "
        "store_state string, store_zip string, store_phone string, store_type string, "
        "is_comp_store bigint, latitude double, longitude double, timezone_name string, "
        "store_open_date date"
    ),
    "geo_centroids": (
        "centroid_id bigint, kind string, zip string, lat double, lon double, is_eligible boolean"
    ),
    "menu_items": (
        f"item_id bigint, store_id bigint, name string, revenue_center string, "
        f"menu_group string, price {MONEY}"
    ),
    "pos_orders": (
        f"order_id bigint, insertion_job bigint, business_date date, store_id bigint, "
        f"destination string, opened_time timestamp_ntz, closed_time timestamp_ntz, "
        f"gross_sales {MONEY}, net_sales {MONEY}, subtotal {MONEY}, tax {MONEY}, rounding {MONEY}, "
        f"payments array<struct<tender_name:string, amount:{MONEY}, tip_amount:{MONEY}, "
        f"change:{MONEY}, is_deleted:boolean>>"
    ),
    "pos_items": (
        f"order_id bigint, id bigint, item_id bigint, composite_item_id bigint, description string, "
        f"gross {MONEY}, net {MONEY}, is_cleared boolean, is_voided boolean, is_deleted boolean, "
        f"modifiers array<struct<id:bigint, item_id:bigint, modifier_code:string, gross:{MONEY}, "
        f"net:{MONEY}>>"
    ),
    "pos_adjustments": (
        f"order_id bigint, id bigint, kind string, program_id bigint, name string, "
        f"amount {MONEY}, is_deleted boolean"
    ),
    "digital_orders": (
        f"id bigint, order_id bigint, business_date date, customer_id bigint, is_catering boolean, "
        f"promise_time timestamp_ntz, source string, account_email string, booking_email string, "
        f"order_email string, phone string, is_loyalty_user boolean, loyalty_signup_date date, "
        f"payments array<struct<payment_id:bigint, tender_name:string, amount:{MONEY}, "
        f"is_processed:boolean, is_cancelled:boolean, is_failed:boolean, is_refund:boolean, "
        f"is_removed:boolean, deleted_at:timestamp_ntz, wallet:string, card_network:string, "
        f"charge_status:string>>, "
        f"discount_components array<struct<order_item_id:bigint, type:string, points:bigint, "
        f"amount:{MONEY}, user_offer_id:string, root_offer_id:string, created_at:timestamp_ntz, "
        f"deleted_at:timestamp_ntz>>"
    ),
    "loyalty_members": (
        f"user_id string, email string, first_name string, last_name string, birthdate date, "
        f"zip string, country string, registered_at timestamp, created_at timestamp, "
        f"updated_at timestamp, "
        f"mappings array<struct<external_user_id:string, id_type:string, updated_at:timestamp>>, "
        f"tiers array<struct<tier_system:string, tier_level:string, tier_rank:bigint, "
        f"joined_at:timestamp, exited_at:timestamp, created_at:timestamp>>, "
        f"accounts array<struct<point_account:string, is_active:boolean, current_balance:{MONEY}, "
        f"lifetime_value:{MONEY}, created_at:timestamp, updated_at:timestamp>>, "
        f"offers array<struct<user_offer_id:string, offer_id:bigint, root_offer_id:string, "
        f"offer_name:string, reward_store:string, create_date:date, acquire_date:timestamp, "
        f"redeem_date:timestamp, redemption_start_date:timestamp, redemption_end_date:timestamp, "
        f"points_spent:{MONEY}, discount_amount:{MONEY}, percent_off:double>>"
    ),
    "point_ledger": (
        f"point_transaction_id string, user_id string, point_account string, point_source string, "
        f"transaction_id string, pos_transaction_key string, point_modification {MONEY}, "
        f"audit_type bigint, reference_type string, occurred_at timestamp, create_date date, "
        f"last_updated_at timestamp"
    ),
    "loyalty_activity": (
        "activity_id bigint, create_date date, user_id string, campaign_id bigint, "
        "campaign_name string, action string, creative_type string, achievement_id bigint, "
        "unit_id bigint, application_id bigint, transaction_id string, created_at timestamp"
    ),
    "message_events": (
        "id string, event_type string, channel string, user_id string, external_user_id string, "
        "workspace string, event_date date, event_timestamp timestamp_ntz, ingested_at timestamp, "
        "campaign_id string, campaign_name string, canvas_id string, canvas_name string, "
        "canvas_step_id string, message_variation_id string, send_id string, dispatch_id string, "
        "is_canvas bigint, machine_open boolean, event_name string, properties string"
    ),
    "message_profiles": (
        "external_id string, user_id string, email string, phone string, email_subscribe string, "
        "created_at timestamp, apps string, custom_attributes string, is_holdout boolean"
    ),
    "job_log": (
        "job_id bigint, created_at timestamp, user_email string, job_kind string, state string, "
        "error_reason string, bytes_processed bigint, slot_ms bigint, cache_hit boolean, query string, "
        "referenced_tables array<struct<schema_name: string, table_name: string>>"
    ),
}

# The date column that bounds each raw table, where it has one.
DATE_COLUMNS: dict[str, str] = {
    "pos_orders": "business_date",
    "digital_orders": "business_date",
    "point_ledger": "create_date",
    "loyalty_activity": "create_date",
    "message_events": "event_date",
}


def schema(name: str) -> StructType:
    return StructType.fromDDL(RAW_DDL[name])
