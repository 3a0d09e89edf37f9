"""Business rules that the jobs take as configuration.

Every literal that decides a business outcome (customer names, carrier names,
reason codes, order types, zones, thresholds and output labels) lives here, so
a deployment can change them without touching the jobs.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class Rules:
    # Zone in which the business reads calendar days ("home zone").
    home_zone: str = "America/Los_Angeles"
    # Source system whose history joins on line_key and reads forward in time.
    legacy_source_id: int = 120

    # Order types that service reporting counts.
    reportable_order_types: tuple[str, ...] = (
        "STANDARD", "DIRECT_STORE", "TRANSFER", "BULK_SHIP",
        "EXPORT_STANDARD", "EXPORT_DIRECT", "EXPORT_TRANSFER",
    )
    # Header status that means the order was only entered, never booked.
    entered_status: str = "ENTERED"
    # Order types that move stock between own sites.
    transfer_order_types: tuple[str, ...] = ("TRANSFER", "EXPORT_TRANSFER")
    # Two spellings of a cancelled status, compared after trim and upper-case.
    cancelled_statuses: tuple[str, ...] = ("CANCELLED", "CANCELED")
    closed_status: str = "CLOSED"
    # Statuses of lines that are no longer open, shipment recorded or not.
    finished_statuses: tuple[str, ...] = ("CLOSED", "SHIPPED")

    # Currency that reports use, and the type of exchange rate that leads there.
    report_currency: str = "USD"
    rate_type: str = "Corporate"

    # Zone text that means "no zone".
    zone_sentinels: tuple[str, ...] = ("-", "Unspecified", "NA", "UNKNOWN", "NULL", "")

    # Pickup: a customer-pickup load, a named carrier, or a carrier-customer pair.
    pickup_load_type: str = "CUSTOMER PICKUP"
    pickup_carriers: tuple[str, ...] = ("REDTAIL EXPRESS",)
    pickup_carrier_customer_pairs: tuple[tuple[str, str], ...] = (("LAKESIDE CARRIERS", "ALDER"),)
    # Customers whose committed date is the next business day after the promise.
    grace_customer_prefix: str = "KESTREL"
    # Customer whose final promise follows the request dates.
    promise_override_customer_prefix: str = "BROOKFIELD"
    # First order reasons under which that customer's promise follows the final request.
    promise_override_reasons: tuple[str, ...] = ("CUST_REQUEST", "CUST_APPT_CHANGE", "CUST_PO_CHANGE")

    # Supply-shortage reasons, general and cancelled-line lists.
    shortage_reasons: tuple[str, ...] = (
        "SUP_SHORT_INGREDIENT", "SUP_SHORT_PACKAGING", "SUP_SHORT_CO2", "SUP_LINE_DOWN",
        "SUP_CAPACITY", "SUP_QUALITY_HOLD", "SUP_PLANNING",
    )
    cancelled_shortage_reasons: tuple[str, ...] = (
        "SUP_SHORT_INGREDIENT", "SUP_SHORT_PACKAGING", "SUP_SHORT_CO2", "SUP_LINE_DOWN",
        "SUP_CAPACITY", "SUP_QUALITY_HOLD", "SUP_PLANNING",
    )
    # Cancel-reason buckets by reason-code prefix.
    supplier_reason_prefix: str = "SUP_"
    customer_reason_prefix: str = "CUST_"

    # Site service attributes: defaults for NULL and for sentinel text.
    text_sentinels: tuple[str, ...] = ("-", "Unspecified")
    buffer_minutes_default: int = 60
    lead_days_if_null: int = 60
    lead_days_if_sentinel: int = 7
    # Lead-time rules.
    make_to_order_code: str = "MTO"
    make_to_order_lead_days: int = 14
    rush_cap_days: int = 4

    # Delivery classes.
    direct_store_flag: str = "Y"
    club_channel: str = "CLUB"
    drop_trailer_mode: str = "DROP TRAILER"
    # Drop-trailer loads are judged like other delivered loads by default;
    # switch this on to judge them on time when they arrive by the promise day.
    drop_trailer_rule: bool = False

    # Sales territory: ship-to sites booked under the plant's territory.
    listed_accounts: tuple[str, ...] = ("S0000042",)
    us_country: str = "US"
    # Product type that reports the alternate item attributes.
    copack_product_type: str = "CO_PACK"
    service_item_type: str = "SERVICE"
    # Order-number prefix whose ship and arrival times report in the home zone.
    home_report_order_prefix: str = "7"
    # Prefix of end-customer codes, stripped to leave the customer number.
    end_customer_prefix_len: int = 5

    # Moment at which holds are evaluated.
    holds_as_of: _dt.datetime = field(default_factory=lambda: _dt.datetime(2025, 12, 31))

    # Output labels (sort prefix kept).
    on_time_label: str = "1. On-Time"
    late_label: str = "2. Late"
    missing_status_label: str = "3. EDI 214 is missing"
    cwd_label: str = "1. CWD"
    cwd_plus_one_label: str = "2. CWD + 1"
    cwd_late_label: str = "3. Late"
    rush_label: str = "1. Rush"
    not_rush_label: str = "2. Not Rush"
    adhere_label: str = "2. Adhere"
    not_adhere_label: str = "1. Not Adhere"


DEFAULT_RULES = Rules()
