"""Column builders: strict parsing, validation rules and tiers."""

from ordergate.functions.parse import (
    is_calendar_date,
    normalize_status,
    to_amount,
    to_calendar_date,
    to_order_id,
    to_wall_clock,
    trim_spaces,
)
from ordergate.functions.rules import (
    Rule,
    amount_ok,
    custom_rule,
    date_ok,
    error_reason,
    order_id_ok,
    province_ok,
    rules_event_set,
    rules_first_set,
    rules_second_set,
    split_invalid,
    split_valid,
    tag_errors,
)
from ordergate.functions.tiers import order_level

__all__ = [
    "Rule",
    "amount_ok",
    "custom_rule",
    "date_ok",
    "error_reason",
    "is_calendar_date",
    "normalize_status",
    "order_id_ok",
    "order_level",
    "province_ok",
    "rules_event_set",
    "rules_first_set",
    "rules_second_set",
    "split_invalid",
    "split_valid",
    "tag_errors",
    "to_amount",
    "to_calendar_date",
    "to_order_id",
    "to_wall_clock",
    "trim_spaces",
]
