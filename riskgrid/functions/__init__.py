"""Column expressions: order-level features, flags, bands, actions and reasons."""

from riskgrid.functions.columns import (
    city_tier, days_since, effective_discount_pct, email_has_label, flag, late_night,
    pincode_is_readable, pincode_prefix, reasons_in_order, reasons_by_rank, week_start,
)
