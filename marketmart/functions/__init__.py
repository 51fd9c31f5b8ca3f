"""Column-to-column scalar functions shared by every model."""

from marketmart.functions.columns import (
    base_asset,
    date_key,
    date_labels,
    date_parts,
    exact_mean,
    exact_sum,
    date_lit,
    ts_lit,
    in_calendar,
    mid_price,
    millis_to_timestamp,
    null_default,
    position_value,
    round2,
    sunday_week,
    surrogate_key,
    utc_date,
    weekday_flag,
)
