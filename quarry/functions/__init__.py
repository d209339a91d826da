"""Column expressions.  Each takes and returns ``Column`` objects and stays JVM-side."""

from quarry.functions.dates import (
    age_years, day_of_week, epoch_seconds_utc, iso_date_prefix, order_day, utc_instant,
    wall_clock_hour, wall_clock_seconds, week_of_month,
)
from quarry.functions.geo import EARTH_RADIUS_KM, haversine_km, register_distance_function
from quarry.functions.messages import with_feature_message
from quarry.functions.text import (
    lowercase, nonempty_tokens, strip_ws, tokens_jvm, tokens_sql,
)
from quarry.functions.numbers import strict_int

__all__ = [
    "age_years", "day_of_week", "epoch_seconds_utc", "iso_date_prefix", "order_day",
    "utc_instant", "wall_clock_hour", "wall_clock_seconds", "week_of_month", "EARTH_RADIUS_KM", "haversine_km", "register_distance_function",
    "with_feature_message", "lowercase", "nonempty_tokens", "strip_ws", "tokens_jvm",
    "tokens_sql", "strict_int",
]
