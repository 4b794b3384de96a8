"""Column expressions shared by the operators; all run inside the JVM."""

from geolake.functions.coords import (fixed_point, haversine_m, round_coordinate,
                                      zorder_key)
from geolake.functions.keys import (agency_of, copy_source, derive_manifest_key,
                                    normalise_principal, salt)
from geolake.functions.timeparse import (is_blank, parse_event_time, utc_date,
                                         utc_hour)

__all__ = [
    "agency_of", "copy_source", "derive_manifest_key", "fixed_point",
    "haversine_m", "is_blank", "normalise_principal", "parse_event_time",
    "round_coordinate", "salt", "utc_date", "utc_hour", "zorder_key",
]
