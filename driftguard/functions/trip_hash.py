"""The staging trip hash.

``trip_id`` is the MD5 hex digest (lower case) of the trip's kind, pickup and dropoff times (to the second),
and pickup and dropoff zones, concatenated with no separator and NULL as empty text; the digest text is then
hex-encoded once more, giving 64 upper-case characters. The hash omits passenger_count and has no
separator, so it is not unique: zones (1, 23) and (12, 3) collide. Never merge on it alone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from driftguard.functions.timefns import second_text


def trip_hash(
    taxi_type: str = "taxi_type",
    pickup: str = "pickup_datetime",
    dropoff: str = "dropoff_datetime",
    pu_location: str = "pu_location_id",
    do_location: str = "do_location_id",
) -> Column:
    parts = [
        F.coalesce(F.col(taxi_type).cast("string"), F.lit("")),
        F.coalesce(second_text(pickup), F.lit("")),
        F.coalesce(second_text(dropoff), F.lit("")),
        F.coalesce(F.col(pu_location).cast("string"), F.lit("")),
        F.coalesce(F.col(do_location).cast("string"), F.lit("")),
    ]
    return F.hex(F.md5(F.concat(*parts)))
