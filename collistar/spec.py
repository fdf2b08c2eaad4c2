"""Column layout of the collision feed and of its staging table.

The feed delivers 28 nullable text fields per record. Staging keeps the same 28
fields, typed, in a fixed order. Two vehicle slots arrive without the underscore
that the other three carry; the projection renames them once so that no slot is
lost.
"""

from __future__ import annotations

SLOTS = 5

# Feed metadata added by each sync run.
FETCH_BATCH = "fetch_batch"
FETCHED_AT = "fetched_at"

FACTOR_SLOTS = [f"contributing_factor_vehicle_{i}" for i in range(1, SLOTS + 1)]
VEHICLE_SLOTS = [f"vehicle_type_code_{i}" for i in range(1, SLOTS + 1)]

# The feed spells vehicle slots 1 and 2 without the underscore.
RAW_VEHICLE_SLOTS = ["vehicle_type_code1", "vehicle_type_code2"] + VEHICLE_SLOTS[2:]
RAW_NAME = dict(zip(VEHICLE_SLOTS, RAW_VEHICLE_SLOTS))

STREETS = ["on_street_name", "cross_street_name", "off_street_name"]
COUNTS = [
    f"number_of_{who}_{what}"
    for who in ("persons", "pedestrians", "cyclist", "motorist")
    for what in ("injured", "killed")
]
INJURED = [c for c in COUNTS if c.endswith("_injured")]
KILLED = [c for c in COUNTS if c.endswith("_killed")]

# Staging column order; raw records use the same names except RAW_NAME.
STAGING_COLUMNS = (
    ["crash_date", "crash_time", "borough", "zip_code", "latitude", "longitude"]
    + STREETS
    + COUNTS
    + FACTOR_SLOTS
    + ["collision_id"]
    + VEHICLE_SLOTS
)
SOURCE_FIELDS = [RAW_NAME.get(c, c) for c in STAGING_COLUMNS]
RAW_COLUMNS = [FETCH_BATCH, FETCHED_AT] + SOURCE_FIELDS

TEXT_COLUMNS = ["borough"] + STREETS + FACTOR_SLOTS + VEHICLE_SLOTS
TEXT_COLUMNS_RAW = [RAW_NAME.get(c, c) for c in TEXT_COLUMNS]

# Sentinels the warehouse stores for missing values.
MISSING_TEXT = ""
MISSING_ZIP = -1
MISSING_COUNT = 0
MISSING_COORDINATE = 0.0

# "No information" markers of the feed, compared exactly.
FACTOR_SENTINEL = "Unspecified"
VEHICLE_SENTINEL = "UNKNOWN"

# Slot groups: name, staging slot columns, feed "no information" marker.
GROUPS = {
    "factor": FACTOR_SLOTS,
    "vehicle": VEHICLE_SLOTS,
}

# Fixed labels the legacy loader gives a blank correction.
LEGACY_DEFAULT_LABEL = {"factor": "Unspecified", "vehicle": "Unknown"}

MAX_TEXT_LENGTH = 255

FACT_COLUMNS = (
    ["accident_id", "collision_id", "timestamp_id", "address_id", "coordinate_id"]
    + [f"vehicle{i}_id" for i in range(1, SLOTS + 1)]
    + [f"contributing_factor{i}_id" for i in range(1, SLOTS + 1)]
    + ["n_vehicles", "n_victims", "n_injured", "n_killed"]
    + ["n_" + c[len("number_of_"):] for c in COUNTS]
)
