"""Business constants and the label-map domains the recipes use."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyledger.operators.canonical import synonym_lookup

# Label-map domains: synonyms map a trimmed lower-case raw value to its canonical
# label; the *_invalid and placeholder domains list values that mark a field invalid.
CITY, CITY_INVALID = "city", "city_invalid"
CATEGORY, CATEGORY_INVALID = "category", "category_invalid"
WAREHOUSE = "warehouse"
RECOMMENDS = "recommends"
COMMENT_PLACEHOLDER = "comment_placeholder"

# Labels written in place of a missing value.
STATUS_UNKNOWN = "Sin_Informacion"
NO_ANSWER = "Sin_Respuesta"
NO_COMMENT = "Sin_Comentario"
NO_DATA = "(Sin dato)"

# NPS segments, best first, with their lower bounds.
PROMOTER, PASSIVE, DETRACTOR = "Promotor", "Pasivo", "Detractor"
SEGMENT_ORDER = [PROMOTER, PASSIVE, DETRACTOR]

SLA_DAYS = 15               # promised delivery time in days
DAYS_SENTINEL = 999         # delivery time "unknown" marker and above
MAX_AGE = 100               # oldest plausible customer age
EXTREME_COST = 850_000.0    # unit cost at or above this is a capture error
RATING_RANGE = (1, 5)
INVALID_CATEGORY_TOKEN = "???"
HIGH_AVAILABILITY_RATIO = 2.0


def city_lookup(label_map: DataFrame) -> DataFrame:
    return synonym_lookup(label_map, CITY, CITY_INVALID)


def category_lookup(label_map: DataFrame) -> DataFrame:
    return synonym_lookup(label_map, CATEGORY, CATEGORY_INVALID)


def warehouse_lookup(label_map: DataFrame) -> DataFrame:
    return synonym_lookup(label_map, WAREHOUSE)


def recommends_lookup(label_map: DataFrame) -> DataFrame:
    return synonym_lookup(label_map, RECOMMENDS)


def placeholder_lookup(label_map: DataFrame) -> DataFrame:
    return synonym_lookup(label_map, "_none_", COMMENT_PLACEHOLDER)


def nps_segment(nps) -> "F.Column":
    """>= 50 Promotor, >= 0 Pasivo, anything else (null too) Detractor."""
    return (F.when(nps >= 50, F.lit(PROMOTER)).when(nps >= 0, F.lit(PASSIVE))
            .otherwise(F.lit(DETRACTOR)))
