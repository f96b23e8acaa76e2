"""Result of one curation job."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass
class Curated:
    """A clean table with its audit log and the comparison of its health before and after
    cleaning.  The comparison reads both tables several times, so it is made on request.
    ``stage`` holds the de-duplicated rows before any value was filled in."""

    clean: DataFrame
    log: DataFrame
    compare: Callable[[], DataFrame]
    stage: DataFrame | None = None
