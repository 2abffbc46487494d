"""Parsing of the free-text assessment date."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two date layouts the portal writes: day-first with dots, and ISO.
DOTTED_DATE_PATTERN = r"^[0-9]{2}\.[0-9]{2}\.[0-9]{4}$"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_attestation_date(text: Column) -> Column:
    """'dd.mm.yyyy' or 'yyyy-mm-dd' (trimmed) with a real calendar date, else NULL."""
    trimmed = F.trim(text)
    dotted = F.try_to_date(trimmed, "dd.MM.yyyy")
    iso = F.try_to_date(trimmed, "yyyy-MM-dd")
    return (
        F.when(trimmed.rlike(DOTTED_DATE_PATTERN), dotted)
        .when(trimmed.rlike(ISO_DATE_PATTERN), iso)
        .otherwise(F.lit(None).cast("date"))
    )
