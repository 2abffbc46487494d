"""Decoding of the coded text columns (funding, grades)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from coursepulse.schemas import VALID_GRADES

# Funding codes of name_osno and their labels: '1' state-funded, '2' contract.
STATE_FUNDED_CODE = "1"
CONTRACT_CODE = "2"
STATE_FUNDED_LABEL = "бюджет"
CONTRACT_LABEL = "контракт"
OTHER_FUNDING_LABEL = "other"


def decode_funding(code: Column) -> Column:
    """'1' -> 'бюджет', '2' -> 'контракт', anything else (NULL included) unchanged."""
    return (
        F.when(code == F.lit(STATE_FUNDED_CODE), F.lit(STATE_FUNDED_LABEL))
        .when(code == F.lit(CONTRACT_CODE), F.lit(CONTRACT_LABEL))
        .otherwise(code)
    )


def funding_group(code: Column) -> Column:
    """Code or spelled-out label to one of 'бюджет', 'контракт', 'other'."""
    return (
        F.when(code.isin(STATE_FUNDED_CODE, STATE_FUNDED_LABEL), F.lit(STATE_FUNDED_LABEL))
        .when(code.isin(CONTRACT_CODE, CONTRACT_LABEL), F.lit(CONTRACT_LABEL))
        .otherwise(F.lit(OTHER_FUNDING_LABEL))
    )


def is_valid_grade(grade: Column) -> Column:
    """Exactly one of the strings '2' to '5'; NULL for NULL, so that a filter on it reaches the scan."""
    return grade.isin(*VALID_GRADES)
