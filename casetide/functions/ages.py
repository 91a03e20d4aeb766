"""Bucket free-text ages into ten-year bands."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from casetide.functions.arguments import ColumnOrName, as_column, raise_where
from casetide.presets import NOT_REPORTED

AGE_BANDS = ("<20", *(f"{start}-{start + 9}" for start in range(20, 120, 10)))
UNKNOWN_BAND = "N/A"

# One label for each decade from -1 ("<5") to 11; the three lowest share the first band.
_AGE_BAND_BY_DECADE = [AGE_BANDS[0], AGE_BANDS[0], *AGE_BANDS]


def age_band(age: ColumnOrName, strict: bool = False) -> Column:
    """Return the band for the first number in ``age``; a leading ``<`` selects the previous decade.

    For example, ``45-65``, ``<50`` and ``<55`` all map to ``40-49``. Missing ages map to ``N/A``.
    Unparseable or out-of-range ages also map to ``N/A``, or raise an error if ``strict``.
    """
    age = as_column(age)
    years = F.regexp_substr(age, F.lit("[0-9]+")).try_cast("int")
    decade = (years / 10).cast("int") - age.startswith("<").cast("int")
    band = F.coalesce(
        F.get(F.lit(_AGE_BAND_BY_DECADE), decade + 1), F.lit(UNKNOWN_BAND)
    )
    return (
        raise_where(is_unreadable_age(age), "unreadable age", age, band)
        if strict
        else band
    )


def is_unreadable_age(age: ColumnOrName) -> Column:
    """Return whether an age was reported but is unparseable or out of range. Never null."""
    age = as_column(age)
    return age.isNotNull() & (age != NOT_REPORTED) & (age_band(age) == UNKNOWN_BAND)
