"""Carrier naming rules: a default for missing airline names and fixed renames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from flightfold.schemas import Profile


def normalised_airline_name(name: str | Column, profile: Profile) -> Column:
    """Apply the profile's carrier rules to one airline name column.

    Matching is exact. No rename target is also a rename source, so one pass is final and
    applying the rules twice changes nothing.
    """
    c = F.col(name) if isinstance(name, str) else name
    if profile.default_airline_name is not None:
        c = F.coalesce(c, F.lit(profile.default_airline_name))
    if profile.airline_aliases:
        out = None
        for old, new in profile.airline_aliases:
            out = (F.when(c == old, F.lit(new)) if out is None else out.when(c == old, F.lit(new)))
        c = out.otherwise(c)
    return c


def normalise_carrier_names(df: DataFrame, profile: Profile) -> DataFrame:
    """Rewrite ``airline_name`` by the profile's rules; codes are never changed."""
    if not profile.carrier_rules:
        return df
    return df.withColumn("airline_name", normalised_airline_name("airline_name", profile))
