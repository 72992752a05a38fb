"""Harmonisation of daily report rows.

Daily report files changed their headers and contents over time: older files
call the columns ``Province/State``, ``Country/Region``, ``Last Update``,
``Lat`` and ``Long_``, lack coordinates, ``active`` and the rates, and write the
update time in other shapes.  ``harmonise_reports`` turns raw rows with
canonical column names into one typed table:

* ``last_update`` parsed from the four known shapes (null when none fits, the
  row is kept);
* null ``confirmed``, ``deaths``, ``recovered`` become 0;
* null ``active`` becomes ``confirmed - deaths - recovered`` (after the
  defaults); a given ``active`` is kept even when inconsistent;
* ``lat_lon`` joins the coordinate texts with a comma, null if either is null.

All of it is a single projection, so it fuses into the scan's codegen stage.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelspark.functions.grid import snap
from panelspark.functions.timeparse import (STATE_UPDATE_TIME_FORMAT, parse_update_time,
                                            parse_with_format)

# Older header names of the daily report files and their canonical names.
HEADER_RENAMES = {
    "Province/State": "province_state",
    "Country/Region": "country_region",
    "Last Update": "last_update",
    "Lat": "latitude",
    "Long_": "longitude",
}

# Canonical raw columns of a daily report line and their types.
RAW_REPORT_COLUMNS: dict[str, T.DataType] = {
    "report_file": T.StringType(),
    "province_state": T.StringType(),
    "country_region": T.StringType(),
    "last_update": T.StringType(),
    "latitude": T.DoubleType(),
    "longitude": T.DoubleType(),
    "confirmed": T.LongType(),
    "deaths": T.LongType(),
    "recovered": T.LongType(),
    "active": T.LongType(),
    "incidence_rate": T.DoubleType(),
    "case_fatality_ratio": T.DoubleType(),
    "admin2": T.StringType(),
    "combined_key": T.StringType(),
}

HARMONISED_COLUMNS = [
    "report_file", "province_state", "country_region", "last_update",
    "latitude", "longitude", "confirmed", "deaths", "recovered", "active",
    "incidence_rate", "case_fatality_ratio", "admin2", "combined_key", "lat_lon",
]

COUNT_COLUMNS = ("confirmed", "deaths", "recovered")


def canonical_name(header: str) -> str:
    """Canonical column name of a report header.

    Known older names are mapped first (compared without regard to case);
    any other header is lower-cased with runs of non-alphanumerics turned
    into ``_`` (``Case-Fatality_Ratio`` -> ``case_fatality_ratio``).
    """
    h = header.strip().lstrip("﻿")
    for old, new in HEADER_RENAMES.items():
        if h.lower() == old.lower():
            return new
    return re.sub(r"[^0-9a-z]+", "_", h.lower()).strip("_")


def canonical_header(header: Column) -> Column:
    """:func:`canonical_name` for header names that are data."""
    lower = F.lower(F.trim(header))
    renamed = F.create_map(*[F.lit(text) for old, new in HEADER_RENAMES.items() for text in (old.lower(), new)])
    other = F.trim(F.regexp_replace(lower, "[^0-9a-z]+", "_"), F.lit("_"))
    return F.coalesce(F.try_element_at(renamed, lower), other)


def align_columns(df: DataFrame, columns: dict[str, T.DataType]) -> DataFrame:
    """Project ``df`` onto ``columns``: present ones cast, absent ones typed null.

    Casting uses ``try_cast`` so dirty text becomes null instead of failing
    the job under ANSI mode.
    """
    present = set(df.columns)
    cols = []
    for name, dtype in columns.items():
        if name in present:
            c = F.col(name)
            if df.schema[name].dataType != dtype:
                c = c.try_cast(dtype)
            cols.append(c.alias(name))
        else:
            cols.append(F.lit(None).cast(dtype).alias(name))
    return df.select(*cols)


def double_text(c: Column) -> Column:
    """Shortest decimal text of a double (``45.0``, ``21.6038057``).

    Spark prints very small and very large doubles in exponent form
    (``1.0E-5``); those are rewritten positionally (``0.00001``) from the
    same digits, so the text stays the shortest round-tripping form.
    """
    s = c.cast("string")
    pat = r"^(-?)(\d)\.(\d+)E(-?\d+)$"
    sign = F.regexp_extract(s, pat, 1)
    lead = F.regexp_extract(s, pat, 2)
    frac = F.regexp_extract(s, pat, 3)
    frac = F.when(frac == "0", F.lit("")).otherwise(frac)
    exp = F.regexp_extract(s, pat, 4).try_cast("int")
    digits = F.concat(lead, frac)
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    int_len = exp + 1
    tail = F.when(F.length(digits) > int_len,
                  digits.substr(int_len + 1, F.length(digits))).otherwise(F.lit("0"))
    large = F.concat(
        sign,
        F.rpad(digits, F.greatest(int_len, F.length(digits)), "0").substr(F.lit(1), int_len),
        F.lit("."), tail)
    positional = (F.when(exp.isNull(), s)
                  .when(exp < 0, small)
                  .otherwise(large))
    # Only exponent forms need the rewrite; the test keeps the regular
    # expressions off the common path.
    return F.when(s.contains("E"), positional).otherwise(s)


def fill_counts(confirmed: Column, deaths: Column, recovered: Column,
                active: Column) -> dict[str, Column]:
    """Null counts become 0; a null ``active`` is derived from the others."""
    c = F.coalesce(confirmed, F.lit(0).cast("bigint"))
    d = F.coalesce(deaths, F.lit(0).cast("bigint"))
    r = F.coalesce(recovered, F.lit(0).cast("bigint"))
    a = F.coalesce(active, c - d - r)
    return {"confirmed": c, "deaths": d, "recovered": r, "active": a}


def harmonise_reports(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Harmonised report table from raw report rows with canonical names.

    The columns ``keep`` come first, unchanged.
    """
    df = align_columns(raw, {c: raw.schema[c].dataType for c in keep} | RAW_REPORT_COLUMNS)
    filled = fill_counts(F.col("confirmed"), F.col("deaths"),
                         F.col("recovered"), F.col("active"))
    lat_lon = F.concat(double_text(F.col("latitude")), F.lit(","),
                       double_text(F.col("longitude")))
    out = df.select(
        *keep, "report_file", "province_state", "country_region",
        parse_update_time(F.col("last_update")).alias("last_update"),
        "latitude", "longitude",
        filled["confirmed"].alias("confirmed"),
        filled["deaths"].alias("deaths"),
        filled["recovered"].alias("recovered"),
        filled["active"].alias("active"),
        "incidence_rate", "case_fatality_ratio", "admin2", "combined_key",
        lat_lon.alias("lat_lon"),
    )
    return out


STATE_REPORT_COLUMNS = [
    "province_state", "country_region", "last_update", "latitude", "longitude",
    "confirmed", "deaths", "recovered", "active", "fips", "incident_rate",
    "people_tested", "mortality_rate", "uid", "iso3", "testing_rate",
]

# Pseudo-state line of the state-level files that carries only recoveries.
PSEUDO_STATE = "Recovered"


def clean_state_reports(raw: DataFrame) -> DataFrame:
    """Cleaned state-level report lines.

    Drops the pseudo-state and lines without a state, makes a null
    ``active`` 0, derives a null ``recovered`` as confirmed - deaths - active,
    snaps coordinates to the 5e-8 grid and parses the update time.
    """
    kept = raw.where(F.col("province_state").isNotNull()
                     & (F.col("province_state") != F.lit(PSEUDO_STATE)))
    active = F.coalesce(F.col("active"), F.lit(0).cast("bigint"))
    recovered = F.coalesce(F.col("recovered"),
                           F.col("confirmed") - F.col("deaths") - active)
    out = kept.withColumns({
        "last_update": parse_with_format(F.col("last_update"), STATE_UPDATE_TIME_FORMAT),
        "latitude": snap(F.col("lat")),
        "longitude": snap(F.col("long_")),
        "active": active,
        "recovered": recovered,
    })
    return out.select(*STATE_REPORT_COLUMNS)
