"""Coordinates of register rows: parse, reproject when the file says so, and
keep only pairs inside the city box."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordprep import profile
from recordprep.functions.geo import with_wgs84
from recordprep.functions.normalize import in_box, parse_decimal


def with_coord_system(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Attach the file's declared ``coord_system`` to each row."""
    side = files.select("file_id", "coord_system")
    return rows.join(side, "file_id", "left")


def raw_position(df: DataFrame, lambert_only_as: str = "convert") -> DataFrame:
    """Add ``latitude``/``longitude`` in degrees before the box check.

    Rows of EPSG:32198 files are converted from Lambert metres; others are
    read as degrees (x = longitude, y = latitude).  With
    ``lambert_only_as='null'`` Lambert rows get null instead.  The parsed
    values are their own projection, so each is parsed once per row."""
    is_lambert = F.coalesce(F.col("coord_system") == profile.QUEBEC_LAMBERT, F.lit(False))
    df = df.withColumns({
        "_pos_x": parse_decimal(F.col("centro_x")),
        "_pos_y": parse_decimal(F.col("centro_y")),
        "_pos_lambert": is_lambert,
    })
    if lambert_only_as == "null":
        df = df.withColumns({"_pos_lat": F.lit(None).cast("double"), "_pos_lon": F.lit(None).cast("double")})
    else:
        df = with_wgs84(df, F.when(F.col("_pos_lambert"), F.col("_pos_x")), F.when(F.col("_pos_lambert"), F.col("_pos_y")),
                        "_pos_lat", "_pos_lon")
    return df.withColumns({
        "latitude": F.when(F.col("_pos_lambert"), F.col("_pos_lat")).otherwise(F.col("_pos_y")),
        "longitude": F.when(F.col("_pos_lambert"), F.col("_pos_lon")).otherwise(F.col("_pos_x")),
    }).drop("_pos_x", "_pos_y", "_pos_lambert", "_pos_lat", "_pos_lon")


def boxed(df: DataFrame) -> DataFrame:
    """Null both coordinates unless the pair lies inside the box."""
    inside = in_box(F.col("latitude"), F.col("longitude"))
    return df.withColumns({
        "latitude": F.when(inside, F.col("latitude")),
        "longitude": F.when(inside, F.col("longitude")),
    })


def positions(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Rows with final ``latitude``/``longitude``: converted, parsed and
    box-checked, both null or both set."""
    return boxed(raw_position(with_coord_system(rows, files)))
