"""Small building blocks shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordprep import profile
from recordprep.functions.normalize import unicode_trim


def building_id(raw: Column, placeholder: str = profile.PLACEHOLDER_ID) -> Column:
    """Trimmed building id; null for null, '' and the placeholder."""
    trimmed = unicode_trim(raw)
    return F.when((trimmed != "") & (trimmed != placeholder), trimmed)


def latest_by(df: DataFrame, key: str, order: list[str], payload: list[str], out: str = "latest") -> DataFrame:
    """Per ``key``, the row with the greatest ``order`` tuple, as a struct
    column ``out`` holding ``order`` and ``payload`` fields.

    A ``max`` over a struct is a hash aggregate with map-side partial
    aggregation, so a hot key is reduced in every task before the shuffle."""
    fields = [F.col(c) for c in order] + [F.col(c) for c in payload if c not in order]
    return df.groupBy(key).agg(F.max(F.struct(*fields)).alias(out))


def with_file_times(rows: DataFrame, files: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Attach ``exported_at`` (and ``extra`` file columns) to each row."""
    side = files.select("file_id", "exported_at", *extra)
    return rows.join(side, "file_id", "left")
