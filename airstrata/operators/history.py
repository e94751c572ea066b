"""SCD Type 2 operators: validity intervals and snapshot-based version numbering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    inline,
    lead,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from airstrata.functions.timestamps import shift, wall_clock_literal
from airstrata.operators.projection import union_all
from airstrata.operators.timeline import DAY, Timeline

# The last version of a series ends one millisecond before OPEN_END_DATE,
# and any version that ends after CURRENT_VERSION_CUTOFF counts as current.
OPEN_END_DATE = "5999-01-01"
CURRENT_VERSION_CUTOFF = "5998-01-01"

TIE_SALT_BUCKETS = 256


def with_validity(
    df: DataFrame, series: Timeline, tie_breakers: Sequence[str], valid_to: str
) -> DataFrame:
    """Add ``valid_to``: one millisecond before the series' next row, or before ``OPEN_END_DATE``.

    Rows with the same timestamp are ordered by ``tie_breakers``, ascending with nulls last, so all
    but the last end before they start. Keys and timestamps must not be null.

    The window is partitioned by day, with a trailing marker row holding the series' next timestamp.
    Any number of rows may share a timestamp, so ties are first resolved within salted groups. Only
    each group's last row enters the daily window; superseded rows stay partitioned by salt.
    """
    time = col(series.time)
    is_marker = col("_is_marker")
    order = [time, *(col(name).asc_nulls_last() for name in tie_breakers)]
    salt = pmod(xxhash64(*tie_breakers), lit(TIE_SALT_BUCKETS))
    # Sorting is fastest with a high-cardinality leading column.
    salt_if_superseded = lead(salt).over(
        Window.partitionBy(time, *series.keys, salt).orderBy(*order)
    )

    marker_time = coalesce("next_day_start", wall_clock_literal(OPEN_END_DATE)).alias(
        series.time
    )
    days = series.days(df)
    markers = days.select(*series.keys, DAY, marker_time, lit(True).alias("_is_marker"))
    salted_df = df.withColumns({DAY: time.cast("date"), "_salt": salt_if_superseded})
    day_window = Window.partitionBy(*series.keys, DAY, "_salt").orderBy(
        is_marker, *order
    )
    next_time = when(col("_salt").isNull(), lead(time).over(day_window)).otherwise(time)
    return (
        union_all([salted_df, markers])
        .withColumn(valid_to, shift(next_time, -1, "MILLISECOND"))
        .filter(is_marker.isNull())
        .select(*df.columns, valid_to)
    )


def is_current(valid_to: Column) -> Column:
    return valid_to > wall_clock_literal(CURRENT_VERSION_CUTOFF)


def is_open(valid_to: Column) -> Column:
    """Return whether the version is open-ended, with no successor before ``OPEN_END_DATE``."""
    return next_version_start(valid_to) >= wall_clock_literal(OPEN_END_DATE)


def next_version_start(valid_to: Column) -> Column:
    """Return the start time of the next version, or ``OPEN_END_DATE`` if there is none."""
    return shift(valid_to, 1, "MILLISECOND")


def merge_scd2_snapshot(
    versions: DataFrame, snapshot: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Merge a full snapshot, with one row per non-null key, into an SCD Type 2 history.

    ``versions`` has the snapshot's columns, ``version_no``, ``is_current_flg`` and
    ``is_deleted_flg``. New, changed and reappearing keys get a version with the snapshot's values.
    Keys missing from the snapshot get a soft-delete version that retains their last values. The
    merge is idempotent.
    """
    value_cols = [name for name in snapshot.columns if name not in keys]
    current_df = versions.filter("is_current_flg").select(
        *keys, "version_no", struct(*value_cols, "is_deleted_flg").alias("old")
    )
    incoming_df = snapshot.select(
        *keys, struct(*value_cols, lit(False).alias("is_deleted_flg")).alias("new")
    )
    old = col("old")
    new = coalesce("new", old.withField("is_deleted_flg", lit(True)))
    unchanged = old.eqNullSafe(new)

    def build_version(record: Column, version_no: Column, is_latest: Column) -> Column:
        return record.withField("version_no", version_no).withField(
            "is_current_flg", is_latest
        )

    latest_versions = array(
        build_version(old, col("version_no"), unchanged),
        when(
            ~unchanged,
            build_version(new, coalesce("version_no", lit(0)) + 1, lit(True)),
        ),
    )
    merged_df = current_df.join(incoming_df, list(keys), "full").select(
        *keys, inline(array_compact(latest_versions))
    )
    return union_all([versions.filter(~col("is_current_flg")), merged_df])
