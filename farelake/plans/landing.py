"""Land published monthly files in the raw area."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, isnull, when

from farelake.functions.calendar import Month, in_months
from farelake.functions.columns import or_zero
from farelake.sources.literals import create_literal_df
from farelake.sources.raw_area import RawArea, month_folder
from farelake.sources.schemas import MONTH

log = logging.getLogger(__name__)


def land_month(source_df: DataFrame, raw: RawArea, year: int, month: int) -> bool:
    """Overwrite one month's folder with its rows from ``source_df``, and return whether there were any.

    This is a no-op if the month has no rows. It is idempotent and never modifies other months.
    """
    target_month = Month(year, month)
    month_df = source_df.filter(in_months([target_month]))
    if month_df.isEmpty():
        log.warning("No file was published for %s.", target_month)
        return False
    raw.write_months(month_df)
    raw.mark_landed([target_month])
    return True


def backfill(
    source_df: DataFrame,
    raw: RawArea,
    months: Sequence[Month],
    months_per_write: int = 12,
) -> DataFrame:
    """Land any of the given months not yet landed, and return the status of all of them.

    Months are written in batches to improve cluster utilization. Progress is recorded after each batch, so a restart
    repeats at most one. A month without source data is reported as 'missing' and does not block the others.
    """
    pending_months = sorted(set(months) - raw.landed_months())
    for start in range(0, len(pending_months), months_per_write):
        batch = pending_months[start : start + months_per_write]
        raw.write_months(source_df.filter(in_months(batch)))
        raw.mark_landed(batch)
    if missing_months := sorted(set(months) - raw.landed_months()):
        log.warning(
            "No file was published for %s.", ", ".join(map(str, missing_months))
        )

    folders = [(*month, month_folder(month)) for month in sorted(set(months))]
    months_df = create_literal_df(
        raw.spark, folders, {"year": "int", "month": "int", "folder": "string"}
    )
    counts_df = raw.read(set(months)).groupBy(*MONTH).agg(count("*").alias("found"))
    return months_df.join(counts_df, list(MONTH), "left").select(
        *months_df.columns,
        or_zero("found").alias("records"),
        when(isnull("found"), "missing").otherwise("landed").alias("status"),
    )
