"""Raw envelopes to the flat, typed standardised layout.

One ``select``: payload fields are lifted by name, both epochs are converted
leniently and the run date is stamped.  No row is filtered, deduplicated or
shuffled, so the row count is kept and the plan is a single map stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitlens.functions.dates import folder_to_run_date, run_date_int
from visitlens.functions.epoch import lenient_long
from visitlens.functions.masking import salted_sha256
from visitlens.schemas import PAYLOAD_FIELDS, RUN_DATE, STANDARDISED_COLUMNS

TEXT_FIELDS = ("distinct_id", "device_id", "referring_domain", "current_url", "device")
IDENTIFIERS = ("distinct_id", "device_id")


def flatten(envelopes: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``keep`` columns, the six payload fields as top-level text, and the emit time.

    A NULL payload gives NULL fields.  Nothing is trimmed, cast or recased.
    """
    return envelopes.select(
        *keep,
        *[F.col("_airbyte_data").getField(name).alias(name) for name in PAYLOAD_FIELDS],
        F.col("_airbyte_emitted_at"),
    )


def standardised_columns(run_date: Column, mask_salt: str | None = None) -> list[Column]:
    """The eight standardised columns over an envelope frame."""
    payload = F.col("_airbyte_data")
    columns = []
    for name in TEXT_FIELDS:
        value = payload.getField(name)
        if mask_salt is not None and name in IDENTIFIERS:
            value = salted_sha256(value, mask_salt)
        columns.append(value.alias(name))
    columns.append(lenient_long(payload.getField("processed_time")).alias("event_processed_timestamp"))
    columns.append(lenient_long(F.col("_airbyte_emitted_at")).alias("airbyte_emitted_at_timestamp"))
    columns.append(run_date.cast("int").alias(RUN_DATE))
    return columns


def standardise(envelopes: DataFrame, run_date, mask_salt: str | None = None) -> DataFrame:
    """Standardise envelopes loaded on ``run_date``; the run date is not the event date."""
    out = envelopes.select(*standardised_columns(F.lit(run_date_int(run_date)), mask_salt))
    return out.select(*STANDARDISED_COLUMNS)


def standardise_by_folder(envelopes: DataFrame, load_day: str = "load_day", mask_salt: str | None = None,
                          extra: tuple[str, ...] = ()) -> DataFrame:
    """Standardise envelopes of many folders, each stamped with its own folder's run date.

    ``extra`` names further payload fields to keep as text, if the envelopes have them.
    """
    more = [F.col("_airbyte_data").getField(name).alias(name) for name in extra]
    return envelopes.select(*standardised_columns(folder_to_run_date(F.col(load_day)), mask_salt), *more)
