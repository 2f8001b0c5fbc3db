"""Declared layouts of the raw, standardised and curated layers."""

from pyspark.sql import types as T

# Payload fields read from each envelope, by name.
PAYLOAD_FIELDS = (
    "distinct_id",
    "device_id",
    "referring_domain",
    "current_url",
    "device",
    "processed_time",
)

PAYLOAD_SCHEMA = T.StructType([T.StructField(name, T.StringType(), True) for name in PAYLOAD_FIELDS])

# The envelope as the extract tool writes it; only these keys are read.
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("_airbyte_emitted_at", T.StringType(), True),
        T.StructField("_airbyte_data", PAYLOAD_SCHEMA, True),
    ]
)

RUN_DATE = "_run_date"

STANDARDISED_SCHEMA = T.StructType(
    [
        T.StructField("distinct_id", T.StringType(), True),
        T.StructField("device_id", T.StringType(), True),
        T.StructField("referring_domain", T.StringType(), True),
        T.StructField("current_url", T.StringType(), True),
        T.StructField("device", T.StringType(), True),
        T.StructField("event_processed_timestamp", T.LongType(), True),
        T.StructField("airbyte_emitted_at_timestamp", T.LongType(), True),
        T.StructField(RUN_DATE, T.IntegerType(), True),
    ]
)
STANDARDISED_COLUMNS = tuple(f.name for f in STANDARDISED_SCHEMA.fields)

CURATED_SCHEMA = T.StructType(
    [
        T.StructField("domain_of_interest", T.StringType(), True),
        T.StructField("unique_events", T.LongType(), True),
        T.StructField("rank", T.IntegerType(), True),
        T.StructField(RUN_DATE, T.IntegerType(), True),
    ]
)
CURATED_COLUMNS = tuple(f.name for f in CURATED_SCHEMA.fields)
