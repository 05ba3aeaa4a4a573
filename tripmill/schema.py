"""Trip schemas, keys and partition columns for each layer, and labels for coded values."""

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"

# Columns required in every upload, with the types used in Bronze.
SOURCE_SCHEMA = StructType(
    [
        StructField("VendorID", LongType()),
        StructField(PICKUP, TimestampNTZType()),
        StructField(DROPOFF, TimestampNTZType()),
        StructField("passenger_count", DoubleType()),
        StructField("trip_distance", DoubleType()),
        StructField("RatecodeID", DoubleType()),
        StructField("store_and_fwd_flag", StringType()),
        StructField("PULocationID", LongType()),
        StructField("DOLocationID", LongType()),
        StructField("payment_type", LongType()),
        StructField("fare_amount", DoubleType()),
        StructField("extra", DoubleType()),
        StructField("mta_tax", DoubleType()),
        StructField("tip_amount", DoubleType()),
        StructField("tolls_amount", DoubleType()),
        StructField("improvement_surcharge", DoubleType()),
        StructField("total_amount", DoubleType()),
        StructField("congestion_surcharge", DoubleType()),
        StructField("airport_fee", DoubleType()),
    ]
)
SOURCE_COLUMNS = tuple(SOURCE_SCHEMA.names)

# An ingested trip: the source columns plus lineage metadata (landed file and ingestion time).
TRIP_SCHEMA = StructType(
    [
        *SOURCE_SCHEMA,
        StructField("source_file", StringType()),
        StructField("ingestion_timestamp", TimestampNTZType()),
    ]
)

# The charges that make up total_amount.
CHARGE_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
)

# Trips have no ID, so vendor, timestamps and route serve as a natural key for looking one up.
ROUTE_KEY = ("PULocationID", "DOLocationID")
JOURNEY_KEY = ("VendorID", PICKUP, DROPOFF, *ROUTE_KEY)

# Trip measures, in dollars, miles and minutes respectively.
MEASURE_COLUMNS = ("total_amount", "trip_distance", "trip_duration_minutes")

# The payment_type codes that are labeled in reports.
DISPUTE_PAYMENT_TYPE = 4
PAYMENT_LABELS = {
    0: "Flex Fare",
    2: "Cash",
    3: "No Charge",
    DISPUTE_PAYMENT_TYPE: "Dispute",
}

BRONZE_PARTITIONS = ("year", "month")
SILVER_PARTITIONS = ("pickup_date",)
