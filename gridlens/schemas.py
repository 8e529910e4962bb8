"""Column names, declared schemas and fixed lists shared by every job.

The raw table is the merge of the source CSV files: measures arrive as
two-member structs (the number in ``member0``, the text of a value that
was not a number in ``member1``). The readings table is the flat,
cleaned form every report reads.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw column names, as the merged source files write them.
RAW_TIME = "Datetime__UTC_"
RAW_COUNTRY = "Country"
RAW_ZONE = "Zone_Id"
RAW_INTENSITY = "Carbon_intensity_gCO_eq_kWh__direct_"
RAW_CFE = "Carbon_free_energy_percentage__CFE__"
RAW_RENEWABLE = "Renewable_energy_percentage__RE__"
RAW_SOURCE_FILE = "source_file"
RAW_INGESTED_AT = "ingested_at"

MEASURE_STRUCT = T.StructType(
    [
        T.StructField("member0", T.DoubleType(), True),
        T.StructField("member1", T.StringType(), True),
    ]
)

# The four raw columns cleaning reads, with the types it expects.
REQUIRED_RAW_SCHEMA = T.StructType(
    [
        T.StructField(RAW_TIME, T.StringType(), True),
        T.StructField(RAW_COUNTRY, T.StringType(), True),
        T.StructField(RAW_INTENSITY, MEASURE_STRUCT, True),
        T.StructField(RAW_CFE, MEASURE_STRUCT, True),
    ]
)

# Every column of a source file, as declared when reading arriving files.
SOURCE_SCHEMA = T.StructType(
    [
        T.StructField(RAW_TIME, T.StringType(), True),
        T.StructField(RAW_COUNTRY, T.StringType(), True),
        T.StructField(RAW_ZONE, T.StringType(), True),
        T.StructField(RAW_INTENSITY, MEASURE_STRUCT, True),
        T.StructField(RAW_CFE, MEASURE_STRUCT, True),
        T.StructField(RAW_RENEWABLE, MEASURE_STRUCT, True),
        T.StructField("Data_Source", T.StringType(), True),
        T.StructField("Data_Estimated", T.BooleanType(), True),
        T.StructField("Data_Estimation_Method", T.StringType(), True),
        T.StructField(RAW_SOURCE_FILE, T.StringType(), True),
        T.StructField(RAW_INGESTED_AT, T.TimestampType(), True),
    ]
)

READINGS_SCHEMA = T.StructType(
    [
        T.StructField("ts", T.TimestampNTZType(), True),
        T.StructField("country", T.StringType(), True),
        T.StructField("carbon_intensity", T.DoubleType(), True),
        T.StructField("cfe", T.DoubleType(), True),
        T.StructField("year", T.IntegerType(), True),
        T.StructField("month", T.IntegerType(), True),
        T.StructField("day", T.IntegerType(), True),
        T.StructField("hour", T.IntegerType(), True),
    ]
)
READINGS_COLUMNS = [f.name for f in READINGS_SCHEMA.fields]

# The two analysed measures of the readings table.
METRICS = ("carbon_intensity", "cfe")
# Labels of the measures when stacked into one column.
METRIC_LABELS = {"carbon_intensity": "carbon-intensity", "cfe": "cfe"}

# Countries of the yearly, monthly and hourly reports.
REPORT_COUNTRIES = ("Italy", "Sweden")

# The 30 countries the clustering report groups, as written in clean rows.
COHORT_COUNTRIES = (
    "Austria", "Belgium", "France", "Finland", "Germany", "Great Britain",
    "Ireland", "Italy", "Norway", "Poland", "Czechia", "Slovenia", "Spain",
    "Sweden", "Switzerland", "USA", "United Arab Emirates", "China",
    "Mainland India", "Argentina", "Australia", "Brazil", "Algeria", "Egypt",
    "Japan", "Kenya", "Kuwait", "Mexico", "Qatar", "Seychelles",
)
COHORT_YEAR = 2024
