"""Table layouts, keys and column maps shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# Sources as written in the landed-file register.
FLU_SOURCE = "cdc"
HOSPITAL_SOURCE = "hhs"

# Raw feed columns besides the landing columns (seq, file_id), in feed order.
FLU_FEED_COLUMNS = [
    "release_date", "region", "issue", "epiweek", "lag",
    "num_ili", "num_patients", "num_providers",
    "num_age_0", "num_age_1", "num_age_2", "num_age_3", "num_age_4", "num_age_5",
    "wili", "ili",
]
HOSPITAL_FEED_COLUMNS = [
    "state", "date",
    "inpatient_beds", "inpatient_beds_used", "inpatient_beds_used_covid",
    "total_staffed_adult_icu_beds",
    "staffed_icu_adult_patients_confirmed_and_suspected_covid",
    "previous_day_admission_adult_covid_confirmed",
    "previous_day_admission_adult_covid_suspected",
    "critical_staffing_shortage_today_yes",
]

# Columns a feed must carry for curation, in report order.
FLU_REQUIRED = ["epiweek", "region", "ili", "wili", "num_ili", "num_patients"]
HOSPITAL_REQUIRED = [
    "date", "state", "inpatient_beds", "inpatient_beds_used",
    "staffed_icu_adult_patients_confirmed_and_suspected_covid",
    "previous_day_admission_adult_covid_confirmed",
    "previous_day_admission_adult_covid_suspected",
]

# Hospital measures parsed as numbers.
HOSPITAL_MEASURES = [
    "inpatient_beds", "inpatient_beds_used",
    "staffed_icu_adult_patients_confirmed_and_suspected_covid",
    "previous_day_admission_adult_covid_confirmed",
    "previous_day_admission_adult_covid_suspected",
]

FLU_WEEKLY = T.StructType([
    T.StructField("epiweek", T.IntegerType()),
    T.StructField("week_ending", T.DateType()),
    T.StructField("state", T.StringType()),
    T.StructField("ili_pct", T.DoubleType()),
    T.StructField("wili_pct", T.DoubleType()),
    T.StructField("ili_cases", T.IntegerType()),
    T.StructField("patient_visits", T.IntegerType()),
])
FLU_KEY = ["epiweek", "state"]

HOSPITAL_DAILY = T.StructType([
    T.StructField("report_date", T.DateType()),
    T.StructField("state", T.StringType()),
    T.StructField("inpatient_beds", T.IntegerType()),
    T.StructField("inpatient_beds_used", T.IntegerType()),
    T.StructField("bed_utilization_pct", T.DoubleType()),
    T.StructField("icu_covid_patients", T.DoubleType()),
    T.StructField("covid_admissions", T.IntegerType()),
    T.StructField("covid_admissions_suspected", T.DoubleType()),
])
HOSPITAL_KEY = ["report_date", "state"]

# The hospital staging table keeps the first five curated columns.
STAGING_HOSPITAL_COLUMNS = [f.name for f in HOSPITAL_DAILY.fields[:5]]

# Curated column -> (raw column, how it is parsed).  "int" rounds half to
# even, "double" keeps the parsed number, "rate" rounds to three places.
FLU_CONFORM = {
    "ili_pct": ("ili", "rate"),
    "wili_pct": ("wili", "rate"),
    "ili_cases": ("num_ili", "int"),
    "patient_visits": ("num_patients", "int"),
}
HOSPITAL_CONFORM = {
    "inpatient_beds": ("inpatient_beds", "int"),
    "inpatient_beds_used": ("inpatient_beds_used", "int"),
    "icu_covid_patients": ("staffed_icu_adult_patients_confirmed_and_suspected_covid", "double"),
    "covid_admissions": ("previous_day_admission_adult_covid_confirmed", "int"),
    "covid_admissions_suspected": ("previous_day_admission_adult_covid_suspected", "double"),
}

# Dataset names used in reports and checks.
FLU_DATASET = "flu_weekly"
HOSPITAL_DATASET = "hospital_daily"

# Warehouse source dimension rows: (source_code, source_name).  Seeded into
# an empty dimension they get ids 1 and 2 in code order.
SOURCE_ROWS = [
    ("cdc_fluview", "CDC FluView (ILI)"),
    ("hhs_hospital", "HHS Hospital Capacity"),
]
FLU_SOURCE_CODE = "cdc_fluview"
HOSPITAL_SOURCE_CODE = "hhs_hospital"

DIM_SOURCE = T.StructType([
    T.StructField("source_id", T.IntegerType()),
    T.StructField("source_code", T.StringType()),
    T.StructField("source_name", T.StringType()),
])
DIM_LOCATION = T.StructType([
    T.StructField("location_id", T.IntegerType()),
    T.StructField("state_code", T.StringType()),
])
DIM_DATE = T.StructType([
    T.StructField("date_id", T.IntegerType()),
    T.StructField("full_date", T.DateType()),
    T.StructField("epiweek", T.IntegerType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
])
FACT_FLU = T.StructType([
    T.StructField("flu_fact_id", T.LongType()),
    T.StructField("date_id", T.IntegerType()),
    T.StructField("location_id", T.IntegerType()),
    T.StructField("source_id", T.IntegerType()),
    T.StructField("ili_pct", T.DoubleType()),
    T.StructField("wili_pct", T.DoubleType()),
    T.StructField("ili_cases", T.IntegerType()),
    T.StructField("patient_visits", T.IntegerType()),
])
FACT_HOSPITAL = T.StructType([
    T.StructField("hospital_fact_id", T.LongType()),
    T.StructField("date_id", T.IntegerType()),
    T.StructField("location_id", T.IntegerType()),
    T.StructField("source_id", T.IntegerType()),
    T.StructField("inpatient_beds", T.IntegerType()),
    T.StructField("inpatient_beds_used", T.IntegerType()),
    T.StructField("bed_utilization_pct", T.DoubleType()),
])

# Length limits of the warehouse text columns.
STATE_CODE_MAX = 10
SOURCE_CODE_MAX = 50
SOURCE_NAME_MAX = 200

# Fields of one record in a flu API envelope, in record order.
FLU_RECORD_FIELDS = FLU_FEED_COLUMNS


def landed_feed_schema(source: str) -> T.StructType:
    """Declared schema of a landed feed snapshot: seq, feed text, partition columns."""
    feed = HOSPITAL_FEED_COLUMNS if source == HOSPITAL_SOURCE else FLU_FEED_COLUMNS
    return T.StructType(
        [T.StructField("seq", T.LongType())]
        + [T.StructField(c, T.StringType()) for c in feed]
        + [T.StructField("run_date", T.DateType()), T.StructField("stamp", T.StringType())]
    )


def ddl(schema: T.StructType) -> str:
    """Render a schema as a column list for CREATE TABLE."""
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
