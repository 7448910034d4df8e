"""Schemas of the pipeline's layers and warehouse tables."""

from pyspark.sql import types as T

# Names of the seven daily variables requested from the forecast service, in
# request order, and the Silver column each one becomes.
DAILY_VARIABLES = [
    "temperature_2m_max",
    "temperature_2m_min",
    "precipitation_sum",
    "precipitation_probability_max",
    "wind_speed_10m_max",
    "wind_gusts_10m_max",
    "weather_code",
]
SILVER_NAME = {
    "temperature_2m_max": "temperature_max",
    "temperature_2m_min": "temperature_min",
    "precipitation_sum": "precipitation_sum",
    "precipitation_probability_max": "precipitation_probability_max",
    "wind_speed_10m_max": "wind_speed_max",
    "wind_gusts_10m_max": "wind_gusts_max",
    "weather_code": "weather_code",
}
# The six measures that are coerced to numbers and filled with 0 in Silver.
SILVER_MEASURES = [
    "temperature_max",
    "temperature_min",
    "precipitation_sum",
    "precipitation_probability_max",
    "wind_speed_max",
    "wind_gusts_max",
]

LOCATIONS = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lng", T.DoubleType()),
        T.StructField("country", T.StringType()),
        T.StructField("iso2", T.StringType()),
        T.StructField("admin_name", T.StringType()),
        T.StructField("capital", T.StringType()),
        T.StructField("population", T.LongType()),
        T.StructField("population_proper", T.LongType()),
    ]
)
REQUIRED_LOCATION_COLUMNS = ["city", "lat", "lng"]

# Bronze as read: measures stay text so one bad element cannot null its array.
DAILY = T.StructType(
    [T.StructField("time", T.ArrayType(T.StringType()))]
    + [T.StructField(name, T.ArrayType(T.StringType())) for name in DAILY_VARIABLES]
)
RAW_RESPONSE = T.StructType([T.StructField("daily", DAILY)])
BRONZE = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lng", T.DoubleType()),
        T.StructField("admin_name", T.StringType()),
        T.StructField("raw_response", RAW_RESPONSE),
        T.StructField("extracted_at", T.StringType()),
    ]
)

SILVER = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longtitude", T.DoubleType()),
        T.StructField("date", T.DateType()),
    ]
    + [T.StructField(m, T.DoubleType()) for m in SILVER_MEASURES]
    + [
        T.StructField("weather_code", T.IntegerType()),
        T.StructField("extracted_at", T.TimestampNTZType()),
    ]
)
SILVER_COLUMNS = [f.name for f in SILVER.fields]

DIM_CITIES = T.StructType(
    [
        T.StructField("city_id", T.LongType()),
        T.StructField("city_name", T.StringType()),
        T.StructField("lat", T.DecimalType(9, 6)),
        T.StructField("lng", T.DecimalType(9, 6)),
    ]
)

FACT = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("city_id", T.LongType()),
        T.StructField("forecast_date", T.DateType()),
        T.StructField("temp_max", T.DecimalType(4, 1)),
        T.StructField("temp_min", T.DecimalType(4, 1)),
        T.StructField("precipitation_sum", T.DecimalType(5, 1)),
        T.StructField("precipitation_probability_max", T.IntegerType()),
        T.StructField("wind_speed_max", T.DecimalType(5, 1)),
        T.StructField("wind_gusts_max", T.DecimalType(5, 1)),
        T.StructField("weather_code", T.IntegerType()),
        T.StructField("risk_score", T.DecimalType(5, 2)),
        T.StructField("risk_level", T.StringType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)
FACT_COLUMNS = [f.name for f in FACT.fields]
# The star-load output: the fact table with the owning city's name.
LOADED_FACT_COLUMNS = ["id", "city_id", "city_name"] + FACT_COLUMNS[2:]

# Risk levels, lowest first, exactly as stored.
RISK_LEVELS = ["faible", "modere", "eleve", "critique"]

FETCH_RESPONSES = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("request_id", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lng", T.DoubleType()),
        T.StructField("admin_name", T.StringType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("error", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)
