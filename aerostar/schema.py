"""Names, types and rules of the flight warehouse.

Everything here is plain data: the landed column names the warehouse keeps,
the text tokens that mean "missing", the warehouse's declared types and the
constraint rules the load checks before it writes anything.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 25 landed columns the warehouse keeps, in the order the cleaned table lists them.
KEPT_COLUMNS = (
    "FlightDate",
    "Marketing_Airline_Network",
    "IATA_Code_Marketing_Airline",
    "Origin",
    "OriginCityName",
    "OriginState",
    "OriginStateName",
    "Dest",
    "DestCityName",
    "DestState",
    "DestStateName",
    "DepDelay",
    "ArrDelay",
    "AirTime",
    "Distance",
    "Cancelled",
    "CancellationCode",
    "Diverted",
    "CarrierDelay",
    "WeatherDelay",
    "NASDelay",
    "SecurityDelay",
    "LateAircraftDelay",
    "TaxiOut",
    "TaxiIn",
)

# Field texts that mean "no value" in the landed CSV files (the usual CSV reader defaults).
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

TEXT_COLUMNS = (
    "Marketing_Airline_Network",
    "IATA_Code_Marketing_Airline",
    "Origin",
    "OriginCityName",
    "OriginState",
    "OriginStateName",
    "Dest",
    "DestCityName",
    "DestState",
    "DestStateName",
)

# Timing columns whose missing values count as zero minutes.
ZERO_IF_MISSING = ("DepDelay", "ArrDelay", "AirTime", "TaxiOut", "TaxiIn")
DELAY_CAUSE_COLUMNS = ("CarrierDelay", "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay")
FLAG_COLUMNS = ("Cancelled", "Diverted")
CANCELLATION_CODE_DEFAULT = "N/A"

# Landed measure column -> fact column.
MEASURE_NAMES = {
    "DepDelay": "dep_delay",
    "ArrDelay": "arr_delay",
    "AirTime": "air_time",
    "Distance": "distance",
    "Cancelled": "cancelled",
    "CancellationCode": "cancellation_code",
    "Diverted": "diverted",
    "CarrierDelay": "carrier_delay",
    "WeatherDelay": "weather_delay",
    "NASDelay": "nas_delay",
    "SecurityDelay": "security_delay",
    "LateAircraftDelay": "late_aircraft_delay",
    "TaxiOut": "taxi_out",
    "TaxiIn": "taxi_in",
}

MINUTES = T.DecimalType(7, 2)
MILES = T.DecimalType(8, 2)

# Fact columns in warehouse order with their warehouse types.
FACT_TYPES = (
    ("flight_key", T.LongType()),
    ("date_key", T.IntegerType()),
    ("airline_key", T.IntegerType()),
    ("origin_key", T.IntegerType()),
    ("dest_key", T.IntegerType()),
    ("flight_date", T.DateType()),
    ("dep_delay", MINUTES),
    ("arr_delay", MINUTES),
    ("air_time", MINUTES),
    ("distance", MILES),
    ("cancelled", T.ShortType()),
    ("cancellation_code", T.StringType()),
    ("diverted", T.ShortType()),
    ("carrier_delay", MINUTES),
    ("weather_delay", MINUTES),
    ("nas_delay", MINUTES),
    ("security_delay", MINUTES),
    ("late_aircraft_delay", MINUTES),
    ("taxi_out", MINUTES),
    ("taxi_in", MINUTES),
    ("flight_month", T.DateType()),
)
FACT_COLUMNS = tuple(name for name, _ in FACT_TYPES)

DIM_DATE_COLUMNS = (
    "date_key", "calendar_date", "day", "month", "month_name", "quarter",
    "year", "day_of_week", "day_name", "is_weekend",
)
DIM_AIRLINE_COLUMNS = ("airline_key", "airline_code", "airline_name")
DIM_AIRPORT_COLUMNS = ("airport_key", "airport_code", "city", "state_code", "state_name")

TABLE_NAMES = ("dim_date", "dim_airline", "dim_airport", "fact_flight")

TABLE_COMMENTS = {
    "dim_date": "Calendar dimension: one row per observed flight date.",
    "dim_airline": "Airline dimension: one row per marketing airline code.",
    "dim_airport": "Airport dimension: origins and destinations, one row per airport code.",
    "fact_flight": "Flight fact: one row per landed flight line, partitioned by flight month.",
}

# Declared text lengths of the warehouse columns, in characters.
MAX_LENGTHS = {
    ("dim_airline", "airline_code"): 10,
    ("dim_airline", "airline_name"): 100,
    ("dim_airport", "airport_code"): 10,
    ("dim_airport", "city"): 100,
    ("dim_airport", "state_code"): 5,
    ("dim_airport", "state_name"): 100,
    ("dim_date", "month_name"): 20,
    ("dim_date", "day_name"): 20,
    ("fact_flight", "cancellation_code"): 5,
}

# Columns that may not be null. City and state attributes of airports are optional.
NOT_NULL = {
    "dim_date": DIM_DATE_COLUMNS,
    "dim_airline": DIM_AIRLINE_COLUMNS,
    "dim_airport": ("airport_key", "airport_code"),
    "fact_flight": ("flight_key", "date_key", "airline_key", "origin_key", "dest_key",
                    "flight_date", "cancelled", "diverted"),
}

# Inclusive numeric ranges that fit the warehouse's decimal columns.
MINUTES_RANGE = (-99999.99, 99999.99)
MILES_RANGE = (-999999.99, 999999.99)
RANGES = {
    **{c: MINUTES_RANGE for c in ("dep_delay", "arr_delay", "air_time", "carrier_delay",
                                  "weather_delay", "nas_delay", "security_delay",
                                  "late_aircraft_delay", "taxi_out", "taxi_in")},
    "distance": MILES_RANGE,
}
FLAG_VALUES = {"cancelled": (0, 1), "diverted": (0, 1)}

# The months the warehouse declares partitions for.
FIRST_MONTH = "2023-01-01"
LAST_MONTH = "2024-12-01"
