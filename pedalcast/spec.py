"""Column roles, schemas and the fixed feature order of the demand model.

Everything that must agree between training, batch scoring and stream
scoring lives here, so the three jobs cannot drift apart.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# The nine observation columns shared by training rows, forecast requests and
# feed lines, in the position order of a feed line.
OBSERVATION_FIELDS: tuple[tuple[str, T.DataType], ...] = (
    ("datetime", T.StringType()),
    ("season", T.IntegerType()),
    ("holiday", T.IntegerType()),
    ("workingday", T.IntegerType()),
    ("weather", T.IntegerType()),
    ("temp", T.DoubleType()),
    ("atemp", T.DoubleType()),
    ("humidity", T.IntegerType()),
    ("windspeed", T.DoubleType()),
)
OBSERVATION_COLUMNS: tuple[str, ...] = tuple(name for name, _ in OBSERVATION_FIELDS)
OBSERVATION_SCHEMA = T.StructType(
    [T.StructField(name, dtype, True) for name, dtype in OBSERVATION_FIELDS]
)

# Labelled history as exported for training.
RENTAL_HOURS_SCHEMA = T.StructType(
    [T.StructField("obs_id", T.LongType(), True), T.StructField("station_id", T.LongType(), True)]
    + list(OBSERVATION_SCHEMA.fields)
    + [
        T.StructField("casual", T.IntegerType(), True),
        T.StructField("registered", T.IntegerType(), True),
        T.StructField("count", T.IntegerType(), True),
    ]
)

# Forecast requests: the observation columns without the target.
DEMAND_REQUESTS_SCHEMA = T.StructType(
    [T.StructField("req_id", T.LongType(), True), T.StructField("station_id", T.LongType(), True)]
    + list(OBSERVATION_SCHEMA.fields)
)

# Categorical codes: the two with a fixed 1-4 domain become indicator columns,
# the two with a learned domain are frequency indexed inside the model.
FIXED_DOMAIN_COLUMNS: tuple[str, ...] = ("season", "weather")
FIXED_DOMAIN_VALUES: tuple[int, ...] = (1, 2, 3, 4)
LEARNED_INDEX_COLUMNS: tuple[str, ...] = ("holiday", "workingday")
CATEGORICAL_COLUMNS: tuple[str, ...] = ("holiday", "workingday", "season", "weather")
NUMERIC_COLUMNS: tuple[str, ...] = ("temp", "atemp", "humidity", "windspeed")
DATE_PART_COLUMNS: tuple[str, ...] = ("day", "month", "year", "hour")


def indicator_columns(column: str, values=FIXED_DOMAIN_VALUES) -> list[str]:
    return [f"{column}_{v}" for v in values]


# The 18 model inputs in the slot order the saved model depends on.
FEATURE_ORDER: tuple[str, ...] = (
    "holiday_Index",
    "workingday_Index",
    "temp",
    "atemp",
    "humidity",
    "windspeed",
    "season_1",
    "season_2",
    "season_3",
    "season_4",
    "weather_1",
    "weather_2",
    "weather_3",
    "weather_4",
    "hour",
    "day",
    "month",
    "year",
)


@dataclass(frozen=True)
class ModelSpec:
    """Settings of the demand model; the defaults are the production ones."""

    label: str = "count"
    split_seed: int = 123
    train_fraction: float = 0.7
    max_iter: int = 10
    max_depth: int = 5
    max_bins: int = 32
    step_size: float = 0.1
    seed: int = 123
    features: tuple[str, ...] = field(default=FEATURE_ORDER)
