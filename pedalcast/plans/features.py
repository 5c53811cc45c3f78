"""Feature-step queries over the labelled history and the forecast requests.

Each query reads its table from a folder and applies one step of the
feature preparation, so each step can be inspected and tested on its own.
The ``*_SQL`` constants state the same results in DuckDB over views named
after the tables; tests compare the two.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalcast.functions.datetime import DAY_FIRST, YEAR_FIRST
from pedalcast.operators.features import (
    cast_categoricals as cast_categorical_columns,
    one_hot_fixed,
    prepare_observations,
    rename_label as rename_target,
    with_calendar_hour,
    with_date_parts,
    with_rebuilt_datetime,
)
from pedalcast.operators.indexing import index_maps, one_hot_learned as learned_encoder, string_indexer
from pedalcast.plans import duck
from pedalcast.sources.tables import read_table
from pedalcast.spec import CATEGORICAL_COLUMNS, FEATURE_ORDER, LEARNED_INDEX_COLUMNS

_PARTS = duck.date_parts()
_PARTS_YMD = duck.date_parts(layout="ymd")
_INDICATORS = ", ".join(
    f"{duck.indicator(c, v)} AS {c}_{v}" for c in ("season", "weather") for v in (1, 2, 3, 4)
)


def cast_categoricals(spark: SparkSession, folder: str) -> DataFrame:
    """The four categorical codes as plain decimal text."""
    df = read_table(spark, folder, "rental_hours")
    return cast_categorical_columns(df.select("obs_id", "season", "holiday", "workingday", "weather"))


CAST_CATEGORICALS_SQL = """
SELECT obs_id, CAST(season AS VARCHAR) AS season, CAST(holiday AS VARCHAR) AS holiday,
       CAST(workingday AS VARCHAR) AS workingday, CAST(weather AS VARCHAR) AS weather
FROM rental_hours
"""


def one_hot_season_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Season and weather as four 0/1 indicators each over the codes 1-4."""
    df = read_table(spark, folder, "rental_hours").select("obs_id", "season", "weather")
    return one_hot_fixed(one_hot_fixed(df, "season"), "weather")


ONE_HOT_SEASON_WEATHER_SQL = f"SELECT obs_id, {_INDICATORS} FROM rental_hours"


def rename_label(spark: SparkSession, folder: str) -> DataFrame:
    """The history with its target column named ``label``."""
    return rename_target(read_table(spark, folder, "rental_hours"), "count")


RENAME_LABEL_SQL = """
SELECT obs_id, station_id, datetime, season, holiday, workingday, weather, temp, atemp,
       humidity, windspeed, casual, registered, "count" AS label
FROM rental_hours
"""


def datetime_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Integer day, month, year and hour from day-first text, by token position."""
    df = read_table(spark, folder, "rental_hours").select("obs_id", "datetime")
    return with_date_parts(df, layout=DAY_FIRST)


DATETIME_PARTS_SQL = (
    "SELECT obs_id, datetime, "
    + ", ".join(f"{v} AS {k}" for k, v in _PARTS.items())
    + " FROM rental_hours"
)


def datetime_parts_ymd(spark: SparkSession, folder: str) -> DataFrame:
    """The same parts read with the year-first layout."""
    df = read_table(spark, folder, "rental_hours").select("obs_id", "datetime")
    return with_date_parts(df, layout=YEAR_FIRST).select("obs_id", "datetime", "day", "month", "year", "hour")


DATETIME_PARTS_YMD_SQL = (
    "SELECT obs_id, datetime, "
    + ", ".join(f"{_PARTS_YMD[k]} AS {k}" for k in ("day", "month", "year", "hour"))
    + " FROM rental_hours"
)


def datetime_validity(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the text names a real calendar hour, and that hour without time zone."""
    df = read_table(spark, folder, "rental_hours").select("obs_id", "datetime")
    return with_calendar_hour(df)


DATETIME_VALIDITY_SQL = f"""
SELECT obs_id, datetime, h IS NOT NULL AS valid, h AS obs_hour
FROM (SELECT obs_id, datetime, {duck.calendar_hour_of()} AS h FROM rental_hours)
"""


def datetime_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Unpadded year-first text rebuilt from the four parts."""
    df = with_date_parts(read_table(spark, folder, "rental_hours").select("obs_id", "datetime"))
    return with_rebuilt_datetime(df).select("obs_id", "rebuilt")


DATETIME_REBUILD_SQL = f"""
SELECT obs_id, CAST(year AS VARCHAR) || '-' || CAST(month AS VARCHAR) || '-' || CAST(day AS VARCHAR)
       || ' ' || CAST(hour AS VARCHAR) || ':00:00' AS rebuilt
FROM (SELECT obs_id, {_PARTS['day']} AS day, {_PARTS['month']} AS month, {_PARTS['year']} AS year,
             {_PARTS['hour']} AS hour FROM rental_hours)
"""


def prepare_training_features(spark: SparkSession, folder: str) -> DataFrame:
    """Every stateless feature step applied to the labelled history."""
    df = read_table(spark, folder, "rental_hours")
    return prepare_observations(df, ["obs_id", "station_id"], label="count")


def _prepared_sql(ids: str, table: str, label: str) -> str:
    parts = ", ".join(f"{_PARTS[k]} AS {k}" for k in ("day", "month", "year", "hour"))
    return f"""
SELECT {ids}, datetime, CAST(holiday AS VARCHAR) AS holiday, CAST(workingday AS VARCHAR) AS workingday,
       temp, atemp, humidity, windspeed, {label}{_INDICATORS}, {parts}
FROM {table}
"""


PREPARE_TRAINING_FEATURES_SQL = _prepared_sql("obs_id, station_id", "rental_hours", '"count" AS label, ')


def prepare_scoring_features(spark: SparkSession, folder: str) -> DataFrame:
    """The same steps applied to forecast requests, which carry no label."""
    df = read_table(spark, folder, "demand_requests")
    return prepare_observations(df, ["req_id", "station_id"])


PREPARE_SCORING_FEATURES_SQL = _prepared_sql("req_id, station_id", "demand_requests", "")


def _index_model(df: DataFrame, columns):
    """Frequency indexes learned over every row of ``df`` (NULL is no category)."""
    return string_indexer(columns).fit(df)


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """The 18 model inputs of each complete row, packed in slot order."""
    df = read_table(spark, folder, "rental_hours")
    prepared = prepare_observations(df, ["obs_id"], label="count")
    indexer = _index_model(prepared, LEARNED_INDEX_COLUMNS)
    raw_inputs = [c for c in FEATURE_ORDER if not c.endswith("_Index")] + list(LEARNED_INDEX_COLUMNS)
    complete = prepared.dropna(subset=raw_inputs)
    assembled = VectorAssembler(inputCols=list(FEATURE_ORDER), outputCol="features").transform(
        indexer.transform(complete)
    )
    return assembled.select("obs_id", vector_to_array("features").alias("features"))


def _rank_sql(columns, where: str = "") -> str:
    unions = " UNION ALL ".join(
        f"SELECT '{c}' AS \"column\", CAST({c} AS VARCHAR) AS label FROM rental_hours {where}"
        for c in columns
    )
    return f"""
SELECT "column", label, frequency,
       CAST(row_number() OVER (PARTITION BY "column" ORDER BY frequency DESC, label ASC) - 1 AS DOUBLE) AS "index"
FROM (SELECT "column", label, count(*) AS frequency FROM ({unions}) WHERE label IS NOT NULL GROUP BY ALL)
"""


ASSEMBLE_FEATURES_SQL = f"""
WITH idx AS ({_rank_sql(["holiday", "workingday"])}),
prep AS (
  SELECT obs_id, CAST(holiday AS VARCHAR) AS holiday, CAST(workingday AS VARCHAR) AS workingday,
         temp, atemp, humidity, windspeed, {_INDICATORS},
         {_PARTS['hour']} AS hour, {_PARTS['day']} AS day, {_PARTS['month']} AS month, {_PARTS['year']} AS year
  FROM rental_hours
)
SELECT obs_id, [h."index", w."index", temp, atemp, CAST(humidity AS DOUBLE), windspeed,
                season_1, season_2, season_3, season_4, weather_1, weather_2, weather_3, weather_4,
                hour, day, month, year]::DOUBLE[] AS features
FROM prep
JOIN idx h ON h."column" = 'holiday' AND h.label = prep.holiday
JOIN idx w ON w."column" = 'workingday' AND w.label = prep.workingday
WHERE temp IS NOT NULL AND atemp IS NOT NULL AND humidity IS NOT NULL AND windspeed IS NOT NULL
  AND hour IS NOT NULL AND day IS NOT NULL AND month IS NOT NULL AND year IS NOT NULL
"""


def string_index_holiday_workingday(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency-ranked index maps of holiday and workingday over every row."""
    return index_maps(read_table(spark, folder, "rental_hours"), LEARNED_INDEX_COLUMNS)


STRING_INDEX_HOLIDAY_WORKINGDAY_SQL = _rank_sql(["holiday", "workingday"])


def string_index_all_categoricals(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency-ranked index maps of all four categorical columns, in one scan."""
    return index_maps(read_table(spark, folder, "rental_hours"), CATEGORICAL_COLUMNS)


STRING_INDEX_ALL_CATEGORICALS_SQL = _rank_sql(["holiday", "workingday", "season", "weather"])


def _learned_encoding(df: DataFrame) -> DataFrame:
    """Season and weather indexes and drop-last one-hot vectors, learned over all rows."""
    encoder = learned_encoder(["season", "weather"])
    fitted = Pipeline(stages=encoder.getStages()).fit(df)
    complete = df.filter(F.col("season").isNotNull() & F.col("weather").isNotNull())
    return fitted.transform(complete)


def one_hot_learned(spark: SparkSession, folder: str) -> DataFrame:
    """Season and weather as learned indexes and drop-last indicator vectors."""
    df = read_table(spark, folder, "rental_hours").select("obs_id", "season", "weather")
    encoded = _learned_encoding(df)
    return encoded.select(
        "obs_id",
        "season_Index",
        vector_to_array("season_Val").alias("season_Val"),
        "weather_Index",
        vector_to_array("weather_Val").alias("weather_Val"),
    )


def _one_hot_sql(col: str) -> str:
    return (
        f"list_transform(range(CAST((SELECT max(\"index\") FROM idx WHERE \"column\" = '{col}') AS BIGINT)), "
        f"lambda i: CASE WHEN i = {col}_Index THEN 1.0 ELSE 0.0 END)::DOUBLE[]"
    )


_LEARNED_CTE = f"""
idx AS ({_rank_sql(["season", "weather"])}),
enc AS (
  SELECT r.*, s."index" AS season_Index, w."index" AS weather_Index
  FROM rental_hours r
  JOIN idx s ON s."column" = 'season' AND s.label = CAST(r.season AS VARCHAR)
  JOIN idx w ON w."column" = 'weather' AND w.label = CAST(r.weather AS VARCHAR)
)"""

ONE_HOT_LEARNED_SQL = f"""
WITH {_LEARNED_CTE}
SELECT obs_id, season_Index, {_one_hot_sql('season')} AS season_Val,
       weather_Index, {_one_hot_sql('weather')} AS weather_Val
FROM enc
"""

VARIANT_14 = (
    "holiday", "workingday", "temp", "atemp", "humidity", "windspeed",
    "season_Index", "weather_Index", "season_Val", "weather_Val", "hour", "day", "month", "year",
)
VARIANT_16 = (
    "holiday", "workingday", "temp", "atemp", "humidity", "windspeed", "casual", "registered",
    "season_Index", "weather_Index", "season_Val", "weather_Val", "hour", "day", "month", "year",
)


def variant_features(encoded: DataFrame, inputs) -> "F.Column":
    """The listed inputs spliced into one ``array<double>``; NULL if any input is NULL."""
    pieces = []
    complete = F.lit(True)
    for c in inputs:
        if c.endswith("_Val"):
            arr = vector_to_array(F.col(c))
        else:
            arr = F.array(F.col(c).cast("double"))
        complete = complete & F.col(c).isNotNull()
        pieces.append(arr)
    return F.when(complete, F.concat(*pieces))


def feature_set_variants(spark: SparkSession, folder: str) -> DataFrame:
    """The two alternative feature lists ('14' and '16') per complete row, from one scan."""
    df = with_date_parts(read_table(spark, folder, "rental_hours"))
    encoded = _learned_encoding(df)
    variants = F.explode(
        F.array(
            F.struct(F.lit("14").alias("variant"), variant_features(encoded, VARIANT_14).alias("features")),
            F.struct(F.lit("16").alias("variant"), variant_features(encoded, VARIANT_16).alias("features")),
        )
    )
    return (
        encoded.select("obs_id", variants.alias("v"))
        .select("obs_id", "v.variant", "v.features")
        .filter(F.col("features").isNotNull())
    )


def _variant_sql(name: str, inputs) -> str:
    pieces = []
    for c in inputs:
        if c.endswith("_Val"):
            pieces.append(_one_hot_sql(c[: -len("_Val")]))
        else:
            pieces.append(f"[CAST({c} AS DOUBLE)]")
    nonnull = " AND ".join(f"{c} IS NOT NULL" for c in inputs if not c.endswith("_Val"))
    return f"SELECT obs_id, '{name}' AS variant, {' || '.join(pieces)} AS features FROM enc2 WHERE {nonnull}"


FEATURE_SET_VARIANTS_SQL = f"""
WITH {_LEARNED_CTE},
enc2 AS (
  SELECT *, {_PARTS['hour']} AS hour, {_PARTS['day']} AS day, {_PARTS['month']} AS month, {_PARTS['year']} AS year
  FROM enc
)
{_variant_sql('14', VARIANT_14)}
UNION ALL
{_variant_sql('16', VARIANT_16)}
"""
