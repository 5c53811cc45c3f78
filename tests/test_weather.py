"""Filled weather readings against a plain search for the nearest hour."""

import datetime as dt
import math
import random

import pytest

from pedalcast.plans.weather import fill_weather

SCHEMA = "station_id long, datetime string, temp double, atemp double, humidity int, windspeed double"


def _known(value, column):
    return value is not None and not math.isnan(value) and not (column == 0 and value == -99)


def _filled(rows, every):
    """``rows`` as id to readings, each gap filled from the rows of ``every``; hours as datetimes or None."""
    means = []
    for c in range(4):
        hours = {}
        for _, hour, *readings in every:
            if hour and _known(readings[c], c):
                hours.setdefault(hour, []).append(readings[c])
        means.append({h: sum(v) / len(v) for h, v in hours.items()})
    result = {}
    for key, hour, *readings in rows:
        if hour and not all(_known(r, c) for c, r in enumerate(readings)):
            near = [min(m, key=lambda h: (abs(h - hour), h), default=None) for m in means]
            result[key] = [r if _known(r, c) else means[c].get(near[c]) for c, r in enumerate(readings)]
    return result


@pytest.mark.parametrize("no_wind", [False, True])
def test_gaps_take_the_nearest_hour(spark, scratch, no_wind):
    rng = random.Random(5)
    start = dt.datetime(2020, 12, 30)

    def row(key):
        hour = rng.choice([start + dt.timedelta(hours=rng.randrange(90)), start + dt.timedelta(days=rng.randrange(2000)), None])
        temp = rng.choice([None, -99.0, math.nan, 3.5, 20.25])
        return key, hour, temp, rng.choice([None, -99.0, 7.0]), rng.choice([None, None, 40, 61]), None if no_wind else rng.choice([math.nan, None, 1.5])

    history, requests = [row(i) for i in range(150)], [row(i) for i in range(100)]

    def table(rows, key):
        text = [(k, 1, h.strftime("%d-%m-%Y %H:17") if h else "31-02-2021 00:00", *readings) for k, h, *readings in rows]
        return spark.createDataFrame(text, f"{key} long, {SCHEMA}")

    # every third record is delivered twice
    written = fill_weather(table(history + history[::3], "obs_id"), table(requests, "req_id"), scratch)
    for rows, got, key in zip((history, requests), written, ("obs_id", "req_id"), strict=True):
        want = _filled(rows, history + requests)
        assert got.count() == len(rows)
        found = {r[key]: [r.temp, r.atemp, r.humidity, r.windspeed] for r in got.where("weather_filled").collect()}
        assert found.keys() == want.keys()
        for k in want:
            assert found[k] == pytest.approx(want[k]), k


def test_empty_tables(spark, scratch):
    history, requests = spark.createDataFrame([], f"obs_id long, {SCHEMA}"), spark.createDataFrame([], f"req_id long, {SCHEMA}")
    assert [t.count() for t in fill_weather(history, requests, scratch)] == [0, 0]
