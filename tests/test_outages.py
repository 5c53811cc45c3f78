"""Outages of stations against a plain Python version, for any order and grouping of files."""

import datetime as dt
import os
import random

import pytest

from pedalcast.streaming.outages import outages, start_outage_stream, station_days

DAY = dt.timedelta(days=1)
START = dt.datetime(2022, 3, 1)


def _feed():
    """Made-up files: landing time and lines, some of them late, misdated, repeated or broken."""
    rng = random.Random(11)
    files = []
    for number in range(12):
        landed = START + dt.timedelta(hours=30 * number, minutes=5)
        lines = []
        for _ in range(6):
            hour = landed - dt.timedelta(hours=rng.choice([1, 3, 20, 60, 200, 24 * 364, 24 * 366, -2]))
            station = rng.choice(["0", "1", "2", "2", "", "x"])
            lines.append(f"{hour:%d-%m-%Y %H:%M},1,0,1,1,12.5,13.0,55,7.5,{station}")
        files.append((landed, [*lines, lines[0], "broken", "30-02-2022 01:00,1,0,1,1,12.5,13.0,55,7.5,1"]))
    return files


def _expected(files):
    seen = {}
    for landed, lines in files:
        for line in lines:
            fields = line.split(",")
            if len(fields) < 10 or not fields[9].isdigit() or line.startswith("30-02"):
                continue
            hour = dt.datetime.strptime(fields[0], "%d-%m-%Y %H:%M").replace(minute=0)
            if landed - 365 * DAY <= hour <= landed:
                seen.setdefault(int(fields[9]), set()).add(hour)
    now, found = max(landed for landed, _ in files), set()
    for station, hours in seen.items():
        hours = sorted(hours)
        found |= {(station, a, b, (b - a) // dt.timedelta(hours=1)) for a, b in zip(hours, hours[1:]) if b - a > DAY}
        if now - hours[-1] > DAY:
            found.add((station, hours[-1], None, None))
    return found


@pytest.mark.parametrize(("files_at_once", "backwards"), [(5, False), (None, True)])
def test_stream_matches_plain_python(spark, tmp_path, files_at_once, backwards):
    files, shown = _feed(), []
    landing = tmp_path / "landing"
    landing.mkdir()
    order = list(enumerate(files))[:: -1 if backwards else 1]
    for part in (order[:7], order[7:], []):
        for number, (landed, lines) in part:
            path = landing / f"f{number}.log"
            path.write_text("".join(f"{line}\r\n" for line in lines))
            stamp = landed.replace(tzinfo=dt.timezone.utc).timestamp()
            os.utime(path, (stamp, stamp))
        query = start_outage_stream(
            spark, str(landing), lambda rows, _: shown.append({tuple(r) for r in rows.collect()}), str(tmp_path / "checkpoint"),
            available_now=True, max_files_per_trigger=files_at_once,
        )
        query.awaitTermination()
        if part is order[:7]:
            assert shown[-1] == _expected([f for _, f in part])
    assert shown[-1] == _expected(files)


def test_exactly_a_day_is_no_outage_and_late_lines_end_one(spark):
    def line(hour, landed):
        return f"{hour:%d-%m-%Y %H:%M},1,0,1,1,12.5,13.0,55,7.5,4", landed.replace(tzinfo=dt.timezone.utc)

    def found(*rows):
        return sorted(map(tuple, outages(station_days(spark.createDataFrame(rows, "value string, landed_at timestamp"))).collect()))

    ends = [line(START, START), line(START + 2 * DAY, START + 2 * DAY)]
    assert found(*ends) == [(4, START, START + 2 * DAY, 48)]
    assert found(*ends, line(START + DAY, START + 3 * DAY)) == []
    assert found(*ends, line(START + DAY, START + 4 * DAY)) == [(4, START + 2 * DAY, None, None)]
