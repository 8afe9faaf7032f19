"""Builders for small test inputs. All stations, readings and data errors are synthetic."""

import csv
import io
import math
import random
import tarfile
from datetime import datetime, timedelta

from stationml.runtime import create_small_dataframe
from stationml.schema import FEED_SCHEMA, OBSERVATIONS_SCHEMA, RAW_COLUMNS

VALID_REPORT = {
    "station": "00000000001",
    "obs_date": "2024-04-26T00:44:00",
    "latitude": 78.1,
    "longitude": -162.9,
    "elevation": 687.0,
    "tmp": "-0031,1",
    "dew": "-0050,5",
    "slp": "10121,1",
    "wnd": "270,1,N,0017,1",
    "vis": "016000,1,N,1",
    "cig": "00150,1,M,N",
}

EDGE_CASE_VALUES = {
    "station": ["", " 00000000001", "Å\u00a0x", "a:b", "A0000000001", "a0000000001"],
    "obs_date": [
        *(
            None,
            "",
            "junk",
            "2024-02-30T00:00:00",
            "2024-04-26T25:00:00",
            "2024-04-26T24:00:00",
        ),
        *(
            "2024-04-26T10:00:60",
            "2024-4-26",
            "2024-04-26T10:00",
            "2024-04-26T10:00:00Z",
        ),
        *(
            " 2024-04-26",
            "2024-04-26\n",
            "0000-01-01",
            "2023-02-29",
            "2024-04-26t10:00:00",
        ),
        *(
            "2024-02-29",
            "2024-04-26 10:00:00",
            "2024-03-10T02:30:00",
            "2024-12-31T23:59:00",
        ),
    ],
    "latitude": [None, math.nan, -0.0, -3.0],
    "longitude": [None, math.nan],
    "elevation": [None, math.nan, -999.9],
    "tmp": [
        *(
            None,
            "",
            ",",
            ",1",
            "+0100",
            "+0100,",
            "+0100,3",
            "+0100,7",
            "+0100,07",
            "+0100, 3",
        ),
        *(
            "+0100,3 ",
            "+0100,A",
            "+0100,1,x",
            "+9999,1",
            "+9999,3",
            "9999,1",
            " +9999,1",
        ),
        *(
            "+0x10,1",
            "NaN,1",
            "////,1",
            "1e2,1",
            "12d,1",
            "1.5,1",
            "1.,1",
            ".5,1",
            " 12 ,1",
        ),
        *("\t12,1", "12\n,1", "١٢,1", "+-12,1", "-0000,1", "+0100,3\n"),
    ],
    "dew": [None, "+9999,9", "-0050,7", "x,1"],
    "slp": [None, "99999,1", "09999,1", "10121"],
    "wnd": [
        None,
        "999,3,V,0045,1",
        "270,1,N,9999,1",
        "270,1,N,0017",
        "270,1,N,0017,7",
        ",,,5,",
    ],
    "vis": [None, "999999,9,9,9", "99999,1,N,1", "000000,1"],
    "cig": [None, "99999,9,9,N", "22000,1,9,N", "00150,3,M,N"],
}


def make_report(**overrides):
    """Build a raw report from valid defaults and the given overrides."""
    return VALID_REPORT | overrides


def make_message(message_id, received_at="2025-01-05T10:00:00", **overrides):
    """Build a feed message containing a raw report."""
    envelope = {
        "message_id": message_id,
        "received_at": datetime.fromisoformat(received_at),
    }
    return envelope | make_report(**overrides)


def make_edge_case_reports(mixed=300):
    """Build one report per edge-case value, plus ``mixed`` reports that combine several."""
    rng = random.Random(1)
    single_field_cases = [
        make_report(**{name: value})
        for name, values in EDGE_CASE_VALUES.items()
        for value in values
    ]
    multi_field_cases = [
        make_report(
            **{
                name: rng.choice(EDGE_CASE_VALUES[name])
                for name in rng.sample(RAW_COLUMNS, 3)
            }
        )
        for _ in range(mixed)
    ]
    return single_field_cases + multi_field_cases


def make_weather_reports(count, seed=0, n_stations=8, year=2024):
    """Generate valid reports whose temperature is linear in dew point and nonlinear in hour."""
    rng, reports = random.Random(seed), []
    for _ in range(count):
        station = rng.randrange(n_stations)
        observed_at = datetime(year, 1, 1) + timedelta(
            minutes=rng.randrange(365 * 24 * 60)
        )
        dew = rng.randint(-100, 100)
        tmp = dew + 90 * (9 <= observed_at.hour <= 15) + rng.randint(0, 10)
        reports.append(
            make_report(
                station=f"{station:011d}",
                obs_date=observed_at.isoformat(),
                latitude=station * 13.7 % 140 - 60,
                longitude=station * station * 7.3 % 360 - 180,
                elevation=station * 613.0 % 2500,
                tmp=f"{tmp:+05d},1",
                dew=f"{dew:+05d},1",
                slp=f"{rng.randint(9900, 10300):05d},1",
                wnd=f"270,1,N,{rng.randrange(160):04d},1",
                vis=f"{rng.randint(1, 20) * 1000:06d},1,N,1",
                cig=f"{rng.randrange(200) * 30:05d},1,M,N",
            )
        )
    return reports


def make_raw_table(spark, reports):
    """Create a DataFrame from raw reports or feed messages."""
    schema = (
        FEED_SCHEMA if reports and "message_id" in reports[0] else OBSERVATIONS_SCHEMA
    )
    column_names = [column.split()[0] for column in schema.split(",")]
    return create_small_dataframe(
        spark, ([row.get(name) for name in column_names] for row in reports), schema
    )


def csv_bytes(
    reports, columns=RAW_COLUMNS, line_terminator="\n", quoting=csv.QUOTE_MINIMAL
):
    """Serialize reports as a station CSV file."""
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=line_terminator, quoting=quoting)
    writer.writerow("DATE" if name == "obs_date" else name.upper() for name in columns)
    writer.writerows([row.get(name) for name in columns] for row in reports)
    return buffer.getvalue().encode()


def archive_bytes(members, compressed=True):
    """Build a tar archive from (path, content) pairs.

    Content is bytes for a regular file, a target path for a symlink, or None for a directory.
    """
    buffer = io.BytesIO()
    with tarfile.open(fileobj=buffer, mode="w:gz" if compressed else "w") as archive:
        for path, content in members:
            member = tarfile.TarInfo(path)
            if isinstance(content, bytes):
                member.size = len(content)
                archive.addfile(member, io.BytesIO(content))
            else:
                member.type = tarfile.SYMTYPE if content else tarfile.DIRTYPE
                member.linkname = content or ""
                archive.addfile(member)
    return buffer.getvalue()


def write_files(directory, files):
    """Write files, keyed by relative path, under ``directory`` and return its path as a string."""
    directory.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(content)
    return str(directory)


def make_tree_node(
    prediction, feature=-1, threshold=0.0, left_child=-1, right_child=-1, gain=0.0
):
    """Build a serialized tree node, which is a leaf unless a split feature is given."""
    return {
        "feature": feature,
        "threshold": threshold,
        "left_child": left_child,
        "right_child": right_child,
        "prediction": prediction,
        "gain": gain,
        "row_count": 10,
    }


def make_model_record(name, **overrides):
    """Build a boosted model record with one stump: -5 degrees if dew point <= 0, otherwise 5."""
    stump = [
        make_tree_node(0.0, 1, 0.0, 1, 2, gain=25.0),
        make_tree_node(-5.0),
        make_tree_node(5.0),
    ]
    return {
        "model_name": name,
        "model_family": "boosted",
        "params": '{"maxIter": 1}',
        "input_cols": ["hour", "dew_point"],
        "scales": [],
        "coefficients": [],
        "intercept": 0.0,
        "trees": [{"weight": 1.0, "nodes": stump}],
    } | overrides


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


def stop(*_, **__):
    """Raise ``SimulatedCrash``. Patch this over the step at which a job should fail."""
    raise SimulatedCrash
