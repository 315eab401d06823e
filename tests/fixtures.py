"""Small invented inputs for the hand-sized cases. All rows are made up for
the tests."""

from __future__ import annotations

import datetime as dt

from cytospark.schema import MARKERS, MEASUREMENT_SCHEMA

MEASUREMENT_HEADER = "sample,FSC-A,SSC-A,CD48,Ly6G,CD117,SCA1,CD11b,CD150,CD11c,B220,Ly6C,M9,M10,M11,M12,M13"

# Measurement lines of the count case: four rows pass the gate.
MEASUREMENT_ROWS = [
    "S1,0,0,0.5,1.5,2.5,3.5,4.5,5.5,6.5,7.5,8.5,9.5,10.5,11.5,12.5,13.5",
    "S1,150000,150000,0,0,-1,1,0,0,0,1,0,0,0,0,0,0",
    "S1,-1,10,0,0,1,1,0,0,0,1,0,0,0,0,0,0",
    "S2,10,150001,0,0,1,1,0,0,0,1,0,0,0,0,0,0",
    "S2,10,10,0,0,2,2,0,0,0,2,0,0,0,0,0,0",
    "S3,150001,10,0,0,1,1,0,0,0,1,0,0,0,0,0,0",
    "S3,10,-1,0,0,1,1,0,0,0,1,0,0,0,0,0,0",
    "S9,10,10,0,0,9,9,0,0,0,9,0,0,0,0,0,0",
]

EXPERIMENT_HEADER = "sample,date,experiment,day,subject,kind,instrument,researchers"

EXPERIMENT_ROWS = [
    "S1,2024-01-01,1,0,m1,control,I0,Zed; Bo",
    "S2,2024-01-02,1,1,m2,treated,I0,Zed;Al;Al;",
    "S3,2024-01-03,2,0,m3,control,I1,Cy",
    "S4,2024-01-04,2,1,m4,treated,I1,Di",
]


def measurement_frame(spark, rows=MEASUREMENT_ROWS):
    """Typed measurements from CSV text rows (invented values)."""
    out = []
    t0 = dt.datetime(2026, 1, 5, 12, 0, 0)
    for i, line in enumerate(rows):
        f = line.split(",")
        out.append(
            (i + 1, f[0], int(f[1]), int(f[2]), *[float(v) for v in f[3:17]], f"/files/{f[0]}.csv", i + 2,
             t0 + dt.timedelta(minutes=i), t0 + dt.timedelta(hours=1))
        )
    return spark.createDataFrame(out, MEASUREMENT_SCHEMA)


def experiment_frame(spark, rows=EXPERIMENT_ROWS):
    out = [tuple(line.split(",", 7)) for line in rows]
    return spark.createDataFrame(out, ", ".join(f"{c} string" for c in EXPERIMENT_HEADER.split(",")))


def points_frame(spark, values, ids=None):
    """One-dimensional points with ids 0, 1, ... in list order."""
    ids = ids if ids is not None else list(range(len(values)))
    return spark.createDataFrame([(int(i), [float(v)]) for i, v in zip(ids, values)], "event_id long, features array<double>")


__all__ = ["MARKERS"]
