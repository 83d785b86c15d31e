import datetime as dt
import os

from fleetshift.operators.trips import clean_trips
from fleetshift.sources.tables import TRIPS_SCHEMA


def write_month_folders(spark, root, name="trips"):
    """Trip files in pu_year/pu_month folders, one file per month, with a late and a far-off row."""
    rows = []
    for month in (1, 2, 3):
        for i in range(5):
            p = dt.datetime(2019, month, 3 + i, 8, 15)
            rows.append((1, p, p + dt.timedelta(minutes=20), 1, 1.5, str(i), "7", 1, 9.0, "N", 2019, month))
    late = dt.datetime(2019, 1, 31, 23, 50)
    rows.append((1, late, late + dt.timedelta(minutes=20), 1, 1.5, "1", "7", 1, 9.0, "N", 2019, 3))
    rows.append((1, dt.datetime(2041, 1, 1, 1, 0), dt.datetime(2041, 1, 1, 1, 30), 1, 1.5, "2", "7", 1, 9.0, "N", 2019, 2))
    rows.append((1, None, late, 1, 1.5, "2", "7", 1, 9.0, "N", 2019, 2))
    rows.append(rows[0])
    df = spark.createDataFrame(rows, TRIPS_SCHEMA)
    for month in (1, 2, 3):
        df.where(f"pu_month = {month}").drop("pu_year", "pu_month").coalesce(1).write.parquet(
            os.path.join(root, name, "pu_year=2019", f"pu_month={month}")
        )
    return df


def multiset(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_batch_scan_reads_month_folders(spark, scratch):
    from fleetshift.plans import jobs

    batch = write_month_folders(spark, os.path.join(scratch, "data"), name="trips.parquet")
    scanned = jobs.scan_trip_files(spark, os.path.join(scratch, "data"))
    cols = [f.name for f in TRIPS_SCHEMA.fields]
    assert multiset(scanned, cols) == multiset(batch, cols)
    assert [r.column_name for r in jobs.describe_trip_schema(spark, os.path.join(scratch, "data")).collect()][-2:] == [
        "pu_year",
        "pu_month",
    ]
