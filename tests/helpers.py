"""Small feed rows built by the tests."""

import datetime as dt

from tripmart.schemas import GREEN, YELLOW

LANDED = dt.datetime(2020, 2, 10, 12, 0)


def feed_rows(spark, spec, rows):
    """A feed table: ``rows`` are dicts of header -> text plus source_file and landed_at."""
    cols = ["source_file", "landed_at"] + spec.headers
    data = [tuple(r.get(c, LANDED if c == "landed_at" else None) for c in cols) for r in rows]
    schema = ", ".join(["source_file string", "landed_at timestamp_ntz"]
                       + [f"`{h}` string" for h in spec.headers])
    return spark.createDataFrame(data, schema)


def yellow(file, vendor="1", pickup="2020-01-05 08:00:00", dropoff="2020-01-05 08:10:00",
           pu="7", do="41", fare="10", dist="2.5", tip="1", total="12.3", payment="1",
           landed=LANDED, **extra):
    r = {"source_file": file, "landed_at": landed, "VendorID": vendor,
         "tpep_pickup_datetime": pickup, "tpep_dropoff_datetime": dropoff,
         "passenger_count": "1", "trip_distance": dist, "RatecodeID": "1",
         "store_and_fwd_flag": "N", "PULocationID": pu, "DOLocationID": do,
         "payment_type": payment, "fare_amount": fare, "extra": "0.5", "mta_tax": "0.5",
         "tip_amount": tip, "tolls_amount": "0", "improvement_surcharge": "0.3",
         "total_amount": total, "congestion_surcharge": "2.5"}
    r.update(extra)
    return r


def green(file, vendor="2", pickup="2020-01-05 08:00:00", dropoff="2020-01-05 08:10:00",
          pu="7", do="41", fare="10", dist="2.5", payment="1", trip_type="1", landed=LANDED,
          **extra):
    r = {"source_file": file, "landed_at": landed, "VendorID": vendor,
         "lpep_pickup_datetime": pickup, "lpep_dropoff_datetime": dropoff,
         "store_and_fwd_flag": "N", "RatecodeID": "1", "PULocationID": pu,
         "DOLocationID": do, "passenger_count": "1", "trip_distance": dist,
         "fare_amount": fare, "extra": "0.5", "mta_tax": "0.5", "tip_amount": "1",
         "tolls_amount": "0", "ehail_fee": None, "improvement_surcharge": "0.3",
         "total_amount": "12.3", "payment_type": payment, "trip_type": trip_type,
         "congestion_surcharge": None}
    r.update(extra)
    return r


def yellow_feed(spark, rows):
    return feed_rows(spark, YELLOW, rows)


def green_feed(spark, rows):
    return feed_rows(spark, GREEN, rows)


JAN = "yellow_tripdata_2020-01_000.csv.gz"
FEB = "yellow_tripdata_2020-02_000.csv.gz"
MAR = "yellow_tripdata_2020-03_000.csv.gz"
GJAN = "green_tripdata_2020-01_000.csv.gz"
GFEB = "green_tripdata_2020-02_000.csv.gz"
