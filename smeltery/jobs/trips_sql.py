"""DuckDB reference queries for the trip jobs, run against views named after the raw tables."""

ALL_TRIPS = "SELECT * FROM taxi_trips"

PLAUSIBLE_TRIPS = """
    SELECT * FROM taxi_trips
    WHERE pickup_zip IS NOT NULL AND dropoff_at > pickup_at
        AND (fare_amount > 0 OR trip_distance > 0)
"""

REPORTING_TRIPS = """
    SELECT pickup_zip::VARCHAR AS Pickup_Zip, dropoff_zip::BIGINT AS dropoff_zip,
        make_timestamp(epoch_us(pickup_at))::DATE AS PICKUP_AT,
        round(try_cast(fare_amount::VARCHAR AS DECIMAL(38, 18)), 1)::DECIMAL(38, 1) AS fare_amount,
        trip_distance, NULL::VARCHAR AS driver_note
    FROM taxi_trips
"""

ROW_COUNT_CHECK = "SELECT count(*) AS row_count, count(*) > 5 AS passed FROM taxi_trips"
