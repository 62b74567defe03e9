-- Covered range from the monthly file names trips_YYYY-MM.parquet.
WITH m AS (
  SELECT DISTINCT make_date(CAST(regexp_extract(source_file, '^trips_(\d{4})-(0[1-9]|1[0-2])\.parquet$', 1) AS INT),
                            CAST(regexp_extract(source_file, '^trips_(\d{4})-(0[1-9]|1[0-2])\.parquet$', 2) AS INT), 1) AS m
  FROM trip_records WHERE regexp_matches(source_file, '^trips_(\d{4})-(0[1-9]|1[0-2])\.parquet$'))
SELECT CAST(min(m) AS TIMESTAMP) AS range_start, CAST(max(m) + INTERVAL 1 MONTH AS TIMESTAMP) AS range_end,
       CAST(count(*) AS INT) AS months
FROM m
