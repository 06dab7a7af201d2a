-- Each different trip row once, whichever files it came in.
SELECT DISTINCT * EXCLUDE (year, month) FROM trips_raw
