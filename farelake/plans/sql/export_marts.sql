-- What the exported files of each mart hold.
SELECT * EXCLUDE (trips) FROM mart_figures
