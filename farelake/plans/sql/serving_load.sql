-- The staged, loaded and rejected records of each serving table.
SELECT
    upper(name) AS table_name,
    (SELECT count(*) FROM staged_records WHERE folder = name) AS staged,
    (SELECT count(DISTINCT file_name) FROM staged_records WHERE folder = name) AS files,
    (SELECT count(*) FROM accepted_records WHERE folder = name) AS records,
    (SELECT count(*) FROM load_rejects WHERE folder = name) AS rejected
FROM (VALUES ('daily_borough'), ('daily_zone'), ('daily_service')) folders(name)
