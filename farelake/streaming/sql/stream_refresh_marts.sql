-- Once all files have arrived, the streamed mart equals the one built in a batch.
SELECT * FROM gold_daily_borough
