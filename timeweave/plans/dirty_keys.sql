-- Distinct keys of the batch between 50% and 60% of the last log position.
WITH bounds AS (SELECT (max(log_seq) * 5) // 10 AS lo, (max(log_seq) * 6) // 10 AS hi FROM rating_log)
SELECT DISTINCT asset_id, qlty_rat_srce_typ
FROM rating_log, bounds
WHERE log_seq > lo AND log_seq <= hi
