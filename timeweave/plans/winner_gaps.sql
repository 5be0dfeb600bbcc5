-- Times between an entity attribute's claims that no ranked source covers, by brute force.
WITH counted AS (
  SELECT c.*
  FROM source_claims c JOIN source_ranking r ON r.data_source = c.data_source
  WHERE NOT coalesce(c.end_ts <= c.start_ts, false)
  QUALIFY row_number() OVER (PARTITION BY c.row_id, c.row_type, c.data_source, c.start_ts
                             ORDER BY (c.end_ts IS NOT NULL) DESC, c.change_ts DESC, c.claim_seq DESC) = 1
), ends AS (
  SELECT DISTINCT row_id, row_type, end_ts AS start_ts FROM counted WHERE end_ts IS NOT NULL
), uncovered AS (
  SELECT * FROM ends e
  WHERE NOT EXISTS (SELECT 1 FROM counted c WHERE c.row_id = e.row_id AND c.row_type = e.row_type
                    AND c.start_ts <= e.start_ts AND (c.end_ts IS NULL OR e.start_ts < c.end_ts))
)
SELECT u.row_id, u.row_type, u.start_ts, min(c.start_ts) - INTERVAL 1 MICROSECOND AS end_ts
FROM uncovered u JOIN counted c ON c.row_id = u.row_id AND c.row_type = u.row_type AND c.start_ts > u.start_ts
GROUP BY ALL
