-- Winning value of every entity attribute at 2021-06-30 12:00.
WITH counted AS (
  SELECT c.*, r.rank_order
  FROM source_claims c JOIN source_ranking r ON r.data_source = c.data_source
  WHERE NOT coalesce(c.end_ts <= c.start_ts, false)
  QUALIFY row_number() OVER (PARTITION BY c.row_id, c.row_type, c.data_source, c.start_ts
                             ORDER BY (c.end_ts IS NOT NULL) DESC, c.change_ts DESC, c.claim_seq DESC) = 1
)
SELECT row_id, row_type, row_value, data_source, change_ts
FROM counted
WHERE start_ts <= TIMESTAMP '2021-06-30 12:00:00'
  AND (end_ts IS NULL OR TIMESTAMP '2021-06-30 12:00:00' < end_ts)
QUALIFY row_number() OVER (PARTITION BY row_id, row_type
                           ORDER BY rank_order, change_ts DESC, start_ts, claim_seq DESC) = 1
