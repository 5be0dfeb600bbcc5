-- The winner table kept by the claims stream: the winner timeline over all claims.
WITH counted AS (
  SELECT c.*, r.rank_order
  FROM source_claims c JOIN source_ranking r ON r.data_source = c.data_source
  WHERE NOT coalesce(c.end_ts <= c.start_ts, false)
  QUALIFY row_number() OVER (PARTITION BY c.row_id, c.row_type, c.data_source, c.start_ts
                             ORDER BY (c.end_ts IS NOT NULL) DESC, c.change_ts DESC, c.claim_seq DESC) = 1
), points AS (
  SELECT row_id, row_type, start_ts AS point_ts FROM counted
  UNION
  SELECT row_id, row_type, end_ts FROM counted WHERE end_ts IS NOT NULL
), wp AS (
  SELECT * FROM (
    SELECT p.row_id, p.row_type, p.point_ts, c.row_value, c.data_source, c.change_ts, c.claim_seq,
           row_number() OVER (PARTITION BY p.row_id, p.row_type, p.point_ts
                              ORDER BY c.rank_order, c.change_ts DESC, c.start_ts, c.claim_seq DESC) AS rn
    FROM points p LEFT JOIN counted c
      ON c.row_id = p.row_id AND c.row_type = p.row_type AND c.start_ts <= p.point_ts
     AND (c.end_ts IS NULL OR p.point_ts < c.end_ts)
  ) WHERE rn = 1
), marked AS (
  SELECT *, (lag(point_ts) OVER w IS NULL OR row_value IS DISTINCT FROM lag(row_value) OVER w) AS is_new
  FROM wp WINDOW w AS (PARTITION BY row_id, row_type ORDER BY point_ts)
), seg AS (
  SELECT row_id, row_type, row_value, point_ts AS start_ts,
         lead(point_ts) OVER (PARTITION BY row_id, row_type ORDER BY point_ts) - INTERVAL 1 MICROSECOND AS end_ts,
         data_source, change_ts
  FROM marked WHERE is_new
)
SELECT * FROM seg WHERE row_value IS NOT NULL
