-- Log records that change their key's current rating: the state after each record from all records up to it.
WITH log AS (
  SELECT *, coalesce(a_timstamp, last_chg_tms) AS eff FROM rating_log
  QUALIFY row_number() OVER (PARTITION BY log_seq) = 1
), known AS (
  SELECT r.log_seq AS upto, e.*
  FROM log r JOIN log e
    ON e.asset_id = r.asset_id AND e.qlty_rat_srce_typ = r.qlty_rat_srce_typ AND e.log_seq <= r.log_seq
  QUALIFY row_number() OVER (PARTITION BY r.log_seq, e.start_tms ORDER BY e.eff DESC, e.log_seq DESC) = 1
), last_interval AS (
  SELECT upto, CASE WHEN end_tms IS NULL THEN rating_value END AS rating
  FROM known WHERE a_enttyp IS NOT NULL AND a_enttyp <> 'DL'
  QUALIFY row_number() OVER (PARTITION BY upto ORDER BY CAST(start_tms AS DATE) DESC, eff DESC, log_seq DESC) = 1
), steps AS (
  SELECT log_seq, asset_id, qlty_rat_srce_typ,
         lag(rating) OVER (PARTITION BY asset_id, qlty_rat_srce_typ ORDER BY log_seq) AS old_rating,
         rating AS new_rating, eff AS change_tms
  FROM log LEFT JOIN last_interval ON upto = log_seq
)
SELECT * FROM steps WHERE old_rating IS DISTINCT FROM new_rating
