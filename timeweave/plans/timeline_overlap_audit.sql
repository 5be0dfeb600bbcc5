-- Overlaps and gaps between consecutive intervals of the full rating timeline.
WITH latest AS (
  SELECT *, coalesce(a_timstamp, last_chg_tms) AS eff
  FROM rating_log
  QUALIFY row_number() OVER (
    PARTITION BY asset_id, qlty_rat_srce_typ, start_tms
    ORDER BY coalesce(a_timstamp, last_chg_tms) DESC, log_seq DESC) = 1
), live AS (
  SELECT asset_id, qlty_rat_srce_typ, CAST(CAST(start_tms AS DATE) AS TIMESTAMP) AS effective_start_date,
         CAST(CAST(end_tms AS DATE) AS TIMESTAMP) AS end_day, rating_value, eff, log_seq
  FROM latest
  WHERE a_enttyp IS NOT NULL AND a_enttyp <> 'DL'
), per_day AS (
  SELECT * FROM live
  QUALIFY row_number() OVER (
    PARTITION BY asset_id, qlty_rat_srce_typ, effective_start_date ORDER BY eff DESC, log_seq DESC) = 1
), timeline AS (
  SELECT asset_id, qlty_rat_srce_typ, effective_start_date,
         coalesce(end_day, lead(effective_start_date) OVER (
           PARTITION BY asset_id, qlty_rat_srce_typ ORDER BY effective_start_date) - INTERVAL 1 DAY) AS effective_end_date
  FROM per_day
), audited AS (
  SELECT *, lead(effective_start_date) OVER (
           PARTITION BY asset_id, qlty_rat_srce_typ ORDER BY effective_start_date) AS next_start
  FROM timeline
)
SELECT asset_id, qlty_rat_srce_typ, effective_start_date, effective_end_date, next_start,
       CASE WHEN effective_end_date IS NULL OR effective_end_date >= next_start THEN 'overlap' ELSE 'gap' END AS issue
FROM audited
WHERE next_start IS NOT NULL
  AND (effective_end_date IS NULL OR effective_end_date >= next_start
       OR effective_end_date < next_start - INTERVAL 1 DAY)
