-- Day-granular rating timeline of the whole log.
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
)
SELECT asset_id, qlty_rat_srce_typ, rating_value, effective_start_date,
       coalesce(end_day, lead(effective_start_date) OVER (
         PARTITION BY asset_id, qlty_rat_srce_typ ORDER BY effective_start_date) - INTERVAL 1 DAY) AS effective_end_date,
       eff AS last_chg_tms
FROM per_day
