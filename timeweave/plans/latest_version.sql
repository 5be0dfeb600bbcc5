-- Newest log record per (asset, agency, raw start): latest effective change time, then highest log_seq.
SELECT asset_id, qlty_rat_srce_typ, start_tms, end_tms, last_chg_tms, rating_value, a_enttyp, a_timstamp, log_seq
FROM rating_log
QUALIFY row_number() OVER (
  PARTITION BY asset_id, qlty_rat_srce_typ, start_tms
  ORDER BY coalesce(a_timstamp, last_chg_tms) DESC, log_seq DESC) = 1
