-- Every stored log row, as often as stored, as delivered by the change stream.
SELECT asset_id, qlty_rat_srce_typ, start_tms, end_tms, last_chg_tms, rating_value, a_enttyp, a_timstamp, log_seq
FROM rating_log
