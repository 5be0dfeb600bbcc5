-- Every stored row with the reason it is unusable, NULL when valid.
SELECT asset_id, data_provider, data_provider_type, start_tms, end_tms, last_chg_tms, is_current, asset_country, asset_currency, asset_price, asset_maturity_tms, txn_start_tms, txn_end_tms, is_latest_txn,
       CASE WHEN last_chg_tms IS NULL THEN 'no_change_time'
            WHEN txn_end_tms < txn_start_tms THEN 'inverted_txn' END AS reason
FROM asset_history
