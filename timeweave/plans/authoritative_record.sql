-- One claim per entity, attribute, source and start: ended beats open, then newest.
SELECT row_id, row_type, data_source, row_value, start_ts, end_ts, change_ts, claim_seq
FROM source_claims
QUALIFY row_number() OVER (PARTITION BY row_id, row_type, data_source, start_ts
                           ORDER BY (end_ts IS NOT NULL) DESC, change_ts DESC, claim_seq DESC) = 1
