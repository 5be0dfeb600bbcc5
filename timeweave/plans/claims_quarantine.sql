-- First reason each claim is unusable, NULL when usable.
SELECT c.claim_seq, c.row_id, c.row_type, c.data_source,
       CASE WHEN r.rank_order IS NULL THEN 'unranked'
            WHEN c.end_ts <= c.start_ts THEN 'inverted'
            WHEN c.row_value IS NULL THEN 'no_value' END AS reason
FROM (SELECT DISTINCT * FROM source_claims) c LEFT JOIN source_ranking r ON r.data_source = c.data_source
