-- Winning values of all attributes side by side, looked up at every boundary point of the entity.
WITH counted AS (
  SELECT c.*, r.rank_order
  FROM source_claims c JOIN source_ranking r ON r.data_source = c.data_source
  WHERE NOT coalesce(c.end_ts <= c.start_ts, false)
    AND c.row_type IN ('price', 'qty', 'coupon', 'country', 'currency', 'issuer_name')
  QUALIFY row_number() OVER (PARTITION BY c.row_id, c.row_type, c.data_source, c.start_ts
                             ORDER BY (c.end_ts IS NOT NULL) DESC, c.change_ts DESC, c.claim_seq DESC) = 1
), points AS (
  SELECT row_id, start_ts AS point_ts FROM counted
  UNION
  SELECT row_id, end_ts FROM counted WHERE end_ts IS NOT NULL
), active AS (
  SELECT p.row_id, p.point_ts, c.row_type, c.row_value
  FROM points p LEFT JOIN counted c
    ON c.row_id = p.row_id AND c.start_ts <= p.point_ts AND (c.end_ts IS NULL OR p.point_ts < c.end_ts)
  QUALIFY row_number() OVER (PARTITION BY p.row_id, p.point_ts, c.row_type
                             ORDER BY c.rank_order, c.change_ts DESC, c.start_ts, c.claim_seq DESC) = 1
), records AS (
  SELECT row_id, point_ts,
         max(row_value) FILTER (row_type = 'price') AS price,
         max(row_value) FILTER (row_type = 'qty') AS qty,
         max(row_value) FILTER (row_type = 'coupon') AS coupon,
         max(row_value) FILTER (row_type = 'country') AS country,
         max(row_value) FILTER (row_type = 'currency') AS currency,
         max(row_value) FILTER (row_type = 'issuer_name') AS issuer_name
  FROM active GROUP BY row_id, point_ts
), marked AS (
  SELECT *, row(price, qty, coupon, country, currency, issuer_name) AS r,
         lag(row(price, qty, coupon, country, currency, issuer_name)) OVER w AS before, lag(point_ts) OVER w AS earlier
  FROM records WINDOW w AS (PARTITION BY row_id ORDER BY point_ts)
), runs AS (
  SELECT *, lead(point_ts) OVER (PARTITION BY row_id ORDER BY point_ts) - INTERVAL 1 MICROSECOND AS end_ts
  FROM marked WHERE earlier IS NULL OR r IS DISTINCT FROM before
)
SELECT row_id, point_ts AS start_ts, end_ts, price, qty, coupon, country, currency, issuer_name
FROM runs WHERE coalesce(price, qty, coupon, country, currency, issuer_name) IS NOT NULL
