-- Per valid request and year: error statistics, plus the request's overall metrics.
WITH r AS (
  SELECT *, translate(lowest_year, '０１２３４５６７８９', '0123456789') AS y,
            translate(interval, '０１２３４５６７８９', '0123456789') AS w
  FROM score_requests),
c AS (
  SELECT request_id, model_name, y, w, CASE
      WHEN lower(model_name) = 'q' THEN 'quit'
      WHEN model_name = '' OR model_name NOT IN (SELECT dir_name FROM model_dirs) THEN 'unknown_model'
      WHEN lowest_year IS NULL OR NOT regexp_full_match(y, '[+-]?[0-9]+')
           OR NOT coalesce(TRY_CAST(y AS HUGEINT) BETWEEN -2147483648 AND 2147483647, false) THEN 'bad_year'
      WHEN interval IS NULL OR NOT regexp_full_match(w, '[+-]?[0-9]+')
           OR NOT coalesce(TRY_CAST(w AS HUGEINT) BETWEEN -2147483648 AND 2147483647, false) THEN 'bad_interval'
      ELSE 'ok' END AS status
  FROM r),
ok AS (SELECT request_id, model_name, CAST(y AS INTEGER) AS lowest_year_value FROM c WHERE status = 'ok'),
m AS (
  SELECT ok.request_id, s.label, abs(s.prediction - s.label) AS d
  FROM ok JOIN (SELECT DISTINCT * FROM scored_rows) s ON s.model = ok.model_name
  WHERE s.prediction IS NOT NULL AND s.label >= ok.lowest_year_value),
t AS (SELECT request_id, avg(d * d) AS mse, sqrt(avg(d * d)) AS rmse, avg(d) AS mae FROM m GROUP BY request_id),
l AS (
  SELECT request_id, label, count(*) AS n, avg(d) AS mean_error, max(d) AS max_error, min(d) AS min_error,
         stddev_samp(d) AS stddev_error
  FROM m GROUP BY request_id, label)
SELECT l.*, t.mse, t.rmse, t.mae FROM l JOIN t USING (request_id)
