-- Cumulative-sum test of each model's daily errors against those of its first 28 days.
WITH RECURSIVE errors AS (
  SELECT model, CAST(scored_at AS DATE) AS day, abs(prediction - label) AS d
  FROM (SELECT DISTINCT * FROM scored_rows) WHERE isfinite(prediction) AND isfinite(label) AND label <> 0),
first_day AS (SELECT model, min(day) AS first FROM errors GROUP BY model),
base AS (SELECT model, avg(d) AS m, stddev_samp(d) AS s FROM errors JOIN first_day USING (model) WHERE day < first + 28 GROUP BY model),
days AS (
  SELECT model, day, count(*) AS n, (avg(d) - any_value(m)) * sqrt(count(*)) / nullif(any_value(s), 0) AS z,
         row_number() OVER (PARTITION BY model ORDER BY day) AS i
  FROM errors JOIN first_day USING (model) JOIN base USING (model) WHERE day >= first + 28 GROUP BY model, day),
steps AS (
  SELECT *, CASE WHEN z IS NOT NULL THEN greatest(0, z - 1) END AS cusum FROM days WHERE i = 1
  UNION ALL
  SELECT d.*, CASE WHEN d.z IS NOT NULL THEN greatest(0, s.cusum + d.z - 1) END FROM steps s JOIN days d ON d.model = s.model AND d.i = s.i + 1)
SELECT model, day, n, z, cusum, cusum > 5 AS alarm FROM steps
