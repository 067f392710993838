-- The six full months before the as-of month, with the cells held for each.
WITH months AS (
  SELECT (7 - i)::INTEGER AS position, strftime(date_trunc('month', DATE '{as_of}') - to_months(i), '%Y%m') AS period
  FROM range(1, 7) t(i)
)
SELECT m.position, m.period, (SELECT count(*) FROM data_values v WHERE v.period = m.period) AS cells FROM months m
