-- Finished months of the as-of year, with the cells held for each.
WITH months AS (
  SELECT printf('%04d%02d', year(DATE '{as_of}'), m) AS period FROM range(1, 13) t(m)
  WHERE m < month(DATE '{as_of}')
)
SELECT m.period, (SELECT count(*) FROM data_values v WHERE v.period = m.period) AS cells FROM months m
