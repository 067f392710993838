-- Monthly cells per source and period, and those entered over 60 days after the month ended.
SELECT source, period, count(*) AS rows,
       sum(CASE WHEN datediff('day', last_day(try_strptime(period || '01', '%Y%m%d')),
                              CAST(try_strptime(created, '%Y-%m-%dT%H:%M:%S.%g') AS DATE)) > 60
                THEN 1 ELSE 0 END) AS late_rows
FROM data_values
WHERE regexp_full_match(period, '[0-9]{6}') AND deleted IS NOT TRUE
GROUP BY source, period
