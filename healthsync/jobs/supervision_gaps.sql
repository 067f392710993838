-- Last visit and longest time without a visit of each facility due for supervision.
WITH due AS (
  SELECT DISTINCT unnest(org_units) AS org_unit FROM hmis_metadata WHERE kind = 'program' AND code = 'SUPERVISION'
),
visits AS (
  SELECT DISTINCT orgUnit AS org_unit, try_strptime(occurredAt, '%Y-%m-%dT%H:%M:%S.%g')::DATE AS visit FROM tracker_events
  WHERE program = (SELECT uid FROM hmis_metadata WHERE kind = 'program' AND code = 'SUPERVISION')
    AND deleted IS NOT TRUE AND status IN ('ACTIVE', 'COMPLETED')
    AND try_strptime(occurredAt, '%Y-%m-%dT%H:%M:%S.%g')::DATE BETWEEN DATE '2021-01-11' AND DATE '{as_of}'
),
gaps AS (SELECT *, visit - lag(visit) OVER (PARTITION BY org_unit ORDER BY visit) AS gap FROM visits)
SELECT d.org_unit, (SELECT name FROM hmis_metadata m WHERE m.uid = d.org_unit) AS ou_name, count(g.visit) AS visits,
       max(g.visit) AS last_visit, DATE '{as_of}' - max(g.visit) AS days_since,
       greatest(max(g.gap), DATE '{as_of}' - max(g.visit)) AS longest_gap
FROM due d LEFT JOIN gaps g ON g.org_unit = d.org_unit WHERE d.org_unit IS NOT NULL GROUP BY d.org_unit
