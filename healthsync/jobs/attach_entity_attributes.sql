-- Mentorship events with attributes of their person at the same org unit.
WITH {{entities_cte}},
ev AS (
  SELECT event AS event_id, trackedEntity AS tracked_entity, orgUnit AS ou_id FROM tracker_events
  WHERE program = (SELECT uid FROM hmis_metadata WHERE kind = 'program' AND code = 'MENTORSHIP')
    AND deleted IS NOT TRUE
    AND CAST(try_strptime(occurredAt, '%Y-%m-%dT%H:%M:%S.%g') AS DATE) BETWEEN DATE '2021-01-11' AND DATE '{as_of}'
)
SELECT ev.*, s.first_name, s.last_name, s.gender, s.position
FROM ev LEFT JOIN scan_entities s ON s.trackedEntity = ev.tracked_entity AND s.orgUnit = ev.ou_id
