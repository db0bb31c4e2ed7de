-- One current row per alert from its event log.
WITH e AS (SELECT DISTINCT alert_id, action, event_time, actor_id, patient_id, alert_type, message, severity, log_id FROM alert_log),
s AS (
  SELECT alert_id, max(patient_id) AS patient_id, max(alert_type) AS alert_type, max(message) AS message,
    arg_max(severity, (event_time, log_id)) AS sev,
    min(event_time) FILTER (WHERE action = 'created') AS created_at,
    min(event_time) FILTER (WHERE action = 'acknowledged') AS acknowledged_at,
    arg_min(actor_id, (event_time, actor_id)) FILTER (WHERE action = 'acknowledged') AS acknowledged_by,
    min(event_time) FILTER (WHERE action = 'resolved') AS resolved_at,
    coalesce(bool_or(action = 'escalated'), false) AS escalated
  FROM e GROUP BY alert_id
)
SELECT alert_id, patient_id, alert_type,
  upper(substr(trim(sev), 1, 1)) || lower(substr(trim(sev), 2)) AS severity, message, created_at, acknowledged_at,
  acknowledged_by, resolved_at,
  CASE WHEN resolved_at IS NOT NULL THEN 'resolved' WHEN acknowledged_at IS NOT NULL THEN 'acknowledged' ELSE 'pending' END AS status,
  escalated
FROM s
