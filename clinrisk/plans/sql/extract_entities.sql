-- Symptom stems, measurements and time periods in each user message.
WITH e AS (
  SELECT id, conversation_id, message_text, list_filter(['fever', 'chills', 'shivering', 'pain', 'ache', 'confus', 'dizzy', 'breath', 'rapid heartbeat', 'sweat', 'cold', 'clammy'], lambda s: contains(lower(coalesce(message_text, '')), s)) AS symptoms,
    regexp_extract_all(coalesce(message_text, ''), '(?i)([0-9]+)[ \t\n\x0B\f\r]*(degrees|°C|°F)', 1) AS m_v0, regexp_extract_all(coalesce(message_text, ''), '(?i)([0-9]+)[ \t\n\x0B\f\r]*(degrees|°C|°F)', 2) AS m_u0, regexp_extract_all(coalesce(message_text, ''), '(?i)([0-9]+)[ \t\n\x0B\f\r]*(bpm|beats)', 1) AS m_v1, regexp_extract_all(coalesce(message_text, ''), '(?i)([0-9]+)[ \t\n\x0B\f\r]*(bpm|beats)', 2) AS m_u1, regexp_extract_all(coalesce(message_text, ''), '(?i)([0-9]+)[ \t\n\x0B\f\r]*(mmhg|pressure)', 1) AS m_v2, regexp_extract_all(coalesce(message_text, ''), '(?i)([0-9]+)[ \t\n\x0B\f\r]*(mmhg|pressure)', 2) AS m_u2, regexp_extract_all(coalesce(message_text, ''), '(?i)([0-9]+)[ \t\n\x0B\f\r]*(breaths|respirations)', 1) AS m_v3, regexp_extract_all(coalesce(message_text, ''), '(?i)([0-9]+)[ \t\n\x0B\f\r]*(breaths|respirations)', 2) AS m_u3, regexp_extract_all(coalesce(message_text, ''), '(?i)([0-9]+)[ \t\n\x0B\f\r]*(hours|hour|hrs|hr)', 1) AS t_v0, regexp_extract_all(coalesce(message_text, ''), '(?i)([0-9]+)[ \t\n\x0B\f\r]*(hours|hour|hrs|hr)', 2) AS t_u0, regexp_extract_all(coalesce(message_text, ''), '(?i)([0-9]+)[ \t\n\x0B\f\r]*(days|day|d)', 1) AS t_v1, regexp_extract_all(coalesce(message_text, ''), '(?i)([0-9]+)[ \t\n\x0B\f\r]*(days|day|d)', 2) AS t_u1, regexp_extract_all(coalesce(message_text, ''), '(?i)([0-9]+)[ \t\n\x0B\f\r]*(weeks|week|wks|wk)', 1) AS t_v2, regexp_extract_all(coalesce(message_text, ''), '(?i)([0-9]+)[ \t\n\x0B\f\r]*(weeks|week|wks|wk)', 2) AS t_u2
  FROM chat_messages WHERE lower(regexp_replace(message_type, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g')) = 'user'
)
SELECT id, symptoms, list_concat(list_transform(range(1, len(m_v0) + 1), lambda k: {'value': m_v0[k], 'unit': m_u0[k]}), list_transform(range(1, len(m_v1) + 1), lambda k: {'value': m_v1[k], 'unit': m_u1[k]}), list_transform(range(1, len(m_v2) + 1), lambda k: {'value': m_v2[k], 'unit': m_u2[k]}), list_transform(range(1, len(m_v3) + 1), lambda k: {'value': m_v3[k], 'unit': m_u3[k]})) AS measurements, list_concat(list_transform(range(1, len(t_v0) + 1), lambda k: {'value': t_v0[k], 'unit': t_u0[k]}), list_transform(range(1, len(t_v1) + 1), lambda k: {'value': t_v1[k], 'unit': t_u1[k]}), list_transform(range(1, len(t_v2) + 1), lambda k: {'value': t_v2[k], 'unit': t_u2[k]})) AS time_periods FROM e
