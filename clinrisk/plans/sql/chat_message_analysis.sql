-- Normalized text, rule-based intent and entities of every user message.
WITH e AS (
  SELECT id, conversation_id, message_text, list_filter(['fever', 'chills', 'shivering', 'pain', 'ache', 'confus', 'dizzy', 'breath', 'rapid heartbeat', 'sweat', 'cold', 'clammy'], lambda s: contains(lower(coalesce(message_text, '')), s)) AS symptoms,
    regexp_extract_all(coalesce(message_text, ''), '(?i)([0-9]+)[ \t\n\x0B\f\r]*(degrees|°C|°F)', 1) AS m_v0, regexp_extract_all(coalesce(message_text, ''), '(?i)([0-9]+)[ \t\n\x0B\f\r]*(degrees|°C|°F)', 2) AS m_u0, regexp_extract_all(coalesce(message_text, ''), '(?i)([0-9]+)[ \t\n\x0B\f\r]*(bpm|beats)', 1) AS m_v1, regexp_extract_all(coalesce(message_text, ''), '(?i)([0-9]+)[ \t\n\x0B\f\r]*(bpm|beats)', 2) AS m_u1, regexp_extract_all(coalesce(message_text, ''), '(?i)([0-9]+)[ \t\n\x0B\f\r]*(mmhg|pressure)', 1) AS m_v2, regexp_extract_all(coalesce(message_text, ''), '(?i)([0-9]+)[ \t\n\x0B\f\r]*(mmhg|pressure)', 2) AS m_u2, regexp_extract_all(coalesce(message_text, ''), '(?i)([0-9]+)[ \t\n\x0B\f\r]*(breaths|respirations)', 1) AS m_v3, regexp_extract_all(coalesce(message_text, ''), '(?i)([0-9]+)[ \t\n\x0B\f\r]*(breaths|respirations)', 2) AS m_u3, regexp_extract_all(coalesce(message_text, ''), '(?i)([0-9]+)[ \t\n\x0B\f\r]*(hours|hour|hrs|hr)', 1) AS t_v0, regexp_extract_all(coalesce(message_text, ''), '(?i)([0-9]+)[ \t\n\x0B\f\r]*(hours|hour|hrs|hr)', 2) AS t_u0, regexp_extract_all(coalesce(message_text, ''), '(?i)([0-9]+)[ \t\n\x0B\f\r]*(days|day|d)', 1) AS t_v1, regexp_extract_all(coalesce(message_text, ''), '(?i)([0-9]+)[ \t\n\x0B\f\r]*(days|day|d)', 2) AS t_u1, regexp_extract_all(coalesce(message_text, ''), '(?i)([0-9]+)[ \t\n\x0B\f\r]*(weeks|week|wks|wk)', 1) AS t_v2, regexp_extract_all(coalesce(message_text, ''), '(?i)([0-9]+)[ \t\n\x0B\f\r]*(weeks|week|wks|wk)', 2) AS t_u2
  FROM chat_messages WHERE lower(regexp_replace(message_type, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g')) = 'user'
)
SELECT id, conversation_id, array_to_string(list_transform(list_filter(list_filter(list_filter(string_split_regex(regexp_replace(lower(coalesce(message_text, '')), '[^a-z0-9\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]', ' ', 'g'), '[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+'), lambda w: w <> ''), lambda w: NOT list_contains(['i', 'me', 'my', 'myself', 'we', 'our', 'ours', 'ourselves', 'you', 'your', 'yours', 'yourself', 'yourselves', 'he', 'him', 'his', 'himself', 'she', 'her', 'hers', 'herself', 'it', 'its', 'itself', 'they', 'them', 'their', 'theirs', 'themselves', 'what', 'which', 'who', 'whom', 'this', 'that', 'these', 'those', 'am', 'is', 'are', 'was', 'were', 'be', 'been', 'being', 'have', 'has', 'had', 'having', 'do', 'does', 'did', 'doing', 'a', 'an', 'the', 'and', 'but', 'if', 'or', 'because', 'as', 'until', 'while', 'of', 'at', 'by', 'for', 'with', 'about', 'against', 'between', 'into', 'through', 'during', 'before', 'after', 'above', 'below', 'to', 'from', 'up', 'down', 'in', 'out', 'on', 'off', 'over', 'under', 'again', 'further', 'then', 'once', 'here', 'there', 'when', 'where', 'why', 'how', 'all', 'any', 'both', 'each', 'few', 'more', 'most', 'other', 'some', 'such', 'no', 'nor', 'not', 'only', 'own', 'same', 'so', 'than', 'too', 'very', 's', 't', 'can', 'will', 'just', 'don', 'should', 'now', 'i''ll', 'you''ll', 'he''ll', 'she''ll', 'we''ll', 'they''ll', 'i''d', 'you''d', 'he''d', 'she''d', 'we''d', 'they''d', 'i''m', 'you''re', 'he''s', 'she''s', 'it''s', 'we''re', 'they''re', 'i''ve', 'we''ve', 'you''ve', 'they''ve', 'isn''t', 'aren''t', 'wasn''t', 'weren''t', 'haven''t', 'hasn''t', 'hadn''t', 'don''t', 'doesn''t', 'didn''t', 'won''t', 'wouldn''t', 'shan''t', 'shouldn''t', 'mustn''t', 'can''t', 'couldn''t', 'cannot', 'could', 'here''s', 'how''s', 'let''s', 'ought', 'that''s', 'there''s', 'what''s', 'when''s', 'where''s', 'who''s', 'why''s', 'would'], w)), lambda w: NOT regexp_matches(w, '[0-9]')), lambda w: coalesce(MAP {'aches': 'ache', 'antibiotics': 'antibiotic', 'beats': 'beat', 'breaths': 'breath', 'causes': 'cause', 'chances': 'chance', 'chills': 'chill', 'cultures': 'culture', 'days': 'day', 'doctors': 'doctor', 'drugs': 'drug', 'factors': 'factor', 'feelings': 'feeling', 'fevers': 'fever', 'headaches': 'headache', 'hours': 'hour', 'indications': 'indication', 'infections': 'infection', 'labs': 'lab', 'levels': 'level', 'medicines': 'medicine', 'nurses': 'nurse', 'pains': 'pain', 'patients': 'patient', 'predictions': 'prediction', 'questions': 'question', 'rates': 'rate', 'readings': 'reading', 'reasons': 'reason', 'results': 'result', 'risks': 'risk', 'scores': 'score', 'signs': 'sign', 'symptoms': 'symptom', 'tests': 'test', 'thanks': 'thank', 'therapies': 'therapy', 'treatments': 'treatment', 'values': 'value', 'weeks': 'week'}[w], w)), ' ') AS normalized, CASE WHEN regexp_matches(trim(regexp_replace(regexp_replace(lower(coalesce(message_text, '')), '[^a-z0-9]', ' ', 'g'), ' +', ' ', 'g')), '(^| )(hello|hi|hey|good morning|good afternoon|good evening|how are you)( |$)') THEN 'greeting' WHEN regexp_matches(trim(regexp_replace(regexp_replace(lower(coalesce(message_text, '')), '[^a-z0-9]', ' ', 'g'), ' +', ' ', 'g')), '(^| )(risk|predict|sepsis|chance|probability)') THEN 'sepsis_risk' WHEN regexp_matches(trim(regexp_replace(regexp_replace(lower(coalesce(message_text, '')), '[^a-z0-9]', ' ', 'g'), ' +', ' ', 'g')), '(^| )(why|explain|reason|cause|factor|how come|what caused)') THEN 'explanation' WHEN regexp_matches(trim(regexp_replace(regexp_replace(lower(coalesce(message_text, '')), '[^a-z0-9]', ' ', 'g'), ' +', ' ', 'g')), '(^| )(symptom|sign|indication|feel|experience|how do i know)') THEN 'symptoms' WHEN regexp_matches(trim(regexp_replace(regexp_replace(lower(coalesce(message_text, '')), '[^a-z0-9]', ' ', 'g'), ' +', ' ', 'g')), '(^| )(prevent|avoid|stop|reduce risk|what can i do)') THEN 'prevention' WHEN regexp_matches(trim(regexp_replace(regexp_replace(lower(coalesce(message_text, '')), '[^a-z0-9]', ' ', 'g'), ' +', ' ', 'g')), '(^| )(treatment|cure|medicine|drug|therapy|how is it treated)') THEN 'treatment' WHEN regexp_matches(trim(regexp_replace(regexp_replace(lower(coalesce(message_text, '')), '[^a-z0-9]', ' ', 'g'), ' +', ' ', 'g')), '(^| )(help|assist|support|what can you do)') THEN 'help' WHEN regexp_matches(trim(regexp_replace(regexp_replace(lower(coalesce(message_text, '')), '[^a-z0-9]', ' ', 'g'), ' +', ' ', 'g')), '(^| )(bye|goodbye|see you|thank you|thanks)') THEN 'goodbye' WHEN list_has_any(string_split(trim(regexp_replace(regexp_replace(lower(coalesce(message_text, '')), '[^a-z0-9]', ' ', 'g'), ' +', ' ', 'g')), ' '), ['sepsis', 'infection', 'blood', 'poisoning']) THEN 'sepsis_risk' WHEN list_has_any(string_split(trim(regexp_replace(regexp_replace(lower(coalesce(message_text, '')), '[^a-z0-9]', ' ', 'g'), ' +', ' ', 'g')), ' '), ['what', 'how', 'why', 'when', 'where']) THEN 'explanation' ELSE 'general_query' END AS rule_intent, symptoms,
  list_concat(list_transform(range(1, len(m_v0) + 1), lambda k: {'value': m_v0[k], 'unit': m_u0[k]}), list_transform(range(1, len(m_v1) + 1), lambda k: {'value': m_v1[k], 'unit': m_u1[k]}), list_transform(range(1, len(m_v2) + 1), lambda k: {'value': m_v2[k], 'unit': m_u2[k]}), list_transform(range(1, len(m_v3) + 1), lambda k: {'value': m_v3[k], 'unit': m_u3[k]})) AS measurements, list_concat(list_transform(range(1, len(t_v0) + 1), lambda k: {'value': t_v0[k], 'unit': t_u0[k]}), list_transform(range(1, len(t_v1) + 1), lambda k: {'value': t_v1[k], 'unit': t_u1[k]}), list_transform(range(1, len(t_v2) + 1), lambda k: {'value': t_v2[k], 'unit': t_u2[k]})) AS time_periods FROM e
