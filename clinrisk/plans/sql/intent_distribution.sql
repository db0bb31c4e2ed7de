-- Count and share of each rule-based intent over user messages.
WITH r AS (SELECT CASE WHEN regexp_matches(trim(regexp_replace(regexp_replace(lower(coalesce(message_text, '')), '[^a-z0-9]', ' ', 'g'), ' +', ' ', 'g')), '(^| )(hello|hi|hey|good morning|good afternoon|good evening|how are you)( |$)') THEN 'greeting' WHEN regexp_matches(trim(regexp_replace(regexp_replace(lower(coalesce(message_text, '')), '[^a-z0-9]', ' ', 'g'), ' +', ' ', 'g')), '(^| )(risk|predict|sepsis|chance|probability)') THEN 'sepsis_risk' WHEN regexp_matches(trim(regexp_replace(regexp_replace(lower(coalesce(message_text, '')), '[^a-z0-9]', ' ', 'g'), ' +', ' ', 'g')), '(^| )(why|explain|reason|cause|factor|how come|what caused)') THEN 'explanation' WHEN regexp_matches(trim(regexp_replace(regexp_replace(lower(coalesce(message_text, '')), '[^a-z0-9]', ' ', 'g'), ' +', ' ', 'g')), '(^| )(symptom|sign|indication|feel|experience|how do i know)') THEN 'symptoms' WHEN regexp_matches(trim(regexp_replace(regexp_replace(lower(coalesce(message_text, '')), '[^a-z0-9]', ' ', 'g'), ' +', ' ', 'g')), '(^| )(prevent|avoid|stop|reduce risk|what can i do)') THEN 'prevention' WHEN regexp_matches(trim(regexp_replace(regexp_replace(lower(coalesce(message_text, '')), '[^a-z0-9]', ' ', 'g'), ' +', ' ', 'g')), '(^| )(treatment|cure|medicine|drug|therapy|how is it treated)') THEN 'treatment' WHEN regexp_matches(trim(regexp_replace(regexp_replace(lower(coalesce(message_text, '')), '[^a-z0-9]', ' ', 'g'), ' +', ' ', 'g')), '(^| )(help|assist|support|what can you do)') THEN 'help' WHEN regexp_matches(trim(regexp_replace(regexp_replace(lower(coalesce(message_text, '')), '[^a-z0-9]', ' ', 'g'), ' +', ' ', 'g')), '(^| )(bye|goodbye|see you|thank you|thanks)') THEN 'goodbye' WHEN list_has_any(string_split(trim(regexp_replace(regexp_replace(lower(coalesce(message_text, '')), '[^a-z0-9]', ' ', 'g'), ' +', ' ', 'g')), ' '), ['sepsis', 'infection', 'blood', 'poisoning']) THEN 'sepsis_risk' WHEN list_has_any(string_split(trim(regexp_replace(regexp_replace(lower(coalesce(message_text, '')), '[^a-z0-9]', ' ', 'g'), ' +', ' ', 'g')), ' '), ['what', 'how', 'why', 'when', 'where']) THEN 'explanation' ELSE 'general_query' END AS intent FROM chat_messages WHERE lower(regexp_replace(message_type, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g')) = 'user'),
c AS (SELECT intent, count(*) AS count FROM r GROUP BY intent)
SELECT intent, count, count * 100.0 / sum(count) OVER () AS percentage, sum(count) OVER () AS total,
  row_number() OVER (ORDER BY count DESC, intent) = 1 AS is_top
FROM c
