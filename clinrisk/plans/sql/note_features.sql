-- Per admission: TF-IDF term weights as a map and keyword flags of its notes.
WITH notes AS (SELECT hadm_id, text FROM noteevents WHERE hadm_id IS NOT NULL AND (iserror IS NULL OR iserror <> '1')),
nd AS (SELECT count(DISTINCT hadm_id) AS n FROM notes),
terms AS (SELECT hadm_id, unnest(regexp_extract_all(lower(text), '[\pL\p{Nd}_]{2,}')) AS term FROM notes),
tf AS (SELECT hadm_id, term, count(*) AS cnt FROM terms WHERE NOT list_contains(['i', 'me', 'my', 'myself', 'we', 'our', 'ours', 'ourselves', 'you', 'your', 'yours', 'yourself', 'yourselves', 'he', 'him', 'his', 'himself', 'she', 'her', 'hers', 'herself', 'it', 'its', 'itself', 'they', 'them', 'their', 'theirs', 'themselves', 'what', 'which', 'who', 'whom', 'this', 'that', 'these', 'those', 'am', 'is', 'are', 'was', 'were', 'be', 'been', 'being', 'have', 'has', 'had', 'having', 'do', 'does', 'did', 'doing', 'a', 'an', 'the', 'and', 'but', 'if', 'or', 'because', 'as', 'until', 'while', 'of', 'at', 'by', 'for', 'with', 'about', 'against', 'between', 'into', 'through', 'during', 'before', 'after', 'above', 'below', 'to', 'from', 'up', 'down', 'in', 'out', 'on', 'off', 'over', 'under', 'again', 'further', 'then', 'once', 'here', 'there', 'when', 'where', 'why', 'how', 'all', 'any', 'both', 'each', 'few', 'more', 'most', 'other', 'some', 'such', 'no', 'nor', 'not', 'only', 'own', 'same', 'so', 'than', 'too', 'very', 's', 't', 'can', 'will', 'just', 'don', 'should', 'now', 'i''ll', 'you''ll', 'he''ll', 'she''ll', 'we''ll', 'they''ll', 'i''d', 'you''d', 'he''d', 'she''d', 'we''d', 'they''d', 'i''m', 'you''re', 'he''s', 'she''s', 'it''s', 'we''re', 'they''re', 'i''ve', 'we''ve', 'you''ve', 'they''ve', 'isn''t', 'aren''t', 'wasn''t', 'weren''t', 'haven''t', 'hasn''t', 'hadn''t', 'don''t', 'doesn''t', 'didn''t', 'won''t', 'wouldn''t', 'shan''t', 'shouldn''t', 'mustn''t', 'can''t', 'couldn''t', 'cannot', 'could', 'here''s', 'how''s', 'let''s', 'ought', 'that''s', 'there''s', 'what''s', 'when''s', 'where''s', 'who''s', 'why''s', 'would'], term) GROUP BY hadm_id, term),
vocab AS (SELECT term, sum(cnt) AS total, count(*) AS df FROM tf GROUP BY term ORDER BY total DESC, term LIMIT 100),
w AS (SELECT tf.hadm_id, tf.term, tf.cnt * (ln((1 + nd.n)::DOUBLE / (1 + v.df)) + 1) AS w
      FROM tf JOIN vocab v ON v.term = tf.term CROSS JOIN nd),
nw AS (SELECT *, sqrt(sum(w * w) OVER (PARTITION BY hadm_id)) AS norm FROM w),
weights AS (SELECT hadm_id, term, CASE WHEN norm > 0 THEN w / norm ELSE w END AS weight FROM nw),
tm AS (SELECT hadm_id, map_from_entries(list(struct_pack(k := term, v := weight))) AS terms
       FROM weights WHERE weight > 0 GROUP BY hadm_id),
fl AS (SELECT hadm_id, max(contains_sepsis) AS contains_sepsis, max(contains_infection) AS contains_infection, max(contains_fever) AS contains_fever, max(contains_hypotension) AS contains_hypotension, max(contains_tachycardia) AS contains_tachycardia, max(contains_tachypnea) AS contains_tachypnea, max(contains_wbc) AS contains_wbc, max(contains_lactate) AS contains_lactate
       FROM (SELECT hadm_id, CASE WHEN contains(array_to_string(list_filter(list_filter(string_split_regex(regexp_replace(lower(coalesce(text, '')), '[^a-z\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]', '', 'g'), '[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+'), lambda w: w <> ''), lambda w: NOT list_contains(['i', 'me', 'my', 'myself', 'we', 'our', 'ours', 'ourselves', 'you', 'your', 'yours', 'yourself', 'yourselves', 'he', 'him', 'his', 'himself', 'she', 'her', 'hers', 'herself', 'it', 'its', 'itself', 'they', 'them', 'their', 'theirs', 'themselves', 'what', 'which', 'who', 'whom', 'this', 'that', 'these', 'those', 'am', 'is', 'are', 'was', 'were', 'be', 'been', 'being', 'have', 'has', 'had', 'having', 'do', 'does', 'did', 'doing', 'a', 'an', 'the', 'and', 'but', 'if', 'or', 'because', 'as', 'until', 'while', 'of', 'at', 'by', 'for', 'with', 'about', 'against', 'between', 'into', 'through', 'during', 'before', 'after', 'above', 'below', 'to', 'from', 'up', 'down', 'in', 'out', 'on', 'off', 'over', 'under', 'again', 'further', 'then', 'once', 'here', 'there', 'when', 'where', 'why', 'how', 'all', 'any', 'both', 'each', 'few', 'more', 'most', 'other', 'some', 'such', 'no', 'nor', 'not', 'only', 'own', 'same', 'so', 'than', 'too', 'very', 's', 't', 'can', 'will', 'just', 'don', 'should', 'now', 'i''ll', 'you''ll', 'he''ll', 'she''ll', 'we''ll', 'they''ll', 'i''d', 'you''d', 'he''d', 'she''d', 'we''d', 'they''d', 'i''m', 'you''re', 'he''s', 'she''s', 'it''s', 'we''re', 'they''re', 'i''ve', 'we''ve', 'you''ve', 'they''ve', 'isn''t', 'aren''t', 'wasn''t', 'weren''t', 'haven''t', 'hasn''t', 'hadn''t', 'don''t', 'doesn''t', 'didn''t', 'won''t', 'wouldn''t', 'shan''t', 'shouldn''t', 'mustn''t', 'can''t', 'couldn''t', 'cannot', 'could', 'here''s', 'how''s', 'let''s', 'ought', 'that''s', 'there''s', 'what''s', 'when''s', 'where''s', 'who''s', 'why''s', 'would'], w)), ' '), 'sepsis') THEN 1 ELSE 0 END AS contains_sepsis, CASE WHEN contains(array_to_string(list_filter(list_filter(string_split_regex(regexp_replace(lower(coalesce(text, '')), '[^a-z\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]', '', 'g'), '[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+'), lambda w: w <> ''), lambda w: NOT list_contains(['i', 'me', 'my', 'myself', 'we', 'our', 'ours', 'ourselves', 'you', 'your', 'yours', 'yourself', 'yourselves', 'he', 'him', 'his', 'himself', 'she', 'her', 'hers', 'herself', 'it', 'its', 'itself', 'they', 'them', 'their', 'theirs', 'themselves', 'what', 'which', 'who', 'whom', 'this', 'that', 'these', 'those', 'am', 'is', 'are', 'was', 'were', 'be', 'been', 'being', 'have', 'has', 'had', 'having', 'do', 'does', 'did', 'doing', 'a', 'an', 'the', 'and', 'but', 'if', 'or', 'because', 'as', 'until', 'while', 'of', 'at', 'by', 'for', 'with', 'about', 'against', 'between', 'into', 'through', 'during', 'before', 'after', 'above', 'below', 'to', 'from', 'up', 'down', 'in', 'out', 'on', 'off', 'over', 'under', 'again', 'further', 'then', 'once', 'here', 'there', 'when', 'where', 'why', 'how', 'all', 'any', 'both', 'each', 'few', 'more', 'most', 'other', 'some', 'such', 'no', 'nor', 'not', 'only', 'own', 'same', 'so', 'than', 'too', 'very', 's', 't', 'can', 'will', 'just', 'don', 'should', 'now', 'i''ll', 'you''ll', 'he''ll', 'she''ll', 'we''ll', 'they''ll', 'i''d', 'you''d', 'he''d', 'she''d', 'we''d', 'they''d', 'i''m', 'you''re', 'he''s', 'she''s', 'it''s', 'we''re', 'they''re', 'i''ve', 'we''ve', 'you''ve', 'they''ve', 'isn''t', 'aren''t', 'wasn''t', 'weren''t', 'haven''t', 'hasn''t', 'hadn''t', 'don''t', 'doesn''t', 'didn''t', 'won''t', 'wouldn''t', 'shan''t', 'shouldn''t', 'mustn''t', 'can''t', 'couldn''t', 'cannot', 'could', 'here''s', 'how''s', 'let''s', 'ought', 'that''s', 'there''s', 'what''s', 'when''s', 'where''s', 'who''s', 'why''s', 'would'], w)), ' '), 'infection') THEN 1 ELSE 0 END AS contains_infection, CASE WHEN contains(array_to_string(list_filter(list_filter(string_split_regex(regexp_replace(lower(coalesce(text, '')), '[^a-z\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]', '', 'g'), '[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+'), lambda w: w <> ''), lambda w: NOT list_contains(['i', 'me', 'my', 'myself', 'we', 'our', 'ours', 'ourselves', 'you', 'your', 'yours', 'yourself', 'yourselves', 'he', 'him', 'his', 'himself', 'she', 'her', 'hers', 'herself', 'it', 'its', 'itself', 'they', 'them', 'their', 'theirs', 'themselves', 'what', 'which', 'who', 'whom', 'this', 'that', 'these', 'those', 'am', 'is', 'are', 'was', 'were', 'be', 'been', 'being', 'have', 'has', 'had', 'having', 'do', 'does', 'did', 'doing', 'a', 'an', 'the', 'and', 'but', 'if', 'or', 'because', 'as', 'until', 'while', 'of', 'at', 'by', 'for', 'with', 'about', 'against', 'between', 'into', 'through', 'during', 'before', 'after', 'above', 'below', 'to', 'from', 'up', 'down', 'in', 'out', 'on', 'off', 'over', 'under', 'again', 'further', 'then', 'once', 'here', 'there', 'when', 'where', 'why', 'how', 'all', 'any', 'both', 'each', 'few', 'more', 'most', 'other', 'some', 'such', 'no', 'nor', 'not', 'only', 'own', 'same', 'so', 'than', 'too', 'very', 's', 't', 'can', 'will', 'just', 'don', 'should', 'now', 'i''ll', 'you''ll', 'he''ll', 'she''ll', 'we''ll', 'they''ll', 'i''d', 'you''d', 'he''d', 'she''d', 'we''d', 'they''d', 'i''m', 'you''re', 'he''s', 'she''s', 'it''s', 'we''re', 'they''re', 'i''ve', 'we''ve', 'you''ve', 'they''ve', 'isn''t', 'aren''t', 'wasn''t', 'weren''t', 'haven''t', 'hasn''t', 'hadn''t', 'don''t', 'doesn''t', 'didn''t', 'won''t', 'wouldn''t', 'shan''t', 'shouldn''t', 'mustn''t', 'can''t', 'couldn''t', 'cannot', 'could', 'here''s', 'how''s', 'let''s', 'ought', 'that''s', 'there''s', 'what''s', 'when''s', 'where''s', 'who''s', 'why''s', 'would'], w)), ' '), 'fever') THEN 1 ELSE 0 END AS contains_fever, CASE WHEN contains(array_to_string(list_filter(list_filter(string_split_regex(regexp_replace(lower(coalesce(text, '')), '[^a-z\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]', '', 'g'), '[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+'), lambda w: w <> ''), lambda w: NOT list_contains(['i', 'me', 'my', 'myself', 'we', 'our', 'ours', 'ourselves', 'you', 'your', 'yours', 'yourself', 'yourselves', 'he', 'him', 'his', 'himself', 'she', 'her', 'hers', 'herself', 'it', 'its', 'itself', 'they', 'them', 'their', 'theirs', 'themselves', 'what', 'which', 'who', 'whom', 'this', 'that', 'these', 'those', 'am', 'is', 'are', 'was', 'were', 'be', 'been', 'being', 'have', 'has', 'had', 'having', 'do', 'does', 'did', 'doing', 'a', 'an', 'the', 'and', 'but', 'if', 'or', 'because', 'as', 'until', 'while', 'of', 'at', 'by', 'for', 'with', 'about', 'against', 'between', 'into', 'through', 'during', 'before', 'after', 'above', 'below', 'to', 'from', 'up', 'down', 'in', 'out', 'on', 'off', 'over', 'under', 'again', 'further', 'then', 'once', 'here', 'there', 'when', 'where', 'why', 'how', 'all', 'any', 'both', 'each', 'few', 'more', 'most', 'other', 'some', 'such', 'no', 'nor', 'not', 'only', 'own', 'same', 'so', 'than', 'too', 'very', 's', 't', 'can', 'will', 'just', 'don', 'should', 'now', 'i''ll', 'you''ll', 'he''ll', 'she''ll', 'we''ll', 'they''ll', 'i''d', 'you''d', 'he''d', 'she''d', 'we''d', 'they''d', 'i''m', 'you''re', 'he''s', 'she''s', 'it''s', 'we''re', 'they''re', 'i''ve', 'we''ve', 'you''ve', 'they''ve', 'isn''t', 'aren''t', 'wasn''t', 'weren''t', 'haven''t', 'hasn''t', 'hadn''t', 'don''t', 'doesn''t', 'didn''t', 'won''t', 'wouldn''t', 'shan''t', 'shouldn''t', 'mustn''t', 'can''t', 'couldn''t', 'cannot', 'could', 'here''s', 'how''s', 'let''s', 'ought', 'that''s', 'there''s', 'what''s', 'when''s', 'where''s', 'who''s', 'why''s', 'would'], w)), ' '), 'hypotension') THEN 1 ELSE 0 END AS contains_hypotension, CASE WHEN contains(array_to_string(list_filter(list_filter(string_split_regex(regexp_replace(lower(coalesce(text, '')), '[^a-z\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]', '', 'g'), '[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+'), lambda w: w <> ''), lambda w: NOT list_contains(['i', 'me', 'my', 'myself', 'we', 'our', 'ours', 'ourselves', 'you', 'your', 'yours', 'yourself', 'yourselves', 'he', 'him', 'his', 'himself', 'she', 'her', 'hers', 'herself', 'it', 'its', 'itself', 'they', 'them', 'their', 'theirs', 'themselves', 'what', 'which', 'who', 'whom', 'this', 'that', 'these', 'those', 'am', 'is', 'are', 'was', 'were', 'be', 'been', 'being', 'have', 'has', 'had', 'having', 'do', 'does', 'did', 'doing', 'a', 'an', 'the', 'and', 'but', 'if', 'or', 'because', 'as', 'until', 'while', 'of', 'at', 'by', 'for', 'with', 'about', 'against', 'between', 'into', 'through', 'during', 'before', 'after', 'above', 'below', 'to', 'from', 'up', 'down', 'in', 'out', 'on', 'off', 'over', 'under', 'again', 'further', 'then', 'once', 'here', 'there', 'when', 'where', 'why', 'how', 'all', 'any', 'both', 'each', 'few', 'more', 'most', 'other', 'some', 'such', 'no', 'nor', 'not', 'only', 'own', 'same', 'so', 'than', 'too', 'very', 's', 't', 'can', 'will', 'just', 'don', 'should', 'now', 'i''ll', 'you''ll', 'he''ll', 'she''ll', 'we''ll', 'they''ll', 'i''d', 'you''d', 'he''d', 'she''d', 'we''d', 'they''d', 'i''m', 'you''re', 'he''s', 'she''s', 'it''s', 'we''re', 'they''re', 'i''ve', 'we''ve', 'you''ve', 'they''ve', 'isn''t', 'aren''t', 'wasn''t', 'weren''t', 'haven''t', 'hasn''t', 'hadn''t', 'don''t', 'doesn''t', 'didn''t', 'won''t', 'wouldn''t', 'shan''t', 'shouldn''t', 'mustn''t', 'can''t', 'couldn''t', 'cannot', 'could', 'here''s', 'how''s', 'let''s', 'ought', 'that''s', 'there''s', 'what''s', 'when''s', 'where''s', 'who''s', 'why''s', 'would'], w)), ' '), 'tachycardia') THEN 1 ELSE 0 END AS contains_tachycardia, CASE WHEN contains(array_to_string(list_filter(list_filter(string_split_regex(regexp_replace(lower(coalesce(text, '')), '[^a-z\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]', '', 'g'), '[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+'), lambda w: w <> ''), lambda w: NOT list_contains(['i', 'me', 'my', 'myself', 'we', 'our', 'ours', 'ourselves', 'you', 'your', 'yours', 'yourself', 'yourselves', 'he', 'him', 'his', 'himself', 'she', 'her', 'hers', 'herself', 'it', 'its', 'itself', 'they', 'them', 'their', 'theirs', 'themselves', 'what', 'which', 'who', 'whom', 'this', 'that', 'these', 'those', 'am', 'is', 'are', 'was', 'were', 'be', 'been', 'being', 'have', 'has', 'had', 'having', 'do', 'does', 'did', 'doing', 'a', 'an', 'the', 'and', 'but', 'if', 'or', 'because', 'as', 'until', 'while', 'of', 'at', 'by', 'for', 'with', 'about', 'against', 'between', 'into', 'through', 'during', 'before', 'after', 'above', 'below', 'to', 'from', 'up', 'down', 'in', 'out', 'on', 'off', 'over', 'under', 'again', 'further', 'then', 'once', 'here', 'there', 'when', 'where', 'why', 'how', 'all', 'any', 'both', 'each', 'few', 'more', 'most', 'other', 'some', 'such', 'no', 'nor', 'not', 'only', 'own', 'same', 'so', 'than', 'too', 'very', 's', 't', 'can', 'will', 'just', 'don', 'should', 'now', 'i''ll', 'you''ll', 'he''ll', 'she''ll', 'we''ll', 'they''ll', 'i''d', 'you''d', 'he''d', 'she''d', 'we''d', 'they''d', 'i''m', 'you''re', 'he''s', 'she''s', 'it''s', 'we''re', 'they''re', 'i''ve', 'we''ve', 'you''ve', 'they''ve', 'isn''t', 'aren''t', 'wasn''t', 'weren''t', 'haven''t', 'hasn''t', 'hadn''t', 'don''t', 'doesn''t', 'didn''t', 'won''t', 'wouldn''t', 'shan''t', 'shouldn''t', 'mustn''t', 'can''t', 'couldn''t', 'cannot', 'could', 'here''s', 'how''s', 'let''s', 'ought', 'that''s', 'there''s', 'what''s', 'when''s', 'where''s', 'who''s', 'why''s', 'would'], w)), ' '), 'tachypnea') THEN 1 ELSE 0 END AS contains_tachypnea, CASE WHEN contains(array_to_string(list_filter(list_filter(string_split_regex(regexp_replace(lower(coalesce(text, '')), '[^a-z\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]', '', 'g'), '[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+'), lambda w: w <> ''), lambda w: NOT list_contains(['i', 'me', 'my', 'myself', 'we', 'our', 'ours', 'ourselves', 'you', 'your', 'yours', 'yourself', 'yourselves', 'he', 'him', 'his', 'himself', 'she', 'her', 'hers', 'herself', 'it', 'its', 'itself', 'they', 'them', 'their', 'theirs', 'themselves', 'what', 'which', 'who', 'whom', 'this', 'that', 'these', 'those', 'am', 'is', 'are', 'was', 'were', 'be', 'been', 'being', 'have', 'has', 'had', 'having', 'do', 'does', 'did', 'doing', 'a', 'an', 'the', 'and', 'but', 'if', 'or', 'because', 'as', 'until', 'while', 'of', 'at', 'by', 'for', 'with', 'about', 'against', 'between', 'into', 'through', 'during', 'before', 'after', 'above', 'below', 'to', 'from', 'up', 'down', 'in', 'out', 'on', 'off', 'over', 'under', 'again', 'further', 'then', 'once', 'here', 'there', 'when', 'where', 'why', 'how', 'all', 'any', 'both', 'each', 'few', 'more', 'most', 'other', 'some', 'such', 'no', 'nor', 'not', 'only', 'own', 'same', 'so', 'than', 'too', 'very', 's', 't', 'can', 'will', 'just', 'don', 'should', 'now', 'i''ll', 'you''ll', 'he''ll', 'she''ll', 'we''ll', 'they''ll', 'i''d', 'you''d', 'he''d', 'she''d', 'we''d', 'they''d', 'i''m', 'you''re', 'he''s', 'she''s', 'it''s', 'we''re', 'they''re', 'i''ve', 'we''ve', 'you''ve', 'they''ve', 'isn''t', 'aren''t', 'wasn''t', 'weren''t', 'haven''t', 'hasn''t', 'hadn''t', 'don''t', 'doesn''t', 'didn''t', 'won''t', 'wouldn''t', 'shan''t', 'shouldn''t', 'mustn''t', 'can''t', 'couldn''t', 'cannot', 'could', 'here''s', 'how''s', 'let''s', 'ought', 'that''s', 'there''s', 'what''s', 'when''s', 'where''s', 'who''s', 'why''s', 'would'], w)), ' '), 'wbc') THEN 1 ELSE 0 END AS contains_wbc, CASE WHEN contains(array_to_string(list_filter(list_filter(string_split_regex(regexp_replace(lower(coalesce(text, '')), '[^a-z\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]', '', 'g'), '[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+'), lambda w: w <> ''), lambda w: NOT list_contains(['i', 'me', 'my', 'myself', 'we', 'our', 'ours', 'ourselves', 'you', 'your', 'yours', 'yourself', 'yourselves', 'he', 'him', 'his', 'himself', 'she', 'her', 'hers', 'herself', 'it', 'its', 'itself', 'they', 'them', 'their', 'theirs', 'themselves', 'what', 'which', 'who', 'whom', 'this', 'that', 'these', 'those', 'am', 'is', 'are', 'was', 'were', 'be', 'been', 'being', 'have', 'has', 'had', 'having', 'do', 'does', 'did', 'doing', 'a', 'an', 'the', 'and', 'but', 'if', 'or', 'because', 'as', 'until', 'while', 'of', 'at', 'by', 'for', 'with', 'about', 'against', 'between', 'into', 'through', 'during', 'before', 'after', 'above', 'below', 'to', 'from', 'up', 'down', 'in', 'out', 'on', 'off', 'over', 'under', 'again', 'further', 'then', 'once', 'here', 'there', 'when', 'where', 'why', 'how', 'all', 'any', 'both', 'each', 'few', 'more', 'most', 'other', 'some', 'such', 'no', 'nor', 'not', 'only', 'own', 'same', 'so', 'than', 'too', 'very', 's', 't', 'can', 'will', 'just', 'don', 'should', 'now', 'i''ll', 'you''ll', 'he''ll', 'she''ll', 'we''ll', 'they''ll', 'i''d', 'you''d', 'he''d', 'she''d', 'we''d', 'they''d', 'i''m', 'you''re', 'he''s', 'she''s', 'it''s', 'we''re', 'they''re', 'i''ve', 'we''ve', 'you''ve', 'they''ve', 'isn''t', 'aren''t', 'wasn''t', 'weren''t', 'haven''t', 'hasn''t', 'hadn''t', 'don''t', 'doesn''t', 'didn''t', 'won''t', 'wouldn''t', 'shan''t', 'shouldn''t', 'mustn''t', 'can''t', 'couldn''t', 'cannot', 'could', 'here''s', 'how''s', 'let''s', 'ought', 'that''s', 'there''s', 'what''s', 'when''s', 'where''s', 'who''s', 'why''s', 'would'], w)), ' '), 'lactate') THEN 1 ELSE 0 END AS contains_lactate FROM noteevents
             WHERE hadm_id IS NOT NULL AND (iserror IS NULL OR iserror <> '1'))
       GROUP BY hadm_id)
SELECT a.hadm_id, coalesce(tm.terms, MAP {}::MAP(VARCHAR, DOUBLE)) AS terms,
  coalesce(fl.contains_sepsis, 0) AS contains_sepsis, coalesce(fl.contains_infection, 0) AS contains_infection, coalesce(fl.contains_fever, 0) AS contains_fever, coalesce(fl.contains_hypotension, 0) AS contains_hypotension, coalesce(fl.contains_tachycardia, 0) AS contains_tachycardia, coalesce(fl.contains_tachypnea, 0) AS contains_tachypnea, coalesce(fl.contains_wbc, 0) AS contains_wbc, coalesce(fl.contains_lactate, 0) AS contains_lactate
FROM admissions a LEFT JOIN tm ON tm.hadm_id = a.hadm_id LEFT JOIN fl ON fl.hadm_id = a.hadm_id
