-- Which of sixteen medical keywords occur in each message.
SELECT id, list_filter(['fever', 'infection', 'blood', 'pressure', 'heart', 'rate', 'temperature', 'breathing', 'pain', 'hospital', 'doctor', 'medicine', 'antibiotic', 'test', 'lab', 'result'], lambda w: contains(lower(coalesce(message_text, '')), w)) AS keywords
FROM chat_messages
