-- Each message with the top-level keys and values of its payload, last first; null unless it is a JSON object.
SELECT * EXCLUDE (text, doc), list_reverse(json_keys(doc)) AS keys, list_reverse(json_extract(doc, '$.*')) AS vals
FROM (
    SELECT *, CASE WHEN json_valid(text) THEN CASE WHEN json_type(text) = 'OBJECT' THEN text END END AS doc
    FROM (SELECT *, try(decode(payload)) AS text FROM topic_messages)
)
