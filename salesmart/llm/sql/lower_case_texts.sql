-- Each row of the documents, numbered, with A-Z in lower case and a null text as the empty one.
SELECT row_number() OVER (ORDER BY doc_id, text) AS place, doc_id,
       translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
FROM documents
