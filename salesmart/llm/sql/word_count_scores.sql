-- Each document's log10 probability under add-one word counts; a space stands for the end token.
-- The table training holds the ids of the documents to learn from.
WITH tokens AS (
    SELECT place, doc_id, unnest(regexp_extract_all(text, '[^\x20\x09-\x0D]+') || [' ']) AS token
    FROM lower_case_texts
), counts AS (
    SELECT token, count(*) AS uses
    FROM tokens SEMI JOIN training ON tokens.doc_id IS NOT DISTINCT FROM training.doc_id GROUP BY token
)
SELECT doc_id, count(*) AS n_tokens, count(uses) AS n_known,
       (SELECT CAST(coalesce(sum(uses), 0) AS BIGINT) FROM counts) AS train_tokens,
       sum(log10((coalesce(uses, 0) + 1) / (SELECT coalesce(sum(uses), 0) + count(*) + 1 FROM counts)))
           AS base_score
FROM tokens LEFT JOIN counts USING (token) GROUP BY place, doc_id
