-- The words of each document that lie in ten consecutive words of an item, or in a shorter item.
WITH texts AS (
    SELECT place, doc_id, regexp_extract_all(text, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM lower_case_texts
), items AS (
    SELECT CAST(item_id AS VARCHAR) AS item_id, regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM benchmark
), item_windows AS (
    SELECT item_id, unnest([words[i:i + 9] FOR i IN range(1, greatest(len(words) - 8, 2))]) AS phrase
    FROM items WHERE len(words) > 0
), word_rows AS (
    SELECT place, unnest(words) AS word, generate_subscripts(words, 1) AS number FROM texts
), outlooks AS (
    SELECT place, number, list(word) OVER (
               PARTITION BY place ORDER BY number ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM word_rows
), hits AS (
    SELECT place, item_id, unnest(range(number, number + len(phrase))) AS hit
    FROM outlooks JOIN item_windows ON ahead[1] = phrase[1] AND ahead[1:len(phrase)] = phrase
), found AS (
    SELECT place, count(DISTINCT hit) AS words_hit, count(DISTINCT item_id) AS sources,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS listed
    FROM hits GROUP BY place
)
SELECT doc_id, len(words) AS n_words, coalesce(words_hit, 0) AS n_hit, coalesce(sources, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256, n_hit > 0 AS contaminated
FROM texts LEFT JOIN found USING (place)
