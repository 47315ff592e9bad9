-- The groups that chains of links form, where word triples have a Jaccard similarity from 0.9.
WITH RECURSIVE sets AS (
    SELECT place, doc_id, list_distinct(list_transform(
               range(1, if(len(words) = 0, 1, greatest(len(words) - 1, 2))),
               lambda i: concat_ws(' ', words[i], words[i + 1], words[i + 2]))) AS shingles
    FROM (SELECT *, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM lower_case_texts)
), entries AS (
    SELECT place, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT a.place AS one, b.place AS other FROM entries a JOIN entries b USING (shingle)
    GROUP BY one, other, a.size, b.size
    HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
), reach (origin, place) AS (
    SELECT place, place FROM sets
    UNION
    SELECT origin, other FROM reach JOIN links ON one = place
)
SELECT own.doc_id, len(own.shingles) AS n_shingles, component_id, group_size
FROM sets own JOIN (
    SELECT origin, min(doc_id) AS component_id, count(*) AS group_size
    FROM reach JOIN sets USING (place) GROUP BY origin
) ON origin = own.place
