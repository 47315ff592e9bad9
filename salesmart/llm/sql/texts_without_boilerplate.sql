-- Each document without the lines that are on over 2%, and at least five, of its source's pages.
WITH site_pages AS (
    SELECT DISTINCT source, text FROM documents WHERE source IS NOT NULL AND text IS NOT NULL
), page_lines AS (
    SELECT source, count(*) OVER (PARTITION BY source) AS total,
           unnest(list_distinct([trim(l, e' \t\r') FOR l IN string_split(text, chr(10))])) AS line
    FROM site_pages
), common AS (
    SELECT source, line FROM page_lines WHERE line != '' GROUP BY source, line, total
    HAVING count(*) >= 5 AND 100 * count(*) > 2 * total
), cut AS (
    SELECT doc_id, source, text, string_split(text, chr(10)) AS lines,
           [l FOR l IN lines IF NOT list_contains(coalesce(banned, []), trim(l, e' \t\r'))] AS kept
    FROM documents
    LEFT JOIN (SELECT source, list(line) AS banned FROM common GROUP BY source) USING (source)
)
SELECT doc_id, source, if(text IS NULL, NULL, coalesce(array_to_string(kept, chr(10)), '')) AS text,
       coalesce(len(lines) - len(kept), 0) AS n_dropped
FROM cut
