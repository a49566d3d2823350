-- Landed pages with their list of records, which is null if the page is unusable.
SELECT * EXCLUDE (body), TRY_CAST(body AS JSON) AS doc,
    CASE WHEN json_type(doc, '$[1]') = 'ARRAY' THEN json_extract(doc, '$[1][*]') END AS records
FROM indicator_pages
