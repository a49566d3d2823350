-- The data records of delivered CSV files. A body is read as a run of fields, each with what ends it.
WITH files AS (
    SELECT * EXCLUDE (body), regexp_extract_all(
        regexp_replace(body, '^\x{FEFF}', '') || chr(10), '(?:"(?:[^"]|"")*"|[^,\n]*?)(?:,|\r?\n)'
    ) AS tokens
    FROM landed_files
    WHERE kind = 'csv'
), tokens AS (
    SELECT file_id, place, regexp_replace(token, '(,|\r?\n)$', '') AS written,
        count(*) FILTER (NOT ends_with(token, ',')) OVER (
            PARTITION BY file_id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS line
    FROM (SELECT file_id, generate_subscripts(tokens, 1) AS place, unnest(tokens) AS token FROM files)
), records AS (
    SELECT file_id, (row_number() OVER (PARTITION BY file_id ORDER BY line) - 1)::INT AS row_number,
        list(if(starts_with(written, '"'), replace(written[2:-2], '""', '"'), written) ORDER BY place) AS fields
    FROM tokens
    GROUP BY file_id, line
    HAVING count(*) > 1 OR max(written) <> ''
)
SELECT file_id, filename, source, landed_at, record.row_number, record.fields, header.fields AS header,
    CASE WHEN length(filename) > 255 THEN 'filename_too_long' WHEN length(source) > 100 THEN 'source_too_long'
        WHEN len(record.fields) <> len(header.fields) THEN 'ragged_record'
    END AS reason, reason IS NULL AS fits
FROM files JOIN records AS header USING (file_id) JOIN records AS record USING (file_id)
WHERE header.row_number = 0 AND record.row_number > 0
