SELECT attempt, mode, refused,
    if(refused, 0, (SELECT count(*) FROM staged_indicators)) AS rows_written,
    copies * (SELECT count(*) FROM staged_indicators) AS rows_after,
    copies * (SELECT sum(value) FROM staged_indicators) AS value_sum
FROM (VALUES (1, 'fail', false, 1), (2, 'append', false, 2), (3, 'fail', true, 2), (4, 'replace', false, 1))
    AS attempts (attempt, mode, refused, copies)
