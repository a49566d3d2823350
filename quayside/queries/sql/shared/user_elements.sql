-- The elements of delivered user files, with a reason on those that can't be staged.
WITH files AS (
    SELECT file_id, landed_at, json_extract(TRY_CAST(body AS JSON), '$[*]') AS elements
    FROM landed_files
    WHERE kind = 'users'
), elements AS (
    SELECT file_id, landed_at, (generate_subscripts(elements, 1) - 1)::INT AS record_no, unnest(elements) AS element
    FROM files
)
SELECT *,
    CASE WHEN json_type(element, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(element ->> '$.id' AS BIGINT)
    END AS user_id,
    element ->> '$.username' AS username,
    element ->> '$.email' AS email,
    element ->> '$.phone' AS phone,
    element ->> '$.company.name' AS company_name,
    CASE WHEN user_id IS NULL THEN 'user_id_missing'
        WHEN length(username) > 100 THEN 'username_too_long'
        WHEN length(email) > 255 THEN 'email_too_long'
        WHEN length(phone) > 50 THEN 'phone_too_long'
        WHEN length(company_name) > 255 THEN 'company_name_too_long'
    END AS reason
FROM elements
