SELECT (row_number() OVER (ORDER BY size_bytes DESC, full_name))::INT AS place, full_name, size_bytes
FROM {{ listed_tables }}
WHERE in_warehouse
QUALIFY place <= 5
