"""DuckDB SQL equivalents of the dump jobs in ``files``. SQL cannot read the Parquet files stored in a column."""

from tillhouse.queries.common_sql import EMAIL_PATTERN

_INSERT_PATTERN = (
    r"$$INSERT INTO customers \(customer_id, first_name, last_name, email, created_at\) "
    r"VALUES \(([0-9]+), '([^']+)', '([^']+)', '([^']+)', '([^']+)'\);$$"
)
_CREATED_AT_PATTERN = r"'\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):\d\d:\d\d)?'"

READ_SQL_DUMP = f"""
WITH dumps AS (
    SELECT file_key, string_split(decode(content), chr(10)) AS texts FROM raw_files WHERE file_key LIKE '%.sql'
),
lines AS (
    SELECT file_key, generate_subscripts(texts, 1)::INTEGER AS line_number,
           regexp_extract_all(unnest(texts), {_INSERT_PATTERN}) AS found
    FROM dumps
),
statements AS (
    SELECT file_key, line_number, generate_subscripts(found, 1)::INTEGER AS match_number,
           regexp_extract(unnest(found), {_INSERT_PATTERN}, ['id', 'given', 'family', 'email', 'created']) AS part
    FROM lines
)
SELECT file_key, line_number, match_number, try_cast(part.id AS BIGINT) AS customer_id, part.given AS first_name,
       part.family AS last_name, part.email AS email,
       CASE WHEN regexp_full_match(part.created, {_CREATED_AT_PATTERN}) THEN try_cast(part.created AS TIMESTAMP)
       END AS created_at
FROM statements
"""

IMPORT_CUSTOMER_DUMP = f"""
WITH checked AS (
    SELECT *, bool_or(length(first_name) > 100 OR length(last_name) > 100 OR length(email) > 255
                      OR NOT regexp_full_match(email, {EMAIL_PATTERN})) OVER (PARTITION BY file_key) AS refused,
           row_number() OVER (ORDER BY file_key, line_number, match_number) AS place
    FROM ({READ_SQL_DUMP})
),
decided AS (
    SELECT *, CASE WHEN refused THEN 'refused'
                   WHEN place > min(place) OVER (PARTITION BY email, refused) THEN 'duplicate_email'
                   WHEN email IN (SELECT email FROM db_customers) THEN 'duplicate_email' ELSE 'inserted' END AS status
    FROM checked
)
SELECT file_key, line_number, match_number, email, status,
       CASE WHEN status = 'inserted' THEN row_number() OVER (PARTITION BY status ORDER BY place) END
           + (SELECT coalesce(max(customer_id), 0) FROM db_customers) AS customer_id
FROM decided
"""
