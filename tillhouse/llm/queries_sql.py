"""DuckDB reference implementations of the corpus queries expressible in SQL, used by the tests to check results."""

SOURCE_MIX = """
WITH sizes AS (SELECT source, sum(coalesce(length(text), 0) + 1) AS size FROM documents GROUP BY source),
rates AS (SELECT source, sqrt(size) / sum(sqrt(size)) OVER () * sum(size) OVER () / size AS rate FROM sizes),
counts AS (SELECT *, unnest(range(ceil(rate + 10 * sqrt(rate) + 10)::BIGINT)) AS count FROM rates),
cdf AS (
    SELECT source, count,
           sum(exp(count * ln(rate) - rate - lgamma(count + 1))) OVER (PARTITION BY source ORDER BY count) AS mass
    FROM counts),
seeded AS (SELECT *, '0:' || coalesce(doc_id::VARCHAR, md5(text), '') AS seed FROM documents)
SELECT doc_id, text, lang, seeded.source, n_chars, count + 1 AS copy,
       ('0x' || left(md5(seed || ':' || (count + 1)), 13))::BIGINT / pow(2, 52) AS shuffle_key
FROM seeded JOIN cdf ON seeded.source IS NOT DISTINCT FROM cdf.source
WHERE mass <= ('0x' || left(md5(seed), 13))::BIGINT / pow(2, 52)
"""
