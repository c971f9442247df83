WITH listed AS (
    SELECT CAST(landed_at AS DATE) AS day, kind, ends_with(path, '.csv') AND size_bytes > 0 AS usable, size_bytes = 0 AS empty, size_bytes
    FROM landing_files
), days AS (SELECT DISTINCT day FROM listed),
kinds AS (SELECT unnest(['movie_review', 'log_reviews', 'user_purchase']) AS kind),
stats AS (SELECT day, kind, count(*) FILTER (WHERE usable) AS files, count(*) FILTER (WHERE empty) AS empty_files,
                 sum(size_bytes) FILTER (WHERE usable) AS bytes FROM listed GROUP BY 1, 2)
SELECT d.day, k.kind, coalesce(s.files, 0) > 0 AS present, CAST(coalesce(s.files, 0) AS BIGINT) AS files,
       CAST(coalesce(s.empty_files, 0) AS BIGINT) AS empty_files, CAST(coalesce(s.bytes, 0) AS BIGINT) AS bytes
FROM days d CROSS JOIN kinds k LEFT JOIN stats s ON s.day = d.day AND s.kind = k.kind
