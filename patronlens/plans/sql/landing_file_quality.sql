WITH rv AS (SELECT id_review, source_file, landed_at, false AS bad FROM movie_review),
lg AS (SELECT id_review, source_file, landed_at,
              log IS NOT NULL AND log <> '' AND NOT regexp_matches(log, '</reviewlog>[ \t\n\x0B\f\r]*$') AS bad FROM log_reviews),
r AS (
    SELECT t.source_file, count(*) AS rows, count(*) FILTER (WHERE t.bad) AS quarantined
    FROM rv t GROUP BY 1
), r_ids AS (
    SELECT i.source_file, count(*) AS ids,
           count(*) FILTER (WHERE f.first_file <> i.source_file) AS redelivered_ids
    FROM (SELECT DISTINCT id_review, source_file FROM rv) i
    JOIN (SELECT id_review, arg_min(source_file, (landed_at, source_file)) AS first_file FROM rv GROUP BY 1) f USING (id_review)
    GROUP BY 1
),
l AS (
    SELECT t.source_file, count(*) AS rows, count(*) FILTER (WHERE t.bad) AS quarantined
    FROM lg t GROUP BY 1
), l_ids AS (
    SELECT i.source_file, count(*) AS ids,
           count(*) FILTER (WHERE f.first_file <> i.source_file) AS redelivered_ids
    FROM (SELECT DISTINCT id_review, source_file FROM lg) i
    JOIN (SELECT id_review, arg_min(source_file, (landed_at, source_file)) AS first_file FROM lg GROUP BY 1) f USING (id_review)
    GROUP BY 1
),
per_file AS (
    SELECT r.source_file, r.rows, r.quarantined, ri.ids, ri.redelivered_ids FROM r JOIN r_ids ri USING (source_file)
    UNION ALL
    SELECT l.source_file, l.rows, l.quarantined, li.ids, li.redelivered_ids FROM l JOIN l_ids li USING (source_file)
)
SELECT f.path, f.kind, f.landed_at, f.size_bytes, coalesce(p.rows, 0) AS rows, coalesce(p.ids, 0) AS ids,
       coalesce(p.redelivered_ids, 0) AS redelivered_ids, coalesce(p.quarantined, 0) AS quarantined
FROM landing_files f LEFT JOIN per_file p ON p.source_file = f.path
WHERE ends_with(f.path, '.csv') AND f.size_bytes > 0 AND f.kind IN ('movie_review', 'log_reviews')
