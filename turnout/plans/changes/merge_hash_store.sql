WITH exported AS (SELECT $row_hash AS row_hash, count(*) AS copies FROM appointments GROUP BY row_hash),
known AS (SELECT DISTINCT row_hash FROM hash_store)
SELECT row_hash,
    CASE WHEN known.row_hash IS NULL THEN 'added' WHEN copies IS NULL THEN 'stale' ELSE 'kept' END
        AS hash_status,
    coalesce(copies, 0) AS export_count
FROM exported FULL JOIN known USING (row_hash)
