-- uses: versioned_objects
SELECT holder_id, folder, dataset, stamp AS version, object_key,
    count(*) OVER versions AS version_count,
    (sum(size_bytes) OVER versions - size_bytes)::BIGINT AS superseded_bytes
FROM versioned_objects
WINDOW versions AS (PARTITION BY holder_id, folder, dataset)
QUALIFY stamp = max(stamp) OVER versions
