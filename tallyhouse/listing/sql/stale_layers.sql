-- uses: versioned_objects
WITH placed AS (
    SELECT holder_id, string_split(object_key, '/') AS parts, parts[-2] AS layer,
        CASE WHEN stamp IS NOT NULL THEN stamp
            WHEN layer = 'raw' AND parts[-1] ^@ 'statement_' AND ends_with(object_key, '.csv')
            THEN strftime(o.modified_at, '%Y%m%d_%H%M%S') END AS version
    FROM store_objects o LEFT JOIN versioned_objects USING (holder_id, object_key)
)
SELECT holder_id, array_to_string(parts[1:-3], '/') AS root,
    max(version) FILTER (layer = 'raw') AS raw_version,
    max(version) FILTER (layer = 'cleansed') AS cleansed_version,
    max(version) FILTER (layer = 'staging') AS staging_version,
    CASE WHEN raw_version NOTNULL AND (cleansed_version ISNULL OR cleansed_version < raw_version)
            THEN 'needs_cleansing'
        WHEN cleansed_version NOTNULL
            AND (staging_version ISNULL OR staging_version < cleansed_version)
            THEN 'needs_staging'
        ELSE 'current' END AS status
FROM placed
WHERE len(parts) >= 3 AND layer IN ('raw', 'cleansed', 'staging') AND version IS NOT NULL
GROUP BY 1, 2
