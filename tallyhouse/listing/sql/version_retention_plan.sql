WITH versions AS (
    SELECT holder_id, object_key, size_bytes, part.*,
        part.version = max(part.version)
            OVER (PARTITION BY holder_id, part.root, part.layer, part.dataset) AS is_latest
    FROM (
        SELECT *, regexp_extract(
            object_key, '(?s)^(.*?)/(raw|cleansed|staging)/(.+)_(\d{8}_\d{6})\.csv$',
            ['root', 'layer', 'dataset', 'version']
        ) AS part
        FROM store_objects
    )
    WHERE part.version <> ''
), sources AS (
    SELECT holder_id, built.object_key AS built_key, built.is_latest,
        arg_max(source.object_key, source.version) AS object_key
    FROM versions built JOIN versions source USING (holder_id, root)
    WHERE source.version <= built.version
        AND built.layer || ' ' || source.layer IN ('staging cleansed', 'cleansed raw')
    GROUP BY 1, 2, 3, source.dataset
), needs AS (
    SELECT holder_id, object_key, count(*) AS needed_by
    FROM sources link
    WHERE is_latest OR EXISTS (
        FROM sources above
        WHERE above.is_latest AND above.holder_id = link.holder_id
            AND above.object_key = link.built_key
    )
    GROUP BY 1, 2
)
SELECT holder_id, object_key, version, size_bytes,
    CASE WHEN is_latest THEN 'keep_latest' WHEN needed_by > 0 THEN 'keep_source' ELSE 'expire' END
        AS action,
    coalesce(needed_by, 0) AS needed_by
FROM versions LEFT JOIN needs USING (holder_id, object_key)
