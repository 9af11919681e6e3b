SELECT * EXCLUDE (part), part.folder, part.dataset, part.stamp
FROM (
    SELECT *,
        regexp_extract(
            object_key, '(?s)^(.*)/([^/]+)_(\d{8}_\d{6})\.csv$', ['folder', 'dataset', 'stamp']
        ) AS part
    FROM store_objects
)
WHERE part.stamp <> ''
