-- uses: stated_valuations
WITH copies AS (
    SELECT *, row_number() OVER in_order AS copy_no, lead(version_stamp) OVER in_order AS next_stamp
    FROM (SELECT DISTINCT holder_id, version_stamp FROM asset_snapshots)
    WINDOW in_order AS (PARTITION BY holder_id ORDER BY version_stamp)
), runs AS (
    SELECT *, copy_no - row_number() OVER (
        PARTITION BY holder_id, platform, timestamp, value ORDER BY copy_no
    ) AS run
    FROM stated_valuations JOIN copies USING (holder_id, version_stamp)
    WHERE asset_class = 'pension'
)
SELECT holder_id, platform, timestamp, min(version_stamp) AS valid_from,
    last(next_stamp ORDER BY copy_no) AS valid_to, value::DOUBLE AS value
FROM runs
GROUP BY holder_id, platform, timestamp, runs.value, run
