WITH named AS (
    SELECT holder_id,
        regexp_extract(
            object_key,
            '(?s)^(.*/raw)/statement_[^/]*_(\d{4}-\d\d-\d\d)_(\d{4}-\d\d-\d\d)\.csv$',
            ['folder', 'first_day', 'last_day']
        ) AS part
    FROM store_objects
), covered AS (
    SELECT DISTINCT holder_id, part.folder,
        unnest(generate_series(
            try_cast(part.first_day AS DATE), try_cast(part.last_day AS DATE), INTERVAL 1 DAY
        ))::DATE AS date
    FROM named
), steps AS (
    SELECT *, lead(date) OVER (PARTITION BY holder_id, folder ORDER BY date) AS next_date
    FROM covered
)
SELECT holder_id, folder, date + 1 AS gap_start, next_date - 1 AS gap_end,
    (next_date - date - 1)::INTEGER AS missing_days
FROM steps
WHERE next_date > date + 1
