-- uses: sheet_rows
WITH steps AS (
    SELECT side, holder_id, version_stamp AS version,
        lag(version_stamp) OVER (PARTITION BY side, holder_id ORDER BY version_stamp)
            AS previous_version
    FROM (SELECT DISTINCT side, holder_id, version_stamp FROM sheet_rows)
    QUALIFY previous_version IS NOT NULL
)
SELECT side, holder_id, version, platform, time_text, value_text, previous_version,
    count(*) FILTER (version_stamp = previous_version) AS rows_before,
    count(*) FILTER (version_stamp = version) AS rows_after
FROM steps JOIN sheet_rows USING (side, holder_id)
GROUP BY ALL
HAVING rows_before <> rows_after
