-- Every row of every raw copy of both sheets, parsed, with the asset class of its platform.
WITH stacked AS (
    SELECT 'snapshot' AS side, * FROM asset_snapshots
    UNION ALL BY NAME
    SELECT 'cashflow' AS side, * FROM pension_cashflows
), split AS (
    SELECT *,
        regexp_extract(
            time_text,
            '^ *(\d\d?[/.-]\d\d?[/.-]\d{4}|\d{4}-\d\d?-\d\d?)'
                || '(?: ([01]?\d|2[0-3]):([0-5]?\d)(?::([0-5]?\d))?)? *$',
            ['date', 'h', 'm', 's']
        ) AS part,
        try_strptime(part['date'], ['%d/%m/%Y', '%d.%m.%Y', '%d-%m-%Y', '%Y-%m-%d']) AS midnight,
        replace(replace(value_text, '£', ''), ',', '') AS digits
    FROM stacked
)
SELECT side, row_id, holder_id, version_stamp, platform, asset_class, time_text, value_text,
    entry_note,
    version_stamp = max(version_stamp) OVER (PARTITION BY side, holder_id) AS is_latest,
    CASE WHEN year(midnight) BETWEEN 1678 AND 2261 THEN midnight
        + to_hours(concat('0', part.h)::INTEGER)
        + to_minutes(concat('0', part.m)::INTEGER)
        + to_seconds(concat('0', part.s)::INTEGER) END AS timestamp,
    CASE WHEN regexp_full_match(digits, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        THEN try_cast(digits AS DECIMAL(18, 4))::DECIMAL(28, 4) END AS value,
    timestamp IS NULL AND coalesce(trim(time_text, ' '), '') <> '' AS malformed
FROM split LEFT JOIN platforms USING (platform)
