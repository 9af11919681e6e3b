-- uses: stated_valuations
SELECT holder_id, platform, timestamp, value
FROM stated_valuations
WHERE is_latest AND asset_class = 'pension'
