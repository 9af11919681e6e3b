-- uses: pot_gains
SELECT holder_id, platform, gain AS gain_percentage,
    count(*) OVER (PARTITION BY platform) AS peer_count,
    100 * cume_dist() OVER (PARTITION BY platform ORDER BY gain) AS percentile
FROM pot_gains
