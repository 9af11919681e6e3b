-- uses: typed_lines
WITH steps AS (
    SELECT *,
        lag(datetime) OVER (PARTITION BY account_id, statement_id ORDER BY line_id) AS previous
    FROM typed_lines
    WHERE datetime IS NOT NULL
), directions AS (
    SELECT account_id, statement_id,
        count(*) FILTER (datetime < previous) > count(*) FILTER (datetime > previous) AS falling
    FROM steps
    GROUP BY 1, 2
)
SELECT line_id, account_id, statement_id, coalesce(falling, false) AS newest_first,
    row_number() OVER (
        PARTITION BY account_id, statement_id
        ORDER BY datetime NULLS LAST, if(falling, -line_id, line_id)
    ) AS position
FROM typed_lines LEFT JOIN directions USING (account_id, statement_id)
