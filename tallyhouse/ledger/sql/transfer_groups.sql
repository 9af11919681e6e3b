-- uses: transfer_legs
WITH RECURSIVE links AS (
    SELECT from_account_id AS account_id, to_account_id AS other FROM transfer_legs
    UNION
    SELECT to_account_id, from_account_id FROM transfer_legs
), reached AS (
    SELECT account_id, account_id AS source FROM links
    UNION
    SELECT other, source FROM reached JOIN links USING (account_id) WHERE source < other
)
SELECT account_id, min(source) AS group_id, count(*) OVER (PARTITION BY min(source)) AS group_size,
    (SELECT count(*) FROM links WHERE links.account_id = reached.account_id) AS linked_accounts
FROM reached
GROUP BY account_id
