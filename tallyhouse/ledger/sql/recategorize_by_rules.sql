-- uses: transactions
WITH first_matches AS (
    SELECT stripped, min(rule_no) AS rule_no, arg_min(category, rule_no) AS category
    FROM (SELECT DISTINCT stripped FROM transactions)
    JOIN category_rules ON CASE match_kind
        WHEN 'equals' THEN stripped = match_text
        WHEN 'prefix' THEN starts_with(stripped, match_text)
        WHEN 'contains' THEN contains(stripped, match_text) END
    GROUP BY stripped
)
SELECT line_id, account_id, transaction_type, coalesce(category, 'other') AS category, rule_no
FROM transactions LEFT JOIN first_matches USING (stripped)
