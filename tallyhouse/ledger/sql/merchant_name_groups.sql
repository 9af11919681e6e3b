-- uses: card_payments
WITH RECURSIVE shops AS (
    SELECT merchant, count(*) AS payment_count FROM card_payments WHERE merchant NOTNULL GROUP BY 1
), close_pairs AS (
    -- DuckDB measures edit distance in bytes, so single edits are spelled out by code point.
    SELECT a.merchant, b.merchant AS other
    FROM shops a JOIN shops b ON length(a.merchant) - length(b.merchant) IN (0, 1)
    WHERE length(b.merchant) >= 8
        AND (left(a.merchant, 4) = left(b.merchant, 4)
            OR right(a.merchant, 4) = right(b.merchant, 4))
        AND list_bool_or([
            left(a.merchant, i - 1) = left(b.merchant, i - 1)
                AND ends_with(b.merchant, substr(a.merchant, i + 1))
            FOR i IN generate_series(1, length(a.merchant))
        ])
), links AS (
    FROM close_pairs UNION SELECT other, merchant FROM close_pairs
), reached AS (
    SELECT merchant, merchant AS member FROM shops
    UNION
    SELECT reached.merchant, other FROM reached JOIN links ON links.merchant = member
)
SELECT reached.merchant, first(member ORDER BY shops.payment_count DESC, member) AS standard_name,
    count(*) AS group_size,
    max(shops.payment_count) FILTER (member = reached.merchant) AS payment_count
FROM reached JOIN shops ON shops.merchant = member
GROUP BY 1
