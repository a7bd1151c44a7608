-- Closing and peak monthly values per quarter and segment.
WITH monthly AS (
    SELECT
        CAST(date_trunc('quarter', month) AS DATE) AS quarter_start, month, segment,
        count(DISTINCT account_id) AS accounts, ifnull(sum(mrr_amount_usd), 0) AS mrr
    FROM described_charges
    WHERE month IS NOT NULL
    GROUP BY ALL
)
SELECT
    quarter_start, segment, closing_month,
    ifnull(any_value(accounts) FILTER (month = closing_month), 0) AS closing_accounts,
    ifnull(any_value(mrr) FILTER (month = closing_month), 0) AS closing_mrr_usd,
    max(accounts) AS peak_accounts, max(mrr) AS peak_mrr_usd
FROM monthly
JOIN (SELECT quarter_start, max(month) AS closing_month FROM monthly GROUP BY ALL) USING (quarter_start)
GROUP BY quarter_start, segment, closing_month
