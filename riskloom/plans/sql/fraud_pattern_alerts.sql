-- Every debit with each fraud scenario whose marks it bears.
WITH source AS (SELECT DISTINCT * FROM bank_transactions), marked AS (
    SELECT transaction_id,
        unnest([
            if(is_night = 1 AND is_city_change = 1 AND is_new_device AND device_id IS NOT NULL,
               'account_takeover', NULL),
            if(is_city_change = 1 AND time_since_last_txn <= 3600, 'card_cloning', NULL),
            if(merchant_name IS NOT NULL AND is_first_merchant_txn = 1 AND is_high_amount = 1,
               'unusual_merchant', NULL),
            if(amount BETWEEN 100 AND 500 AND txn_count_1h >= 4, 'velocity_attack', NULL)
        ]) AS scenario,
        customer_id, amount
    FROM (${described_rows})
    WHERE NOT is_credit
)
SELECT * FROM marked WHERE scenario IS NOT NULL
