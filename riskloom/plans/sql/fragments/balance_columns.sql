-- What a payment does to its balance.
if(balance_before > 0, (balance_after - balance_before) / balance_before, 0) AS balance_change_pct,
if(balance_before > 0, amount / balance_before, 0) AS balance_impact_ratio,
if(balance_after < 10000, 1, 0) AS is_low_balance,
if(NOT is_credit AND balance_before > 0 AND amount / balance_before > 0.3, 1, 0)
    AS is_large_withdrawal
