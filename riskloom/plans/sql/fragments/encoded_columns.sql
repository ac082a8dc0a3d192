-- The integer codes of a payment.
coalesce(list_position(
    ['UPI', 'DEBIT_CARD', 'CREDIT_CARD', 'NEFT', 'IMPS', 'ATM', 'SALARY', 'PENSION', 'EMI',
     'REFUND', 'PARENT_TRANSFER'],
    transaction_type
), 0)::INT AS transaction_type_encoded,
CASE status WHEN 'FAILED' THEN 0 WHEN 'SUCCESS' THEN 1 ELSE 2 END AS status_encoded,
CASE
    WHEN city IN ('Ahmedabad', 'Bangalore', 'Chennai', 'Delhi', 'Hyderabad', 'Kolkata', 'Mumbai',
                  'Pune') THEN 1
    WHEN city IN ('Agra', 'Bhopal', 'Coimbatore', 'Guwahati', 'Indore', 'Jaipur', 'Kanpur',
                  'Lucknow', 'Ludhiana', 'Nagpur', 'Nashik', 'Patna', 'Ranchi', 'Vadodara',
                  'Visakhapatnam') THEN 2
    ELSE 3
END AS city_tier_encoded,
is_credit::INT AS is_credit_encoded
