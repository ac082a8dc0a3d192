-- The prior risk of merchant_category.
CASE
    WHEN merchant_category = 'income' THEN 0.01
    WHEN merchant_category IN ('utilities', 'education', 'rent', 'emi') THEN 0.05
    WHEN merchant_category IN ('grocery', 'healthcare') THEN 0.1
    WHEN merchant_category IN ('food_delivery', 'fuel') THEN 0.15
    WHEN merchant_category = 'travel' THEN 0.25
    WHEN merchant_category IN ('ecommerce', 'investment') THEN 0.3
    WHEN merchant_category = 'p2p_transfer' THEN 0.35
    ELSE 0.2
END::DOUBLE
