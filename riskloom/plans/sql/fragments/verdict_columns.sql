-- The response fields for probability.
round_even(probability, 4) AS fraud_probability,
${prediction} AS prediction,
${risk_level} AS risk_level,
round_even(2 * abs(probability - 0.5), 4) AS confidence
