-- The verdict on probability.
if(probability >= 0.5, 'FRAUD', 'LEGITIMATE')
