-- Surrogate keys are arbitrary, so the statements of dimensions and facts leave them out.
-- uses: clean_customers
SELECT * FROM clean_customers
