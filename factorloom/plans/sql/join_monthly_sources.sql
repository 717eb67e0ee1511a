-- The months that all nine landed extracts have.
WITH candidate_values AS ({{landed_values}}),
source_tables AS (
    VALUES ('daily_bars'), ('price_limits'), ('adj_factors'), ('daily_basic'), ('money_flow'),
        ('fin_indicators'), ('income_statements'), ('balance_sheets'), ('cash_flows')
)
SELECT * FROM ({{common_months}})
