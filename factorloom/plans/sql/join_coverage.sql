-- Each universe symbol's history at every step towards the panel.
WITH landed AS (
    SELECT ts_code, count(DISTINCT table_name) AS n_tables,
        1 + date_diff('month',
            min(day) FILTER (table_name = 'daily_bars'),
            max(day) FILTER (table_name = 'daily_bars')) AS n_bar_months
    FROM ({{landed_values}})
    GROUP BY ts_code
), joined_months AS (
    SELECT ts_code, count(*) AS n_joined, min(month_end) AS first_month, max(month_end) AS last_month
    FROM ({{join_monthly_sources}})
    GROUP BY ts_code
), panel AS (
    SELECT ts_code, count(*) AS n_panel FROM ({{trim_warmup}}) GROUP BY ts_code
)
SELECT ts_code, coalesce(n_tables, 0)::INT AS n_tables, coalesce(n_bar_months, 0) AS n_bar_months,
    coalesce(n_joined, 0) AS n_joined_months, first_month, last_month,
    coalesce(n_panel, 0) AS n_panel_rows
FROM ({{index_universe}})
LEFT JOIN landed USING (ts_code)
LEFT JOIN joined_months USING (ts_code)
LEFT JOIN panel USING (ts_code)
