-- The model features and their places in the feature vector.
SELECT unnest(names) AS field, generate_subscripts(names, 1) AS place
FROM (SELECT [
    'close', 'shift_predict_value', 'ep', 'ep_cut', 'bp', 'sp', 'dp', 'g_pe', 'netprofit_yoy',
    'eps_yoy', 'roe', 'roa', 'total_assets', 'total_liabilities', 'equity', 'current_ratio',
    'grossprofit_margin', 'netprofit_margin', 'debt_ratio', 'ma3', 'ma6', 'ma9', 'ma12',
    'momentum', 'volatility', 'rsi'] AS names)
