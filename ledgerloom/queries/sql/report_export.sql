-- Going through text gives the nearest double.
SELECT from_date, to_date, chapter, ledger_account, characteristic,
    COLUMNS('^(balance|turn)_')::VARCHAR::DOUBLE
FROM {{form_101}}
