-- stream_rfm_measures
-- needs: ledger_customers
SELECT * FROM ledger_customers
