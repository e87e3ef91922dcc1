-- derive_rfm_snapshot
-- needs: ledger_customers
SELECT * FROM ledger_customers
