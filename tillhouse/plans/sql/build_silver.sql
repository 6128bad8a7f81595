SELECT * FROM row_reconciliation
