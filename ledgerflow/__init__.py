"""ledgerflow: Spark jobs that turn bank-transaction notes into ledger-code training data,
suggestions and monitoring reports."""
