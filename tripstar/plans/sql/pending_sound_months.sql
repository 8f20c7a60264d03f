-- The months that a load adds to the stored warehouse.
SELECT * FROM $sound_months ANTI JOIN $ledger_months USING (load_year, load_month)
