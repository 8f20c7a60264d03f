SELECT * FROM $trip_outcomes ANTI JOIN $ledger_months USING (load_year, load_month)
