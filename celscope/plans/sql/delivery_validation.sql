SELECT * FROM delivery_verdicts
