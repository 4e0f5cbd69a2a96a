SELECT * FROM missing_shares
