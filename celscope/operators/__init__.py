"""DataFrame-to-DataFrame operators. Those that accept ``by`` group by those columns and process all groups at once."""
