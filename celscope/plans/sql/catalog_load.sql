SELECT * FROM whole_catalog
