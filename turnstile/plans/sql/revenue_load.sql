SELECT * FROM revenue_table
