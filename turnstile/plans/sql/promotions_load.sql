SELECT * FROM promotions_table
