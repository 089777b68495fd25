SELECT * FROM youngest
