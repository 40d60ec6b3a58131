SELECT * FROM accepted
