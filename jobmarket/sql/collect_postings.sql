SELECT * FROM collected
