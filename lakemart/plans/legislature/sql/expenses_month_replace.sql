SELECT * FROM exp_mr
