SELECT * FROM cdf
