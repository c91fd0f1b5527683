"""What the one model with an exact answer returns, in DuckDB SQL. The tests compare the two."""

DISCOUNT_RESPONSE = """
SELECT category, count(*) AS line_count,
       if(count(DISTINCT discount_pct) > 1, regr_intercept(quantity, discount_pct), NULL)
           AS intercept,
       if(count(DISTINCT discount_pct) > 1, regr_slope(quantity, discount_pct), NULL) AS slope,
       if(count(DISTINCT discount_pct) > 1 AND count(DISTINCT quantity) > 1,
          regr_r2(quantity, discount_pct), NULL) AS r_squared
FROM fact_sales JOIN dim_products USING (product_key)
GROUP BY category
"""
