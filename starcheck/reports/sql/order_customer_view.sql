SELECT order_no, cust_code, cust_name, region, qty, amt
FROM fct_order_line JOIN dim_customer USING (cust_code)
